"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table that is written as Parquet and read again
as the next stage's documents.  ``run`` applies them all to ``folder``/documents.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.llm import language, mixture, packing, simhash, surrogates, tokens
from pollwright.llm.queries import SURROGATE_KEY
from pollwright.session import configure, scratch_path
from pollwright.sources.tables import table

# A document whose language is less certain than this is left out.
LEAST_CERTAINTY = 0.5


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which only equal rows share, and ``_odd``, true where it is not the doc_id.

    Rows whose doc_id is NULL or repeated are told apart by a hash of their doc_id, source and text.
    """
    odd = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(
        F.col("doc_id").alias("_id"), F.lit(True).alias("_found"))
    if odd.isEmpty():
        return docs.withColumn("_odd", F.lit(False)).withColumn("_row", F.col("doc_id").cast("long"))
    marked = docs.join(odd.where("_id IS NOT NULL"), F.col("doc_id") == F.col("_id"), "left")
    return marked.withColumn("_odd", F.col("_found").isNotNull() | F.col("doc_id").isNull()).withColumn(
        "_row", F.when(F.col("_odd"), F.xxhash64("doc_id", "source", "text")).otherwise(F.col("doc_id").cast("long"))
    ).drop("_id", "_found")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that is recognised with some certainty.

    Languages are learned from ``lang``.  Where no row has one, all texts that hold a letter are kept.
    NULL and empty texts, and texts without a letter, have no language and go.
    """
    configure(spark)
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = docs.withColumn("_language", language.language_of("text", model))
    return found.where((F.col("_language.lang_pred") != language.UNKNOWN) & (
        F.col("_language.score") >= LEAST_CERTAINTY)).drop("_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, also where a doc_id is NULL or repeated."""
    configure(spark)
    kept = simhash.keep_one_of_each(_with_row_key(docs), key="_row", shingle=3, most=2)
    return kept.where("NOT _odd").union(kept.where("_odd").dropDuplicates(["_row"])).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates.  NULL and empty texts stay as they are."""
    configure(spark)
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).drop("n_replaced").withColumn(
        "n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    NULL and empty texts have no words, so no source needs them and they may be left out."""
    configure(spark)
    keyed = _with_row_key(docs)
    taken = mixture.mix_sources(keyed, key="_row").where("times > 0").groupBy("_row").agg(F.max("times").alias("_times"))
    return keyed.join(taken, "_row").withColumn("_copy", F.explode(F.expr("sequence(1, _times)"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048.  NULL and empty texts are one closing id each."""
    configure(spark)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(tokens.token_pieces(docs, file), 2048)


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages, each from the written output of the one before."""
    docs = table(configure(spark), folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
