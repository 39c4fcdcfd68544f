"""Jobs that apply the corpus operators to the tables of one folder.

Each takes (spark, folder) and returns one row per document, vector, piece or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.llm import (
    contamination, divergence, embeddings, language, mixture, packing, quality, resampling, search, simhash, surrogates,
    tokens, toxicity,
)
from pollwright.llm.common import fold
from pollwright.session import configure
from pollwright.sources.tables import table

# Decides the surrogates of these jobs; a release that must not be linked to others needs its own.
SURROGATE_KEY = b"pollwright corpus"


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(configure(spark), folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = table(configure(spark), folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality.train_line_model(docs, table(spark, folder, "labels").where(~held_out))
    score = quality.quality_of("text", model)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = table(configure(spark), folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train_toxicity_model(docs, table(spark, folder, "labels").where(~held_out))
    score = toxicity.toxicity_of("text", model)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return simhash.near_duplicates(table(configure(spark), folder, "documents"), shingle=3, most=2)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, linked from a cosine of 0.93."""
    return embeddings.near_vectors(table(configure(spark), folder, "embeddings"), threshold=0.93)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all documents takes from each, with sources weighing 3, 1, 2 in turn."""
    return mixture.mix_sources(table(configure(spark), folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in as few sequences of 2048 as possible.

    The tokenizer file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = table(configure(spark), folder, "documents")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(tokens.token_pieces(docs, file).drop("token_ids"), 2048)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality verdict of every document, held against its language."""
    return divergence.apply_rules(table(configure(spark), folder, "documents"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    docs = table(configure(spark), folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item, and how many of their words do."""
    docs = table(configure(spark), folder, "documents")
    found = contamination.find_passages(docs, table(spark, folder, "benchmark"), window=10)
    covered = F.aggregate("spans", F.lit(0), lambda n, span: n + span["end"] - span["start"]).cast("long")
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents, drawn by how much their words look like the benchmark's."""
    return resampling.resample(table(configure(spark), folder, "documents"), table(spark, folder, "benchmark"), percent=25)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(table(configure(spark), folder, "documents"), table(spark, folder, "benchmark"), top=50)
