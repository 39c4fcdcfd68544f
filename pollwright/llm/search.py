"""Ranked lexical search: the best documents for every item of a query set, by blocked matrix multiplication.

An item's terms weigh by how rare they are; a term's impact on a document grows with its count and shrinks with the
document's length.  Both are whole numbers, so a score is exact as long as every partial sum stays below 2**53.

Items are taken in tiles.  The terms of a tile form a compact vocabulary, and the weights a dense matrix of items by
terms.  Each task turns its documents, a tile at a time, into a dense matrix of terms by documents, multiplies the
two with BLAS, and keeps the best ``top`` documents per item; Spark then merges the short lists of all tasks.  A tile
keeps every document that ties with its last one until the ties are settled by key, so the cut never depends on order.

NULL and empty texts match nothing; a document without a key comes last among equals.  Columns beside those named
are never read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pollwright.llm.asciiwords import words_in

# Items in one pass over the documents, and documents in one matrix: they bound the memory of a task.
ITEM_TILE = 1024
DOC_TILE = 256
# Groups of documents whose best ones are merged first.
MERGES = 32
EXACT = 2 ** 53
# Stands for a missing document key, so that it comes last.
NO_KEY = int(np.iinfo(np.int64).max)


def corpus_counts(docs: DataFrame, text: str, terms: list[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms in all documents, and documents that hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, holding, n, length = shared.value, Counter(), 0, 0
        for batch in batches:
            for value in batch[text].to_pylist():
                words = words_in(value)
                holding.update(wanted.intersection(words))
                n += bool(words)
                length += len(words)
        # The two totals travel under names that no term can have.
        rows = [(b" documents", n), (b" terms", length), *holding.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64()))], names=["term", "n"])

    found = docs.select(text).mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n")).collect()
    counts = {bytes(term): n for term, n in found}
    return counts.pop(b" documents", 0), counts.pop(b" terms", 0), counts


def term_weight(n_docs: int, holding: int) -> int:
    """Thousandths of the logarithm of how rare a term is, rounded down."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def best(scores: np.ndarray, keys: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0, equal ones by key."""
    kept = np.flatnonzero(scores > 0)
    if len(kept) > top:
        least = np.partition(scores[kept], -top)[-top]
        kept = kept[scores[kept] >= least]
    return kept[np.lexsort((keys[kept], -scores[kept]))][:top]


def search_tile(
    docs: DataFrame, weights: np.ndarray, terms: list[bytes], n_docs: int, n_terms: int,
    key: str, text: str, top: int, flat: int,
) -> DataFrame:
    """(row, key, score): for each row of ``weights`` the best documents of every task."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, {t: i for i, t in enumerate(terms)}))

    def impacts(values: list[str | None], places: dict[bytes, int]) -> np.ndarray:
        tile = np.zeros((len(places), len(values)))
        for at, value in enumerate(values):
            words = words_in(value)
            if not words:
                continue
            m = 100 - flat + (flat * len(words) * n_docs) // n_terms
            for term, tf in Counter(filter(places.__contains__, words)).items():
                tile[places[term], at] = 1_000_000_000 * tf // (1000 * tf + 20 * m)
        return tile

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, places = shared.value
        # Terms are multiplied in parts whose sums stay exact in double precision.
        width = max(1, EXACT // (1_000_000 * max(1, int(weights.max(initial=0)))))
        found = [(np.empty(0), np.empty(0, np.int64))] * len(weights)
        for batch in batches:
            for start in range(0, batch.num_rows, DOC_TILE):
                part = batch.slice(start, DOC_TILE)
                tile = impacts(part[text].to_pylist(), places)
                scores = sum((weights[:, at:at + width] @ tile[at:at + width]).astype(np.int64)
                             for at in range(0, len(places), width))
                keys = part[key].fill_null(NO_KEY).to_numpy(zero_copy_only=False)
                for row in np.flatnonzero(scores.any(axis=1)):
                    both = np.concatenate([found[row][0], scores[row]]).astype(np.int64), np.concatenate([found[row][1], keys])
                    kept = best(*both, top)
                    found[row] = both[0][kept], both[1][kept]
        rows = np.repeat(np.arange(len(weights)), [len(s) for s, _ in found])
        columns = [rows, *(np.concatenate([f[i] for f in found]).astype(np.int64) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "key", "score"])

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(search, "row long, key long, score long")


def search(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", top: int = 50, flat: int = 50,
) -> DataFrame:
    """The ``top`` best documents for each item: (item, rank, key, score), ranks from 1, equal scores by key.

    ``key`` holds whole numbers.  ``flat`` is how strongly, in percent, a document's length counts.  Rows of
    ``items`` with the same id are one item with the terms of all.  Items without a match have no row.
    """
    spark = docs.sparkSession
    tiles = -(-items.count() // ITEM_TILE)
    found = []
    for tile in range(tiles):
        terms_of: dict = {}
        for name, value in items.where(F.pmod(F.xxhash64(item), F.lit(tiles)) == tile).select(item, item_text).collect():
            terms_of.setdefault(name, set()).update(words_in(value))
        terms = sorted(set().union(*terms_of.values()))
        n_docs, n_terms, holding = corpus_counts(docs, text, terms)
        weight = {t: term_weight(n_docs, holding.get(t, 0)) for t in terms}
        weights = np.array([[weight[t] if t in own else 0 for t in terms] for own in terms_of.values()], float)
        names = spark.createDataFrame(list(enumerate(terms_of)), StructType([
            StructField("row", LongType()), StructField("item", items.schema[item].dataType)]))
        found.append(search_tile(
            docs, weights.reshape(len(terms_of), len(terms)), terms, n_docs, n_terms, key, text, top, flat).join(F.broadcast(names), "row"))
    if not found:
        return docs.limit(0).select(F.lit(None).cast(items.schema[item].dataType).alias(item), F.lit(0).alias("rank"), F.col(
            key).cast("long").alias(key), F.lit(0).cast("long").alias("score"))
    # The lists of all tasks are merged in two steps, so that no task reads all of an item's.
    rows = reduce(DataFrame.union, found).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(MERGES)))
    order = F.col("score").desc(), F.col("key")
    for group in (["item", "part"], ["item"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return rows.select(F.col("item").alias(item), "rank", F.nullif("key", F.lit(NO_KEY)).alias(key), "score")
