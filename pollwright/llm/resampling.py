"""Importance resampling: draws the documents whose words look most like a target collection.

A text is turned into words by a byte table and one split.  Runs of one to ``longest`` words are hashed into
buckets, each run's crc32 going on from that of the run before it.  A bucket's gain is the logarithm of how much
more often the target hits it than the documents do.  A document's weight is the mean gain of its runs; Gumbel
noise from a hash of its key is added, and the documents with the highest sums are drawn, which samples without
replacement in proportion to the exponential of the weights.

NULL and empty texts have no words, weight 0 and are never drawn.  A NULL key counts as an empty one.  Columns
beside those named are never read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pollwright.llm.asciiwords import words_in
from pollwright.llm.common import settle


def run_buckets(words: list[bytes], longest: int, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1, 2, ... ``longest`` words; the crc32 of a run seeds that of the next longer one."""
    seeds = list(map(crc32, words))
    yield np.array(seeds, np.int64) % buckets
    for n in range(1, longest):
        seeds = list(map(crc32, words[n:], map(crc32, repeat(b" "), seeds[:-1])))
        yield np.array(seeds, np.int64) % buckets


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How often the runs of all texts hit each bucket.  At most ``buckets`` rows reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch[text].to_pylist():
                for found in run_buckets(words_in(value), longest, buckets):
                    counts.update(found.tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names=["bucket", "hits"])

    total = np.zeros(buckets)
    for row in texts.select(text).mapInArrow(count, "bucket long, hits long").groupBy("bucket").agg(F.sum("hits")).collect():
        total[row[0]] = row[1]
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm by which each bucket is likelier in the target, rounded down."""
    n, s, t = len(docs), int(docs.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(
        docs.astype(int).tolist(), target.astype(int).tolist())], np.int64)


def noise(key: int | str | None, seed: int) -> int:
    """Thousandths of Gumbel noise that depends only on the key and the seed, rounded down."""
    h = int(sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, key: str, text: str, longest: int, seed: int) -> DataFrame:
    """(key, n_words, n_features, weight, score) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            rows = []
            for name, value in zip(batch["_name"].to_pylist(), batch[text].to_pylist()):
                words = words_in(value)
                found = list(run_buckets(words, longest, len(gains)))
                n = sum(map(len, found))
                weight = sum(int(gains[f].sum()) for f in found) // n if n else 0
                rows.append((len(words), n, weight, weight + noise(name, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch[key], *map(pa.array, columns)], names=[key, *fields])

    fields = ["n_words", "n_features", "weight", "score"]
    named = docs.select(key, text, F.col(key).cast("string").alias("_name"))
    return named.mapInArrow(score, StructType([docs.schema[key], *[StructField(f, LongType()) for f in fields]]))


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
    longest: int = 2, buckets: int = 10_000, least_words: int = 20, percent: int = 25, seed: int = 7,
) -> DataFrame:
    """Weigh all ``docs`` by how much they look like ``target`` and draw ``percent`` of them.

    Returns (key, n_features, weight, score, rank) for every document; ``rank`` counts the drawn ones from 1,
    highest score first and equal scores by key, and is NULL for the others.  Only documents of ``least_words``
    words or more can be drawn, and the percentage is of these.

    Ranks need no global sort: scores are whole numbers in a range that grows with the logarithm of the counts, so
    the documents above each score are counted once, and only documents of equal score are sorted together.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    rows = settle(weigh(docs, gains, key, text, longest, seed)).withColumn("open", F.col("n_words") >= least_words)
    sizes = rows.where("open").groupBy("score").count()
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = sizes.select(
        F.lit(True).alias("open"), "score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("above"),
        F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    equal = Window.partitionBy("open", "score").orderBy(F.col(key).asc_nulls_last())
    place = F.col("above") + F.row_number().over(equal)
    return rows.join(F.broadcast(above), ["open", "score"], "left").withColumn("place", place).select(
        key, "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank"))
