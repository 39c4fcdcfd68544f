"""Helpers the corpus operators share: hashing, bounded training samples, checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.session import checkpoint_dir


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage there.

    Later reads survive the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def uniform(*columns: Column, seed: int = 0) -> Column:
    """A number in (0, 1) that depends only on ``columns`` and ``seed``."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) / F.lit(float(1 << 53))


def fold(key: Column, folds: int) -> Column:
    """The crc32 of ``key`` as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def stratified_sample(df: DataFrame, stratum: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``stratum``, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so reruns agree.  One small row per value of
    ``stratum`` reaches the driver; rows whose ``stratum`` is NULL are left out.
    """
    sizes = df.where(F.col(stratum).isNotNull()).groupBy(stratum).count().collect()
    if not sizes:
        return df.limit(0)
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row[0], min(1.0, most / row[1]))])
    return df.where(uniform(F.col(key), seed=7) < share[F.col(stratum)])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``docs`` for each of the labels 0 and 1 that ``labels`` gives their ``key``.

    The sample is drawn from the labels, so its size is bounded before the texts are read, and
    only the texts it names leave their tasks.
    """
    chosen = stratified_sample(labels.select(key, label).where(F.col(label).isin(0, 1)), label, key, most)
    return docs.join(F.broadcast(chosen), key)
