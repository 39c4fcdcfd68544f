"""Snapshot sources and message sinks.

``index_snapshot`` reads a whole store on every call, with an optional
predicate that the reader pushes down where it can (Parquet, JDBC, or any
connector format such as a search-index connector when one is installed).
``message_sink`` publishes rows as JSON messages: to a message bus through
its Spark connector (for example ``fmt="kafka"`` with its options), or to a
folder of text files when no bus is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def index_snapshot(spark: SparkSession, resource: str, fmt: str = "parquet",
                   where: str | Column | None = None, drop: tuple[str, ...] = ("_id",),
                   **options: str) -> DataFrame:
    """Every matching document of ``resource``; store-internal ids dropped."""
    df = spark.read.format(fmt).options(**options).load(resource)
    if where is not None:
        df = df.where(where)
    return df.drop(*[c for c in drop if c in df.columns])


def to_messages(df: DataFrame, key: str | None = None, exclude: tuple[str, ...] = ("headers",)) -> DataFrame:
    """(key, value) rows: each row as one JSON message, credentials left out."""
    cols = [c for c in df.columns if c not in exclude]
    value = F.to_json(F.struct(*cols)).alias("value")
    return df.select(F.col(key).cast("string").alias("key"), value) if key else df.select(value)


def message_sink(df: DataFrame, target: str, fmt: str = "text", key: str | None = None,
                 mode: str = "append", **options: str) -> None:
    """Publish ``df`` as JSON messages to ``target`` (a topic or a folder)."""
    msgs = to_messages(df, key)
    if fmt == "text":
        msgs.select("value").write.mode(mode).text(target)
    else:
        msgs.write.format(fmt).options(**options).option("topic", target).mode(mode).save()
