"""JDBC source and sink.

``jdbc_snapshot`` reads a whole table or subquery on every call (a
snapshot, as the polling source needs); Spark pushes filters and column
pruning into the database.  ``jdbc_sink`` writes a result with a save mode
and raises on failure, so a tick whose write failed does not commit state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON text of a row: ISO-8601 timestamps with microseconds, NULL fields left out.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}


def jdbc_snapshot(spark: SparkSession, url: str, dbtable: str, **props: str) -> DataFrame:
    """Read ``dbtable`` (a table name or a parenthesised subquery) whole."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", dbtable).options(**props).load()


def rows_as_json(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as one JSON document (NULL columns omitted), with ``key``."""
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("doc")
    return df.select(F.col(key), doc) if key else df.select(doc)


def jdbc_sink(df: DataFrame, url: str, dbtable: str, mode: str = "append", **props: str) -> None:
    """Write ``df`` to ``dbtable``; errors propagate to the caller."""
    df.write.mode(mode).jdbc(url, dbtable, properties=props)
