"""SQL steps over ingested rows.

A chain is a list of (name, sql) steps.  The input is registered under a
table name; each step's result is registered under its own name for the
steps after it, and the last result is returned for the sink.  Views are
inlined by Catalyst, so the chain is planned as one query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_step(spark: SparkSession, df: DataFrame, table: str, sql: str | Sequence[str],
             args: dict | None = None) -> DataFrame:
    """Register ``df`` as ``table`` and run ``sql`` (a string, or a list of
    lines joined by spaces) with named parameters ``args``."""
    df.createOrReplaceTempView(table)
    text = sql if isinstance(sql, str) else " ".join(sql)
    return spark.sql(text, args=args or None)


def sql_chain(spark: SparkSession, df: DataFrame, table: str,
              steps: Sequence[tuple[str, str]], args: dict | None = None) -> DataFrame:
    """Run a chain of named SQL steps over ``df`` registered as ``table``."""
    df.createOrReplaceTempView(table)
    out = df
    for name, sql in steps:
        out = spark.sql(sql, args=args or None)
        out.createOrReplaceTempView(name)
    return out
