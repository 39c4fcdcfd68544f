"""Readers for the service's tables stored as Parquet in one folder.

``folder/<name>.parquet`` holds each table.  Readers only name the columns
they return, so Spark prunes the scan to them and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DESCRIPTOR_COLUMNS = [
    "id", "metaref", "metastat", "logtype", "appname", "apptype", "ip", "url",
    "method", "schedule", "output", "headers", "params", "metrics", "metrics2",
]
RESPONSE_COLUMNS = [
    "exchange_id", "endpoint_id", "method", "url", "form", "status", "body",
    "fetched_at", "stored_at",
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The endpoint descriptor table, every column as stored."""
    return table(spark, folder, "endpoints")


def poll_state(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "poll_state")


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """The archive of recorded exchanges (may hold repeats of an exchange)."""
    return table(spark, folder, "responses")


def endpoint_changes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "endpoint_changes")


def app_runs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "app_runs")


def once_per_exchange(df: DataFrame, key: str = "exchange_id") -> DataFrame:
    """Collapse archive repeats: rows equal in ``key`` are copies.

    Callers filter and project first so that only the needed columns of the
    needed rows are shuffled.
    """
    return df.dropDuplicates([key])


def successful(df: DataFrame) -> DataFrame:
    """Exchanges whose status is exactly 200."""
    return df.where(F.col("status") == 200)
