"""Tables kept as numbered versions in one folder, so that readers never see a half-written one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the versions whose write has finished, ascending."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/version=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def write_version(df: DataFrame, folder: str) -> int:
    """Write ``df`` as the version after the newest complete one and return its number.

    What a failed write left under that number is replaced."""
    version = max(_complete_versions(df.sparkSession, folder), default=0) + 1
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/version={version}")
    return version


def read_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame | None:
    """The given version or the newest complete one; None where there is none."""
    version = version or max(_complete_versions(spark, folder), default=None)
    return None if version is None else spark.read.parquet(f"{folder.rstrip('/')}/version={version}")
