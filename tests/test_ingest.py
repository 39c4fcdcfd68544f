"""Laying out an archive for ingestion, on made-up rows."""

from pyspark.sql import functions as F

from pollwright.streaming import jobs


def test_a_larger_archive_gives_more_files(spark, tmp_path):
    archive = spark.range(2000).select("id", F.timestamp_seconds("id").alias("stored_at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that few rows fill many files
    try:
        assert jobs.stage_archive(archive, f"{tmp_path}/a") == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    held = spark.read.parquet(f"{tmp_path}/a").groupBy(F.input_file_name()).agg(F.min("id").alias("a"), F.max("id").alias("b"))
    ends = sorted((r.a, r.b) for r in held.collect())
    assert all(x[1] < y[0] for x, y in zip(ends, ends[1:]))
