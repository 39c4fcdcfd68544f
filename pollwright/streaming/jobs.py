"""Structured Streaming jobs: snapshot ticks and archive ingestion.

Every stream keeps its progress in a checkpoint under the cluster's shared
checkpoint folder, so a stopped job resumes where it stopped.
"""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.operators.descriptors import enabled
from pollwright.session import configure, scratch_path
from pollwright.sources.tables import RESPONSE_COLUMNS, endpoints, responses

TICK_INTERVAL = "10 seconds"


def snapshot_ticks(spark: SparkSession, read_snapshot, step, out_path: str, checkpoint: str,
                   ticks: int, interval: str = TICK_INTERVAL):
    """Run ``step(snapshot_df, tick)`` on a fresh snapshot once per tick.

    A rate source is the clock; each micro-batch re-reads the whole table
    (no offsets or de-duplication across ticks) and appends the step's
    result, tagged with the tick number, to ``out_path``.  Stops after
    ``ticks`` ticks.
    """
    def each(batch_df: DataFrame, batch_id: int) -> None:
        tick = batch_id + 1
        if tick > ticks:
            return
        res = step(read_snapshot(), tick)
        res.write.mode("overwrite").parquet(os.path.join(out_path, f"tick={tick:06d}"))

    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    q = clock.writeStream.trigger(processingTime=interval).option("checkpointLocation", checkpoint) \
        .foreachBatch(each).start()
    try:
        while True:
            progress = q.recentProgress
            done = [p for p in progress if p.get("batchId", -1) >= ticks - 1 and p.get("numInputRows", 0) >= 0]
            if done or q.exception() is not None:
                break
            time.sleep(0.5)
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def poll_tick_counts(spark: SparkSession, folder: str, ticks: int = 3, interval: str = TICK_INTERVAL) -> DataFrame:
    """On every tick, re-read the descriptor table and count its rows and
    enabled rows."""
    configure(spark)
    base = scratch_path(spark, "poll-ticks")

    def step(df: DataFrame, tick: int) -> DataFrame:
        return df.agg(F.count("*").alias("rows"), F.count(F.when(enabled(), 1)).alias("enabled")) \
            .select(F.lit(tick).cast("bigint").alias("tick"), "rows", "enabled")

    out = os.path.join(base, "out")
    snapshot_ticks(spark, lambda: endpoints(spark, folder), step, out, os.path.join(base, "ckpt"), ticks, interval)
    return spark.read.parquet(out).select("tick", "rows", "enabled")


def stage_archive(archive: DataFrame, path: str) -> int:
    """Add the archive to ``path`` as files that each hold one stretch of
    stored_at, the shape in which an archive arrives.  A larger archive gives
    more files, not larger ones.  Returns the number of files in ``path``."""
    archive.repartitionByRange("stored_at").sortWithinPartitions("stored_at").write.mode("append").parquet(path)
    return len(archive.sparkSession.read.parquet(path).inputFiles())


def ingest_exchanges(spark: SparkSession, source: str, target: str, checkpoint: str,
                     files_per_batch: int = 1) -> None:
    """Stream archive files from ``source`` into the clean exchange table at
    ``target``: one row per exchange_id, late rows kept.

    Each micro-batch drops repeats within itself and against the rows
    earlier batches wrote, then writes its own folder ``batch=<id>`` in
    overwrite mode: a replayed batch replaces its own output and adds no
    rows.  Copies of an exchange are identical, stored_at included, so the
    check against earlier batches reads only their rows with the same
    stored_at values (filter pushed into the scan).  Progress is kept in
    ``checkpoint``; runs use the available-now trigger and stop when the
    source is drained, so a later run resumes with the files added since.
    """
    schema = spark.read.parquet(source).schema

    def each(batch: DataFrame, batch_id: int) -> None:
        b = batch.dropDuplicates(["exchange_id"])
        prev = read_batches(spark, target, schema)
        if prev is not None:
            lo_hi = b.agg(F.min("stored_at").alias("lo"), F.max("stored_at").alias("hi")).first()
            prev = prev.where(
                (F.col("batch") < batch_id)
                & (F.col("stored_at") >= F.lit(lo_hi.lo)) & (F.col("stored_at") <= F.lit(lo_hi.hi))
            ).select("exchange_id")
            b = b.join(prev, "exchange_id", "left_anti")
        b.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    q = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint) \
        .foreachBatch(each).start()
    q.awaitTermination()


def read_batches(spark: SparkSession, target: str, schema) -> DataFrame | None:
    """The rows written so far, with their ``batch`` number; None if none."""
    from pyspark.errors import AnalysisException
    from pyspark.sql.types import IntegerType, StructField, StructType

    full = StructType(list(schema.fields) + [StructField("batch", IntegerType())])
    try:
        return spark.read.schema(full).parquet(target)
    except AnalysisException:
        return None


def exchange_ingest_stream(spark: SparkSession, folder: str, batches: int = 8) -> DataFrame:
    """Stream the archive into a clean exchange table, stopping half way and
    resuming from the saved progress; returns the final table.  Each half takes
    about half of the ``batches``, of as many files as that needs."""
    configure(spark)
    base = scratch_path(spark, "ingest")
    src, tgt, ckpt = (os.path.join(base, n) for n in ("source", "target", "ckpt"))
    r = responses(spark, folder).select(*RESPONSE_COLUMNS)
    cut = r.agg(F.expr("percentile_approx(unix_micros(stored_at), 0.5)").alias("m")).first().m
    first = r.where(F.unix_micros("stored_at") <= cut)
    second = r.where(F.unix_micros("stored_at") > cut)
    half = max(1, batches // 2)
    staged = stage_archive(first, src)
    ingest_exchanges(spark, src, tgt, ckpt, math.ceil(staged / half))
    # New files arrive while the job is stopped; the restart picks them up.
    added = stage_archive(second, src) - staged
    ingest_exchanges(spark, src, tgt, ckpt, math.ceil(added / half))
    return read_batches(spark, tgt, r.schema).select(*RESPONSE_COLUMNS)
