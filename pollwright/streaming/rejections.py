"""Bulk rejections per node and ten-minute window, streamed from an archive whose rows may arrive late.

A counter's change depends on the reading before it, which may arrive later.  So a window is summed only once the
watermark has passed its end: the latest fetch seen, less the longest delay.  Until then its readings wait in the
stream's state, beside each node's last reading of the windows already written.

Each micro-batch reads the state that the batch before it left, writes the windows that it completes, then writes
its own state, each in a folder of its number.  A batch that runs again after a failure or a restart replaces its
folders, so every window stands in the table once, wherever the stream stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwright.plans.monitoring import bulk_rejected_readings
from pollwright.session import configure, scratch_path
from pollwright.sources.tables import responses

LATEST_HOURS = 48
WINDOW = "10 minutes"
NODE = ("endpoint_id", "ip")
READING = "endpoint_id string, ip string, fetched_at timestamp, exchange_id bigint, value bigint, written boolean"
WINDOWS = "endpoint_id string, ip string, window_start timestamp, deltas bigint, rejected bigint, resets bigint"


def complete_windows(readings: DataFrame, until: int | None) -> tuple[DataFrame, DataFrame]:
    """(windows, state): sums of the windows that end by ``until`` (epoch microseconds), or all for None, and the readings still needed.

    ``readings`` has the columns of READING; those ``written`` belong to windows summed before.
    """
    end = F.unix_micros(F.window("fetched_at", WINDOW)["end"])
    rows = readings.withColumn("complete", F.lit(True) if until is None else end <= F.lit(until))
    node = Window.partitionBy(*NODE).orderBy("fetched_at", "exchange_id")
    rows = rows.withColumns({"before": F.lag("value").over(node), "next": F.lead("complete").over(node)})
    delta = F.col("value") - F.col("before")
    windows = rows.where("complete AND NOT written AND before IS NOT NULL").groupBy(
        *NODE, F.window("fetched_at", WINDOW)["start"].alias("window_start")).agg(
        F.count("*").alias("deltas"), F.sum(F.when(delta < 0, F.col("value")).otherwise(delta)).alias("rejected"),
        F.count(F.when(delta < 0, 1)).alias("resets"))
    # Of the complete readings only each node's last one is needed again.
    state = rows.where("NOT complete OR next IS NULL OR NOT next").select(
        *NODE, "fetched_at", "exchange_id", "value", F.col("complete").alias("written"))
    return windows, state


def stream_windows(spark: SparkSession, source: str, target: str) -> None:
    """Read the archive files that are new in ``source`` and write the windows they complete under ``target``.

    Progress, state and windows all lie in ``target``, so a later call goes on where this one stopped.  All files
    that are new make one micro-batch, since the order of files written together says nothing about time.
    """
    def saved(batch: int) -> DataFrame:
        return spark.read.schema(READING).parquet(f"{target}/state/batch={batch}") if batch >= 0 else spark.createDataFrame([], READING)

    def each(batch: DataFrame, number: int) -> None:
        state = saved(number - 1)
        # Copies of an exchange that was summed before lie behind the last written reading of their node.
        closed = state.where("written").select(*NODE, F.struct("fetched_at", "exchange_id").alias("closed"))
        exchanges = batch.where((F.col("status") == 200) & F.col("url").contains("/_cat/thread_pool"))
        new = bulk_rejected_readings(exchanges).withColumn("written", F.lit(False)).join(closed, list(NODE), "left").where(
            F.col("closed").isNull() | (F.struct("fetched_at", "exchange_id") > F.col("closed"))).drop("closed")
        readings = state.unionByName(new).dropDuplicates([*NODE, "exchange_id"])
        readings.write.mode("overwrite").parquet(f"{target}/readings/batch={number}")
        readings = spark.read.schema(READING).parquet(f"{target}/readings/batch={number}")
        latest = readings.agg(F.max(F.unix_micros("fetched_at")) - LATEST_HOURS * 3_600_000_000).first()[0]
        windows, state = complete_windows(readings, latest)
        windows.write.mode("overwrite").parquet(f"{target}/windows/batch={number}")
        state.write.mode("overwrite").parquet(f"{target}/state/batch={number}")

    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).parquet(source)
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{target}/progress").foreachBatch(
        each).start().awaitTermination()


def close_windows(spark: SparkSession, target: str) -> None:
    """Write the windows still open, as those of the batch to come.

    If more files arrive, that batch replaces them by what is complete then."""
    last = spark.read.parquet(f"{target}/state").agg(F.max("batch")).first()[0]
    if last is not None:
        windows, _ = complete_windows(spark.read.schema(READING).parquet(f"{target}/state/batch={last}"), None)
        windows.write.mode("overwrite").parquet(f"{target}/windows/batch={last + 1}")


def written_windows(spark: SparkSession, target: str) -> DataFrame:
    """The table of windows under ``target``."""
    return spark.read.schema(WINDOWS).parquet(f"{target}/windows").drop("batch")


def rejection_window_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bulk rejections per node and window, from the archive read as a stream.

    A later run with the same ``target`` reads only what has arrived since."""
    target = target or scratch_path(configure(spark), "rejections")
    # Spark streams a table of one file only if it is named by a pattern.
    stream_windows(spark, f"{folder}/responses.parque[t]", target)
    close_windows(spark, target)
    return written_windows(spark, target)


def rejection_window_stream_resume(spark: SparkSession, folder: str, stops: tuple[float, ...] = (0.3, 0.6)) -> DataFrame:
    """The same table, from an archive that arrives in order of storage and a stream that stops in between.

    ``stops`` are the shares of the archive after which the stream has read all there is, stops, and starts again
    from its saved progress once more has arrived."""
    base = scratch_path(configure(spark), "rejections-resumed")
    archive = responses(spark, folder)
    stored = F.unix_micros("stored_at")
    cuts = archive.agg(F.percentile_approx(stored, [*stops, 1.0], 10_000)).first()[0]
    for after, until in zip([None, *cuts], cuts or []):
        part = archive.where(stored <= until) if after is None else archive.where((stored > after) & (stored <= until))
        part.write.mode("append").parquet(f"{base}/source")
        stream_windows(spark, f"{base}/source", f"{base}/table")
        close_windows(spark, f"{base}/table")
    return written_windows(spark, f"{base}/table")
