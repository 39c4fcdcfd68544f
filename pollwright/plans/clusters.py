"""Reports on whole search clusters, from all the endpoints that one application name covers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwright.operators.timeline import with_latest_before
from pollwright.plans import monitoring
from pollwright.session import scratch_path
from pollwright.sources.tables import endpoints

SEVERITY = ("green", "yellow", "red")


def cluster_names(spark: SparkSession, folder: str) -> DataFrame:
    """(endpoint_id, cluster) for every descriptor with an application name."""
    return endpoints(spark, folder).where("appname IS NOT NULL").select(
        F.col("id").alias("endpoint_id"), F.col("appname").alias("cluster"))


def cluster_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, worst health, nodes, disk, heap and rejected bulk requests per cluster and UTC day.

    A cluster is the application name of its descriptors.  Figures are added up per endpoint and day before they
    meet, so only small rows are joined.  A day without any figure has no row."""
    day = F.to_date("fetched_at").alias("day")
    severity = F.array_position(F.array(*map(F.lit, SEVERITY)), F.col("status"))
    rejected = monitoring.rejection_changes(monitoring.thread_pool_readings(spark, folder))
    parts = [
        monitoring.index_growth_daily(spark, folder).select("endpoint_id", "day", F.col("last_docs").alias("docs")),
        monitoring.health_readings(spark, folder).groupBy("endpoint_id", day).agg(
            F.max(F.nullif(severity, F.lit(0))).alias("severity"), F.min("node_total").alias("min_nodes")),
        monitoring.shard_balance(spark, folder).groupBy("endpoint_id", F.to_date("at").alias("day")).agg(F.max("max_disk").alias("max_disk")),
        monitoring.node_readings(spark, folder).groupBy("endpoint_id", day).agg(F.max("heap_pct").alias("max_heap")),
        rejected.groupBy("endpoint_id", F.to_date("at").alias("day")).agg(F.sum("delta").alias("rejected")),
    ]
    figures = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    days = figures.join(cluster_names(spark, folder), "endpoint_id").groupBy("cluster", "day").agg(
        F.max("docs").alias("docs"), F.get(F.array(*map(F.lit, SEVERITY)), (F.max("severity") - 1).cast("int")).alias("worst_status"),
        F.min("min_nodes").alias("min_nodes"), F.max("max_disk").alias("max_disk"), F.max("max_heap").alias("max_heap"),
        F.sum("rejected").alias("rejected"))
    return days.where(F.coalesce(*[F.col(c).cast("string") for c in days.columns[2:]]).isNotNull())


def rejection_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's rejected bulk requests with its load, heap and disk use and its cluster's health at that time.

    Every part comes from the latest poll that read it, no later than the rejections, so later polls change no row.
    A part that was never read is NULL."""
    names = cluster_names(spark, folder)
    rejected = monitoring.rejection_changes(monitoring.thread_pool_readings(spark, folder)).where("delta > 0").select(
        "endpoint_id", "ip", "exchange_id", F.col("at").alias("fetched_at"), F.col("delta").alias("rejected"))
    nodes = monitoring.node_readings(spark, folder).select(
        "endpoint_id", "ip", "exchange_id", "fetched_at", F.struct(F.col("fetched_at").alias("polled_at"), "heap_pct", "load").alias("node"))
    disks = monitoring.allocation_rows(spark, folder).where("ip IS NOT NULL").groupBy("endpoint_id", "ip", "exchange_id", "fetched_at").agg(
        F.min_by(F.struct(F.col("disk_pct").cast("int").alias("disk_pct")), "pos").alias("disk"))
    rows = rejected.unionByName(nodes, allowMissingColumns=True).unionByName(disks, allowMissingColumns=True).join(names, "endpoint_id")
    # At equal times, polls come before the rejections that look back at them.
    rows = rows.withColumn("place", F.struct(F.col("rejected").isNotNull(), "exchange_id"))
    so_far = Window.partitionBy("cluster", "ip").orderBy("fetched_at", "place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("node", "disk")}).where("rejected IS NOT NULL")
    health = monitoring.health_readings(spark, folder).join(names, "endpoint_id").select(
        "cluster", "fetched_at", "status", F.struct(F.lit(False), "exchange_id").alias("place"))
    # The timeline is read twice; the rows on it are few and took long to extract.
    path = scratch_path(spark, "rejections-and-health")
    rows.unionByName(health, allowMissingColumns=True).write.parquet(path)
    rows = with_latest_before(spark.read.parquet(path), "cluster", F.col("status"), F.col("status").isNotNull(), tie="place")
    return rows.where("rejected IS NOT NULL").select(
        "cluster", "endpoint_id", "ip", "exchange_id", F.col("fetched_at").alias("at"), "rejected", "node.*", "disk.disk_pct",
        F.col("before").alias("status"))
