"""Landing jobs: records from crawled exchanges, keyed readings tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.functions.specs import compiled_spec_array
from pollwright.operators.extract import evaluate_specs, successful_exchanges
from pollwright.operators.nodes import member_text
from pollwright.operators import records as rec
from pollwright.session import configure, scratch_path
from pollwright.sources.tables import endpoints, responses


def crawled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every successful exchange of a descriptor with a
    ``key_records`` spec (its last such spec), with fetch and store times."""
    configure(spark)
    d = endpoints(spark, folder)
    d = d.select("id", "output", compiled_spec_array(d).alias("specs"))
    last = F.filter("specs", lambda s: s["name"] == "key_records")
    d = d.withColumn("specs", F.slice(last, -1, 1)).where(F.size("specs") > 0)
    ex = successful_exchanges(responses(spark, folder), "endpoint_id", "body", "fetched_at", "stored_at")
    j = ex.join(d, ex.endpoint_id == d.id, "inner")
    e = evaluate_specs(j).withColumn("r", F.col("results")[0])
    e = e.select("exchange_id", F.col("id").alias("endpoint_id"), "fetched_at", "stored_at", "output",
                 F.col("r.kind").alias("rec_kind"), F.col("r.text").alias("rec_text"),
                 F.col("r.match_kinds").alias("rec_mkinds"), F.col("r.match_texts").alias("rec_mtexts"))
    e = e.withColumn("rec_text", F.when(F.col("rec_kind") == "object",
                                        F.expr("element_at(from_json(concat('[', rec_text, ']'), 'array<string>'), 1)"))
                     .otherwise(F.col("rec_text")))
    return rec.explode_records(e, ["exchange_id", "endpoint_id", "fetched_at", "stored_at"])


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records landed from crawl exchanges, tagged with the output and with
    date moved to pday."""
    r = crawled_records(spark, folder)
    return r.select("exchange_id", "position", "device", "metric", "ts", "value", "pday", "output")


def records_by_pday(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Records per output tag and partition day, counted from the records as they were written: to ``out_dir``
    (default: a new folder of the run), partitioned by pday."""
    out_dir = out_dir or scratch_path(configure(spark), "records")
    r = crawled_records(spark, folder)
    r.write.partitionBy("pday").parquet(out_dir)
    r = spark.read.schema(r.schema).parquet(out_dir)
    return r.groupBy("output", "pday").agg(
        F.count("*").alias("records"), F.count(F.when(F.col("has_both"), 1)).alias("with_both"),
        F.countDistinct("device").alias("devices"))


def _keyed(spark, folder):
    r = crawled_records(spark, folder)
    return r.where(F.col("device").isNotNull() & F.col("metric").isNotNull() & F.col("ts").isNotNull())


def readings_latest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One record per (device, metric, ts), from the latest fetch."""
    r = _keyed(spark, folder).select("device", "metric", "ts", "value", "pday", "exchange_id",
                                     "fetched_at", "position")
    out = rec.latest_records(r)
    return out.select("device", "metric", "ts", "value", "pday", "exchange_id", "copies")


def merge_into_table(spark: SparkSession, target_path: str | None, batch: DataFrame, out_path: str) -> str:
    """Merge ``batch`` into the keyed table at ``target_path`` (None for an
    empty target) and write the result, partitioned by pday, as a new
    version at ``out_path``.  The previous version is left untouched."""
    target = spark.read.schema(_schema(batch)).parquet(target_path) if target_path else None
    merged = rec.merge_records(target, batch)
    merged.write.mode("errorifexists").partitionBy("pday").parquet(out_path)
    return out_path


def _schema(df: DataFrame):
    """Schema for reading a written version back (pday stays a string)."""
    return df.schema


def readings_merge_upsert(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """Records merged batch by batch, in archive (stored_at) order, into a
    keyed readings table; returns the final table."""
    r = _keyed(spark, folder).select("device", "metric", "ts", "value", "pday", "exchange_id",
                                     "fetched_at", "stored_at", "position")
    bounds = r.agg(F.min("stored_at").alias("lo"), F.max("stored_at").alias("hi")).first()
    base = scratch_path(spark, "readings")
    current = None
    if bounds.lo is not None:
        lo, hi = bounds.lo, bounds.hi
        span = (hi - lo) / batches
        for i in range(batches):
            start = lo + span * i
            cond = F.col("stored_at") >= F.lit(start)
            if i < batches - 1:
                cond = cond & (F.col("stored_at") < F.lit(lo + span * (i + 1)))
            batch = r.where(cond).drop("stored_at")
            current = merge_into_table(spark, current, batch, os.path.join(base, f"v{i + 1}"))
    if current is None:
        return r.limit(0).select("device", "metric", "ts", "value", "pday", "exchange_id")
    schema = r.drop("stored_at").schema
    return spark.read.schema(schema).parquet(current).select(
        "device", "metric", "ts", "value", "pday", "exchange_id")


def readings_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, metric and partition day: counts, value range and span."""
    r = readings_latest_dedup(spark, folder)
    return r.groupBy("device", "metric", "pday").agg(
        F.count("*").alias("readings"), F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def _listed(exchanges: DataFrame, *key: str) -> DataFrame:
    """(key..., id, listing): each object with a text id in the bodies, by the latest exchange that lists it."""
    element = "from_json(body, 'array<variant>')"
    rows = exchanges.select(*key, "fetched_at", "exchange_id", "site", F.posexplode_outer(F.expr(element)).alias("position", "el"))
    rows = rows.withColumns({"id": member_text("el", "id", ("string",)), "name": member_text("el", "name", ("string",))}).where("id IS NOT NULL")
    return rows.groupBy(*key, "id").agg(F.max_by(
        F.struct("site", "name"), F.struct("fetched_at", "exchange_id", "position")).alias("listing"))


def site_readings_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings per site, metric and partition day, by the latest lists of sites and of their devices.

    Nothing matches across APIs (application names).  Readings of unlisted devices have no site, and sites that no
    list names have no name."""
    apis = endpoints(spark, folder).where("appname IS NOT NULL").select(F.col("id").alias("endpoint_id"), "appname")
    site = F.regexp_extract("url", r"/sites/([^/]+)/devices\z", 1)
    # A plus sign in a path stands for itself.
    decoded = F.try_url_decode(F.replace(site, F.lit("+"), F.lit("%2B")))
    lists = responses(spark, folder).where((F.col("status") == 200) & (F.col("url").endswith("/sites") | F.col("url").endswith("/devices"))) \
        .join(apis, "endpoint_id").withColumn("site", F.when(site != "", decoded))
    sites = _listed(lists.where(F.col("url").endswith("/sites")), "appname").select(
        "appname", F.col("id").alias("site"), F.col("listing.name").alias("site_name"))
    devices = _listed(lists.where("site IS NOT NULL"), "appname").select("appname", F.col("id").alias("device"), "listing.site")
    readings = rec.latest_records(_keyed(spark, folder).select(
        "device", "metric", "ts", "value", "pday", "exchange_id", "endpoint_id", "fetched_at", "position")).join(apis, "endpoint_id")
    # Readings are added up per device before they meet the lists.
    per_device = readings.groupBy("appname", "device", "metric", "pday").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"), F.count("value").alias("numbers"))
    per_site = per_device.join(devices, ["appname", "device"], "left").groupBy("appname", "site", "metric", "pday").agg(
        F.count("*").alias("devices"), F.sum("n").alias("readings"),
        F.try_divide(F.sum("total"), F.sum("numbers")).alias("avg_value"))
    return per_site.join(sites, ["appname", "site"], "left").select(
        "appname", "site", "site_name", "metric", "pday", "devices", "readings", "avg_value")
