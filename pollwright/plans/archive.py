"""Jobs over the archive of recorded exchanges: cleaning, outcomes, load.

Counting jobs deduplicate on (group keys, exchange_id) after projecting away
the body, so a repeat costs a small row in the shuffle, not a body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.plans.monitoring import url_host
from pollwright.session import configure, scratch_path
from pollwright.sources.tables import RESPONSE_COLUMNS, endpoints, responses


def exchange_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exchange_id with its columns and the number of copies."""
    configure(spark)
    r = responses(spark, folder)
    others = [c for c in RESPONSE_COLUMNS if c != "exchange_id"]
    return r.groupBy("exchange_id").agg(
        *[F.any_value(c).alias(c) for c in others], F.count("*").alias("copies")
    )


def split_status(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ok, failed): status exactly 200, and everything else."""
    ok = F.col("status") == 200
    return df.where(ok), df.where(~ok | F.col("status").isNull())


def failed_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    """Exchanges that did not succeed, with status and body, once each."""
    configure(spark)
    _, failed = split_status(responses(spark, folder))
    return failed.select("exchange_id", "endpoint_id", "url", "status", "body", "fetched_at") \
        .dropDuplicates(["exchange_id"])


def exchange_outcomes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Exchanges per endpoint and status, success meaning exactly 200.

    The failed exchanges are written to ``out_dir``/failures (default: a new folder of the run)."""
    out_dir = out_dir or scratch_path(configure(spark), "outcomes")
    failed_exchanges(spark, folder).write.parquet(f"{out_dir}/failures")
    r = responses(spark, folder).select("exchange_id", "endpoint_id", "status", "fetched_at")
    r = r.dropDuplicates(["exchange_id"])
    return r.groupBy("endpoint_id", "status").agg(
        F.count("*").alias("exchanges"), F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    ).withColumn("ok", F.coalesce(F.col("status") == 200, F.lit(False))) \
        .select("endpoint_id", "status", "ok", "exchanges", "first_at", "last_at")


def endpoint_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of successful exchanges per endpoint, failures by class."""
    configure(spark)
    r = responses(spark, folder).select("exchange_id", "endpoint_id", "status", "fetched_at")
    r = r.dropDuplicates(["exchange_id"])
    s = F.col("status")
    g = r.groupBy("endpoint_id", F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("exchanges"),
        F.count(F.when(s == 200, 1)).alias("ok"),
        F.count(F.when((s >= 400) & (s <= 499), 1)).alias("client_err"),
        F.count(F.when((s >= 500) & (s <= 599), 1)).alias("server_err"),
    )
    g = g.withColumn("other", F.col("exchanges") - F.col("ok") - F.col("client_err") - F.col("server_err"))
    return g.withColumn("ok_ratio", F.col("ok") / F.col("exchanges"))


def late_exchanges(spark: SparkSession, folder: str, threshold_s: float = 3600.0) -> DataFrame:
    """Exchanges stored more than ``threshold_s`` seconds after their fetch."""
    configure(spark)
    r = responses(spark, folder).select("exchange_id", "endpoint_id", "fetched_at", "stored_at")
    delay = (F.unix_micros("stored_at") - F.unix_micros("fetched_at")) / F.lit(1e6)
    r = r.withColumn("delay_s", delay).where(F.col("delay_s") > threshold_s)
    return r.dropDuplicates(["exchange_id"])


def hourly_request_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, POSTs, failures and body bytes per host and hour."""
    configure(spark)
    r = responses(spark, folder).select(
        "exchange_id", url_host("url", ":/?").alias("host"), F.date_trunc("hour", "fetched_at").alias("hour"),
        "method", "status", F.octet_length("body").alias("bytes"),
    ).dropDuplicates(["exchange_id"])
    return r.groupBy("host", "hour").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.upper("method") == "POST", 1)).alias("posts"),
        F.count(F.when(~(F.col("status") == 200) | F.col("status").isNull(), 1)).alias("failed"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("body_bytes"),
    )


def body_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile body size per endpoint."""
    configure(spark)
    r = responses(spark, folder).where(F.col("status") == 200) \
        .select("exchange_id", "endpoint_id", F.octet_length("body").cast("bigint").alias("size")) \
        .dropDuplicates(["exchange_id"])
    g = r.groupBy("endpoint_id").agg(
        F.count("*").alias("n"), F.max("size").alias("max_bytes"),
        F.percentile_approx("size", [0.5, 0.99], accuracy).alias("q"),
    )
    return g.select("endpoint_id", "n", "max_bytes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange counts by application type and status, with subtotals per
    application type (level 1) and a grand total (level 2)."""
    configure(spark)
    r = responses(spark, folder).select("exchange_id", "endpoint_id", "status").dropDuplicates(["exchange_id"])
    d = endpoints(spark, folder).select(F.col("id"), "apptype")
    j = r.join(d, r.endpoint_id == d.id, "left")
    g = j.rollup("apptype", "status").agg(
        F.count("*").alias("exchanges"), (F.grouping("apptype") + F.grouping("status")).alias("gid"))
    return g.select("apptype", "status", F.col("gid").cast("int").alias("level"), "exchanges")


def rest_log_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One text log line per successful exchange of a fully labelled
    descriptor: [ip] [logtype] [url] [appname] time [INFO] body.

    The lines are also written as text to ``out_dir``/lines (default: a new folder of the run)."""
    out_dir = out_dir or scratch_path(configure(spark), "log")
    r = responses(spark, folder).where(F.col("status") == 200) \
        .select("exchange_id", "endpoint_id", "url", "fetched_at", "body")
    d = endpoints(spark, folder).select("id", "ip", "logtype", "appname", "method") \
        .dropna(subset=["ip", "logtype", "appname", "method"])
    j = r.join(d, r.endpoint_id == d.id, "inner")
    line = F.concat(
        F.lit("["), F.col("ip"), F.lit("]\t["), F.col("logtype"), F.lit("]\t["), F.col("url"),
        F.lit("]\t["), F.col("appname"), F.lit("]\t"), F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss"),
        F.lit(" [INFO] "), F.col("body"),
    )
    j.select("exchange_id", line.alias("line")).dropDuplicates(["exchange_id"]).write.parquet(f"{out_dir}/table")
    lines = spark.read.parquet(f"{out_dir}/table")
    lines.select("line").write.text(f"{out_dir}/lines")
    return lines


# Reference SQL (DuckDB dialect) for the jobs above, over the tables as views.
EXCHANGES_ONCE = "(SELECT DISTINCT ON (exchange_id) * FROM responses ORDER BY exchange_id)"

EXCHANGE_DEDUP_SQL = """
SELECT exchange_id, any_value(endpoint_id) AS endpoint_id, any_value(method) AS method,
       any_value(url) AS url, any_value(form) AS form, any_value(status) AS status,
       any_value(body) AS body, any_value(fetched_at) AS fetched_at, any_value(stored_at) AS stored_at,
       count(*) AS copies
FROM responses GROUP BY exchange_id
"""

EXCHANGE_OUTCOMES_SQL = f"""
SELECT endpoint_id, status, coalesce(status = 200, false) AS ok, count(*) AS exchanges,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM {EXCHANGES_ONCE} GROUP BY endpoint_id, status
"""

ENDPOINT_AVAILABILITY_SQL = f"""
SELECT endpoint_id, CAST(fetched_at AS DATE) AS day, count(*) AS exchanges,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_err,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_err,
       count(*) FILTER (WHERE NOT (status = 200 OR status BETWEEN 400 AND 599) OR status IS NULL) AS other,
       count(*) FILTER (WHERE status = 200) / count(*) AS ok_ratio
FROM {EXCHANGES_ONCE} GROUP BY 1, 2
"""

LATE_EXCHANGES_SQL = f"""
SELECT exchange_id, endpoint_id, fetched_at, stored_at,
       (epoch_us(stored_at) - epoch_us(fetched_at)) / 1e6 AS delay_s
FROM {EXCHANGES_ONCE} WHERE (epoch_us(stored_at) - epoch_us(fetched_at)) / 1e6 > 3600
"""

HOURLY_REQUEST_VOLUME_SQL = f"""
SELECT lower(regexp_extract(url, '://([^:/?]*)', 1)) AS host, date_trunc('hour', fetched_at) AS hour,
       count(*) AS requests, count(*) FILTER (WHERE upper(method) = 'POST') AS posts,
       count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failed,
       coalesce(sum(octet_length(encode(body))), 0) AS body_bytes
FROM {EXCHANGES_ONCE} GROUP BY 1, 2
"""

STATUS_ROLLUP_SQL = f"""
SELECT e.apptype, r.status, CAST(grouping(e.apptype) + grouping(r.status) AS INTEGER) AS level, count(*) AS exchanges
FROM {EXCHANGES_ONCE} r LEFT JOIN endpoints e ON r.endpoint_id = e.id
GROUP BY ROLLUP (e.apptype, r.status)
"""
