"""Cluster-monitoring analyses over the archive of recorded exchanges.

Bodies are parsed where they are read (no shuffle of bodies).  Archive
repeats of an exchange are removed after extraction, on the small extracted
rows: inside a window sorted by (fetched_at, exchange_id) a copy sits next
to its original and is dropped there, so deduplication costs no extra
shuffle.  Windows partition by node (endpoint, ip), which splits even the
hottest endpoint into one partition per node, or by endpoint and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwright.operators.nodes import element_rows, member_text, node_rows
from pollwright.operators.timeline import with_previous
from pollwright.session import configure
from pollwright.sources.tables import responses

ORDER = ("fetched_at", "exchange_id")


def successful_with(spark: SparkSession, folder: str, url_part: str | list[str],
                    cols=("exchange_id", "endpoint_id", "fetched_at", "body")) -> DataFrame:
    """Status-200 exchanges whose url contains ``url_part`` (repeats kept)."""
    configure(spark)
    r = responses(spark, folder)
    parts = [url_part] if isinstance(url_part, str) else url_part
    cond = None
    for p in parts:
        c = F.col("url").contains(p)
        cond = c if cond is None else (cond | c)
    return r.where((F.col("status") == 200) & cond).select(*cols)


def drop_adjacent_copies(df: DataFrame, part: list[str], order=ORDER) -> DataFrame:
    """Drop archive copies: rows whose predecessor in the window has the same
    exchange_id.  Later windows with the same partitioning reuse the sort."""
    w = Window.partitionBy(*part).orderBy(*order)
    return (
        df.withColumn("__prev_x", F.lag("exchange_id").over(w))
        .where(F.col("__prev_x").isNull() | (F.col("__prev_x") != F.col("exchange_id")))
        .drop("__prev_x")
    )


def _nonneg_int(c: str):
    return F.when(F.col(c).rlike(r"^\s*\+?[0-9]+\s*$"), F.expr(f"try_cast(`{c}` AS BIGINT)"))


# ------------------------------------------------------------------ node readings

NODE_KEYS = {
    "heap_txt": ("heap.percent", ("string", "number")),
    "ram_txt": ("ram.percent", ("string", "number")),
    "load_txt": ("load", ("string", "number")),
    "query_txt": ("search.query_current", ("string", "number")),
}


def node_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per-node load, heap, memory and search readings from each successful
    ``_cat/nodes`` exchange, each value read from the node's own object."""
    ex = successful_with(spark, folder, "/_cat/nodes")
    rows = node_rows(ex, NODE_KEYS, keep=["exchange_id", "endpoint_id", "fetched_at"])
    rows = rows.select(
        "exchange_id", "endpoint_id", "ip", "fetched_at",
        F.expr("try_cast(heap_txt AS INT)").alias("heap_pct"),
        F.expr("try_cast(ram_txt AS INT)").alias("ram_pct"),
        F.expr("try_cast(load_txt AS DOUBLE)").alias("load"),
        F.expr("try_cast(query_txt AS INT)").alias("query_current"),
    )
    return rows.dropDuplicates(["exchange_id", "ip"])


def thread_pool_readings(spark: SparkSession, folder: str, counters=("bulk.rejected",)) -> DataFrame:
    """(exchange_id, endpoint_id, fetched_at, ip, counter, value) for each
    counter given as a string holding a non-negative integer."""
    ex = successful_with(spark, folder, "/_cat/thread_pool")
    keys = {f"c{i}": (c, ("string",)) for i, c in enumerate(counters)}
    rows = node_rows(ex, keys, keep=["exchange_id", "endpoint_id", "fetched_at"])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("counter"), _nonneg_int(f"c{i}").alias("value"))
        for i, c in enumerate(counters)
    ]))
    out = rows.select("exchange_id", "endpoint_id", "fetched_at", "ip", stacked.alias("cv"))
    return out.select("exchange_id", "endpoint_id", "fetched_at", "ip", "cv.counter", "cv.value") \
        .where(F.col("value").isNotNull())


def bulk_rejected_readings(exchanges: DataFrame) -> DataFrame:
    """(endpoint_id, ip, fetched_at, exchange_id, value) of the bulk rejection counter, from thread-pool exchanges."""
    rows = node_rows(exchanges, {"text": ("bulk.rejected", ("string",))}, keep=["exchange_id", "endpoint_id", "fetched_at"])
    return rows.select("endpoint_id", "ip", "fetched_at", "exchange_id", _nonneg_int("text").alias("value")).where(
        "value IS NOT NULL")


def node_rejections_between_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread-pool node: polls, intervals and bulk rejections added
    between successive polls (a drop in the counter is a restart)."""
    rd = thread_pool_readings(spark, folder, ("bulk.rejected",))
    part = ["endpoint_id", "ip"]
    rd = drop_adjacent_copies(rd, part)
    w = Window.partitionBy(*part).orderBy(*ORDER)
    prev = F.lag("value").over(w)
    added = F.when(prev.isNull(), None).when(F.col("value") >= prev, F.col("value") - prev) \
        .otherwise(F.col("value"))
    rd = rd.withColumn("added", added)
    return rd.groupBy(*part).agg(
        F.count("*").alias("polls"),
        (F.count("*") - 1).alias("intervals"),
        F.coalesce(F.sum("added"), F.lit(0)).cast("bigint").alias("rejections"),
    )


def counter_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each node's cumulative rejection counters between polls."""
    return rejection_changes(thread_pool_readings(spark, folder, ("bulk.rejected", "index.rejected", "search.rejected")))


def rejection_changes(rd: DataFrame) -> DataFrame:
    """Change of each counter of ``thread_pool_readings`` from one poll of its node to the next."""
    part = ["endpoint_id", "ip", "counter"]
    rd = drop_adjacent_copies(rd, part)
    w = Window.partitionBy(*part).orderBy(*ORDER)
    prev_v = F.lag("value").over(w)
    rd = rd.withColumn("prev_v", prev_v).withColumn("prev_at", F.lag("fetched_at").over(w))
    rd = rd.where(F.col("prev_v").isNotNull())
    reset = F.col("value") < F.col("prev_v")
    return rd.select(
        "endpoint_id", "ip", "counter", F.col("fetched_at").alias("at"), "exchange_id", "prev_at",
        F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("prev_v")).alias("delta"),
        reset.alias("reset"),
    )


# ------------------------------------------------------------------ cluster level

def count_readings(spark: SparkSession, folder: str) -> DataFrame:
    """(exchange_id, endpoint_id, fetched_at, docs) from ``_cat/count``."""
    ex = successful_with(spark, folder, "/_cat/count")
    txt = F.expr("IF(" + _kind("v") + " = 'string', variant_get(v, '$', 'string'), NULL)")
    v = F.expr("try_variant_get(try_parse_json(body), '$[0].count')")
    out = ex.select("exchange_id", "endpoint_id", "fetched_at", v.alias("v"))
    out = out.withColumn("docs_txt", txt).withColumn("docs", _nonneg_int("docs_txt"))
    return out.where(F.col("docs").isNotNull()).select("exchange_id", "endpoint_id", "fetched_at", "docs")


def _kind(v: str) -> str:
    from pollwright.functions.jsonpath import kind_of_variant

    return kind_of_variant(v)


def index_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Indexing rate in documents per second from successive counts."""
    c = with_previous(count_readings(spark, folder), "endpoint_id", ["docs", "fetched_at"]).where("previous IS NOT NULL")
    secs = (F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")) / F.lit(1e6)
    return c.select(
        "endpoint_id", "exchange_id", F.col("fetched_at").alias("at"), "docs",
        (F.col("docs") - F.col("previous.docs")).alias("delta"), secs.alias("seconds"),
    ).withColumn("rate", F.when(F.col("seconds") == 0, None).otherwise(F.col("delta") / F.col("seconds")))


def index_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily document growth from the first and last count of each day."""
    c = count_readings(spark, folder).dropDuplicates(["exchange_id"])
    c = c.withColumn("day", F.to_date("fetched_at"))
    key = F.struct("fetched_at", "exchange_id")
    g = c.groupBy("endpoint_id", "day").agg(
        F.count("*").alias("polls"),
        F.min_by("docs", key).alias("first_docs"),
        F.max_by("docs", key).alias("last_docs"),
    )
    return g.withColumn("growth", F.col("last_docs") - F.col("first_docs"))


def health_readings(spark: SparkSession, folder: str) -> DataFrame:
    """(exchange_id, endpoint_id, fetched_at, status, node_total) from
    ``_cat/health`` where $[0].status is a string."""
    ex = successful_with(spark, folder, "/_cat/health")
    ex = ex.select("exchange_id", "endpoint_id", "fetched_at",
                   F.expr("try_variant_get(try_parse_json(body), '$[0].status')").alias("sv"),
                   F.expr("try_variant_get(try_parse_json(body), \"$[0]['node.total']\")").alias("nv"))
    st = F.expr("IF(" + _kind("sv") + " = 'string', variant_get(sv, '$', 'string'), NULL)")
    nt = F.expr("IF(" + _kind("nv") + " IN ('string', 'number'), try_cast(variant_get(nv, '$', 'string') AS INT), NULL)")
    out = ex.select("exchange_id", "endpoint_id", "fetched_at", st.alias("status"), nt.alias("node_total"))
    return out.where(F.col("status").isNotNull())


def cluster_health_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll whose health status differs from the previous poll's."""
    h = with_previous(health_readings(spark, folder), "endpoint_id", ["status"])
    h = h.where("previous IS NULL OR previous.status != status")
    return h.select("endpoint_id", "exchange_id", F.col("fetched_at").alias("at"), F.col("previous.status").alias("from_status"),
                    F.col("status").alias("to_status"), "node_total")


def cluster_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds spent in each health status, each interval charged to the
    earlier poll's status."""
    h = with_previous(health_readings(spark, folder), "endpoint_id", ["status", "fetched_at"])
    secs = (F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")) / F.lit(1e6)
    # Each poll counts for its own status and ends the interval of the one before.
    parts = h.select("endpoint_id", F.inline(F.array(
        F.struct("status", F.lit(0.0).alias("secs"), F.lit(1).alias("poll")),
        F.struct(F.col("previous.status").alias("status"), secs.alias("secs"), F.lit(0).alias("poll"))))).where("status IS NOT NULL")
    return parts.groupBy("endpoint_id", "status").agg(F.sum("secs").alias("seconds"), F.sum("poll").alias("polls"))


# ------------------------------------------------------------------ node statistics

def node_heap_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly tumbling-window heap and load statistics per node."""
    r = node_readings(spark, folder)
    g = r.groupBy("endpoint_id", "ip", F.window("fetched_at", "1 hour").start.alias("hour"))
    return g.agg(
        F.count("*").alias("readings"), F.avg("heap_pct").alias("avg_heap"),
        F.max("heap_pct").alias("max_heap"), F.avg("load").alias("avg_load"),
    )


def node_load_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of load per endpoint and
    day (rank error at most n/accuracy)."""
    r = node_readings(spark, folder).where(F.col("load").isNotNull())
    g = r.groupBy("endpoint_id", F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("load", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return g.select("endpoint_id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"))


def url_host(col: str = "url", stop: str = ":/") -> F.Column:
    """Lower-cased host of a URL: between '://' and the next stop character."""
    cls = "".join("\\\\" + ch if ch in "\\]^-" else ch for ch in stop)
    return F.lower(F.regexp_extract(F.col(col), f"://([^{cls}]*)", 1))


def approx_distinct_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct node ips per cluster host and day."""
    ex = successful_with(spark, folder, ["/_cat/nodes", "/_cat/allocation", "/_cat/thread_pool"],
                         cols=("exchange_id", "url", "fetched_at", "body"))
    rows = node_rows(ex, {}, keep=["exchange_id", "url", "fetched_at"])
    rows = rows.select(url_host("url").alias("host"), F.to_date("fetched_at").alias("day"), "ip")
    return rows.groupBy("host", "day").agg(F.approx_count_distinct("ip", 0.01).alias("nodes"))


def allocation_rows(spark: SparkSession, folder: str) -> DataFrame:
    ex = successful_with(spark, folder, "/_cat/allocation")
    el = element_rows(ex, keep=["exchange_id", "endpoint_id", "fetched_at"])
    return el.select(
        "exchange_id", "endpoint_id", "fetched_at", "pos",
        member_text("el", "ip", ("string",)).alias("ip"),
        member_text("el", "node", ("string",)).alias("node"),
        F.expr("try_cast(" + _text_expr("el", "shards") + " AS INT)").alias("shards"),
        F.expr("try_cast(" + _text_expr("el", "disk.percent") + " AS DOUBLE)").alias("disk_pct"),
    )


def _text_expr(el: str, key: str) -> str:
    m = f"variant_get({el}, \"$['{key}']\")"
    return f"IF({_kind(m)} IN ('string', 'number'), variant_get({m}, '$', 'string'), NULL)"


def shard_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per allocation poll: spread of shards and disk use over assigned
    nodes, and shards left unassigned."""
    a = allocation_rows(spark, folder).dropDuplicates(["exchange_id", "pos"])
    g = a.groupBy("exchange_id").agg(
        F.first("endpoint_id").alias("endpoint_id"), F.first("fetched_at").alias("at"),
        F.countDistinct(F.when(F.col("ip").isNotNull(), F.col("pos"))).cast("int").alias("nodes"),
        F.min(F.when(F.col("ip").isNotNull(), F.col("shards"))).alias("min_shards"),
        F.max(F.when(F.col("ip").isNotNull(), F.col("shards"))).alias("max_shards"),
        F.sum(F.when(F.col("node") == "UNASSIGNED", F.col("shards"))).cast("bigint").alias("unassigned"),
        F.max(F.when(F.col("ip").isNotNull(), F.col("disk_pct"))).cast("int").alias("max_disk"),
    )
    return g.where(F.col("nodes") > 0)


def node_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes that join or leave a node list between successive polls."""
    ex = successful_with(spark, folder, "/_cat/nodes")
    # An empty list is a poll that found no node; a body that is no list is not a poll.
    ips = F.expr("transform(from_json(body, 'array<variant>'), e -> "
                 "IF(schema_of_variant(variant_get(e, '$.ip')) = 'STRING', variant_get(e, '$.ip', 'string'), NULL))")
    sets = ex.select("exchange_id", "endpoint_id", "fetched_at", F.array_sort(F.array_distinct(
        F.filter(ips, lambda ip: ip.isNotNull()))).alias("ips")).where("ips IS NOT NULL")
    sets = with_previous(sets, "endpoint_id", ["ips"]).where("previous IS NOT NULL")

    def changes(present: str, absent: str, change: str):
        return F.transform(F.array_except(present, absent), lambda ip: F.struct(ip.alias("ip"), F.lit(change).alias("change")))

    return sets.select("endpoint_id", "exchange_id", F.col("fetched_at").alias("at"), F.inline(F.concat(
        changes("ips", "previous.ips", "joined"), changes("previous.ips", "ips", "left"))))


def disk_full_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of each node's disk use and when it reaches 100%."""
    a = allocation_rows(spark, folder).where(F.col("ip").isNotNull() & F.col("disk_pct").isNotNull())
    a = a.dropDuplicates(["exchange_id", "pos"])
    origin = F.unix_micros(F.lit("2026-03-01 00:00:00").cast("timestamp"))
    a = a.withColumn("t", (F.unix_micros("fetched_at") - origin) / F.lit(3.6e9))
    g = a.groupBy("endpoint_id", "ip").agg(
        F.count("*").alias("n"), F.countDistinct("fetched_at").alias("times"),
        F.regr_slope("disk_pct", "t").alias("slope_per_hour"),
        F.regr_intercept("disk_pct", "t").alias("intercept"),
        F.max_by("disk_pct", F.struct("fetched_at", "exchange_id", "pos")).alias("last_pct"),
    )
    g = g.where((F.col("n") >= 3) & (F.col("times") >= 2))
    hours = (F.lit(100.0) - F.col("intercept")) / F.col("slope_per_hour")
    # A nearly flat trend ends beyond the years 1 to 9999 that timestamps are read in; it has no date.
    micros = origin + hours * F.lit(3.6e9)
    dated = (F.col("slope_per_hour") > 0) & micros.between(-62135596800e6, 253402300799e6)
    full = F.when(dated, F.timestamp_micros(F.when(dated, micros).try_cast("bigint")))
    return g.select("endpoint_id", "ip", "n", "slope_per_hour", "intercept", "last_pct", full.alias("full_at"))


def node_load_anomalies(spark: SparkSession, folder: str, threshold: float = 3.0,
                        min_readings: int = 10) -> DataFrame:
    """Readings whose load is more than ``threshold`` standard deviations
    from the node's own mean."""
    r = node_readings(spark, folder).where(F.col("load").isNotNull())
    w = Window.partitionBy("endpoint_id", "ip")
    r = r.withColumn("mu", F.avg("load").over(w)).withColumn("sd", F.stddev_pop("load").over(w)) \
        .withColumn("cnt", F.count("*").over(w))
    r = r.withColumn("z", (F.col("load") - F.col("mu")) / F.col("sd"))
    r = r.where((F.col("cnt") >= min_readings) & (F.col("sd") != 0) & (F.abs("z") > threshold))
    return r.select("exchange_id", "endpoint_id", "ip", F.col("fetched_at").alias("at"), "load", "z")


def top_heap_nodes(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per endpoint and day, the ``k`` nodes with the highest average heap."""
    r = node_readings(spark, folder).where(F.col("heap_pct").isNotNull())
    g = r.groupBy("endpoint_id", F.to_date("fetched_at").alias("day"), "ip").agg(
        F.avg("heap_pct").alias("avg_heap"))
    w = Window.partitionBy("endpoint_id", "day").orderBy(F.col("avg_heap").desc(), F.col("ip"))
    g = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return g.select("endpoint_id", "day", F.col("rank").cast("int"), "ip", "avg_heap")


# ------------------------------------------------------------------ resource managers

def yarn_running_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Running-application count and distinct application ids per archived
    resource-manager query."""
    configure(spark)
    r = responses(spark, folder)
    ex = r.where((F.col("status") == 200) & (F.col("method") == "POST")) \
        .select("exchange_id", "endpoint_id", "fetched_at", F.expr("try_parse_json(body)").alias("v"))
    ex = ex.where(F.col("v").isNotNull())
    run = F.expr(
        "IF(" + _kind("try_variant_get(v, '$.apps.running')") + " IN ('number', 'string'), "
        "try_cast(variant_get(try_variant_get(v, '$.apps.running'), '$', 'string') AS INT), NULL)")
    apps = F.expr("try_cast(try_variant_get(v, '$.apps.app') AS array<variant>)")
    ids = F.expr(
        "array_sort(array_distinct(filter(transform(try_cast(try_variant_get(v, '$.apps.app') AS array<variant>), "
        "ya -> IF(" + _kind("try_variant_get(ya, '$.id')") + " = 'string', "
        "variant_get(try_variant_get(ya, '$.id'), '$', 'string'), NULL)), yi -> yi IS NOT NULL)))")
    out = ex.select("exchange_id", "endpoint_id", F.col("fetched_at").alias("at"), run.alias("running"),
                    F.coalesce(F.size(apps), F.lit(0)).cast("int").alias("listed"), ids.alias("ids"))
    out = out.withColumn("listed", F.when(F.col("listed") < 0, 0).otherwise(F.col("listed")))
    return out.dropDuplicates(["exchange_id"])


# Reference SQL (DuckDB dialect) for the flagship query, over the tables as views.
NODE_REJECTIONS_SQL = """
WITH x AS (
  SELECT DISTINCT ON (exchange_id) exchange_id, endpoint_id, fetched_at, body FROM responses
  WHERE status = 200 AND contains(url, '/_cat/thread_pool') AND json_valid(body) AND json_type(body) = 'ARRAY'
  ORDER BY exchange_id),
el AS (
  SELECT exchange_id, endpoint_id, fetched_at, e.value AS el, e.key AS pos
  FROM x, json_each(x.body) e),
rd AS (
  SELECT exchange_id, endpoint_id, fetched_at, pos, json_extract_string(el, '$.ip') AS ip,
         json_extract_string(el, '$."bulk.rejected"') AS c
  FROM el WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.ip') = 'VARCHAR'
    AND json_type(el, '$."bulk.rejected"') = 'VARCHAR'),
first_ip AS (
  SELECT * FROM rd QUALIFY row_number() OVER (PARTITION BY exchange_id, ip ORDER BY CAST(pos AS INT)) = 1),
v AS (
  SELECT endpoint_id, ip, fetched_at, exchange_id, CAST(trim(c) AS BIGINT) AS value
  FROM first_ip WHERE regexp_matches(c, '^\\s*\\+?[0-9]+\\s*$')),
p AS (
  SELECT *, lag(value) OVER (PARTITION BY endpoint_id, ip ORDER BY fetched_at, exchange_id) AS prev FROM v)
SELECT endpoint_id, ip, count(*) AS polls, count(*) - 1 AS intervals,
       coalesce(sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END), 0)
         AS rejections
FROM p GROUP BY endpoint_id, ip
"""
