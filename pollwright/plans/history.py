"""Jobs that read the archive as a history: outages, past descriptor versions, and cursors recovered from URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwright.functions.specs import compiled_spec_array
from pollwright.operators.crawl import PLACEHOLDER_SPLIT
from pollwright.operators.descriptors import enabled
from pollwright.operators.extract import evaluate_specs, successful_exchanges, wide_values
from pollwright.operators.incremental import spark_pattern, token_parts
from pollwright.operators.timeline import with_latest_before, with_previous
from pollwright.operators.versions import read_version, write_version
from pollwright.session import configure, scratch_path
from pollwright.sources.tables import DESCRIPTOR_COLUMNS, endpoint_changes, endpoints, once_per_exchange, responses


def endpoint_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of failed exchanges per endpoint, with the success that ended each.

    A run is what follows one success up to the next, so rows that share their latest earlier success belong
    together: the failures of the run, and the success that ends it.
    """
    configure(spark)
    r = once_per_exchange(responses(spark, folder).select("exchange_id", "endpoint_id", "status", "fetched_at"))
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    r = with_latest_before(r.withColumn("ok", ok), "endpoint_id", F.col("exchange_id"), F.col("ok"))
    failed = ~F.col("ok")
    runs = r.groupBy("endpoint_id", "before").agg(
        F.min(F.when(failed, F.struct("fetched_at", "exchange_id"))).alias("first"),
        F.max(F.when(failed, F.col("fetched_at"))).alias("last_failed_at"),
        F.min(F.when(F.col("ok"), F.col("fetched_at"))).alias("recovered_at"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.array_sort(F.collect_set(F.when(failed, F.col("status")))).alias("statuses"))
    return runs.where("failures > 0").select(
        "endpoint_id", F.col("first.exchange_id").alias("first_exchange_id"), F.col("first.fetched_at").alias("started_at"),
        "last_failed_at", "recovered_at", "failures", "statuses")


def descriptor_versions(descriptors: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every descriptor with the time it was in force: from ``since`` until before ``until``.

    The first version is the row of ``descriptors``, with ``since`` and ``change_id`` NULL.  Of changes at the same
    time the one with the greatest change_id counts.
    """
    once = changes.dropDuplicates(["change_id"])
    latest = Window.partitionBy("id", "changed_at").orderBy(F.col("change_id").desc())
    by_time = Window.partitionBy("id").orderBy("changed_at")
    changed = once.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place").withColumn(
        "until", F.lead("changed_at").over(by_time)).withColumnRenamed("changed_at", "since")
    first = once.groupBy("id").agg(F.min("changed_at").alias("until"))
    return changed.unionByName(descriptors.join(first, "id", "left"), allowMissingColumns=True)


def reextract_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """The metric values of every successful exchange, by the descriptor version in force when it was fetched."""
    configure(spark)
    versions = descriptor_versions(endpoints(spark, folder), endpoint_changes(spark, folder))
    versions = versions.where(enabled() & ~F.col("op").eqNullSafe("delete")).select(
        "id", "change_id", "appname", "since", "until", compiled_spec_array(versions).alias("specs"))
    ex = successful_exchanges(responses(spark, folder), "endpoint_id", "fetched_at", "body")
    in_force = (F.col("endpoint_id") == F.col("id")) & (F.col("since").isNull() | (F.col("fetched_at") >= F.col("since"))) & (
        F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    return wide_values(evaluate_specs(ex.join(versions, in_force))).select(
        "exchange_id", "id", "change_id", "appname", "fetched_at", "vals")


def _quoted(piece: Column) -> Column:
    """A regular expression for part of a URL template, in which placeholders stand for one path segment."""
    parts = F.transform(F.split(piece, PLACEHOLDER_SPLIT, -1), lambda p: F.concat(
        F.lit("\\Q"), F.replace(p, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")))
    return F.array_join(parts, "/[^/?&]+")


def archived_cursors(descriptors: DataFrame, archive: DataFrame) -> DataFrame:
    """Exchanges (once each) with the cursor that their URL was rendered with.

    Adds the descriptor's ``ctype``, ``steps`` and ``pattern``, the URL ``head`` before and ``tail`` after the
    cursor, its text ``cursor``, and ``value``: epoch ms of a DATE cursor, the number of any other.  All are NULL
    where the descriptor has no cursor; ``value`` is NULL where the URL does not fit the template or the text does
    not parse.
    """
    parts = token_parts("url")
    at = F.instr("url", F.col("token"))
    d = descriptors.select(F.col("id"), "url", *[c.alias(n) for n, c in parts.items()]).select(
        "id", "ctype", "steps", "pattern", F.concat(
            F.lit("\\A("), _quoted(F.substring("url", F.lit(1), at - 1)), F.lit(")([^/?&]+)("),
            _quoted(F.substring("url", at + F.length("token"), F.length("url"))), F.lit(")\\z")).alias("_fits"))
    r = once_per_exchange(archive.select("exchange_id", "endpoint_id", "url", "status", "fetched_at"))
    j = r.join(d, r.endpoint_id == d.id).drop("endpoint_id")
    j = j.withColumns({name: F.expr(f"regexp_extract(url, _fits, {i})") for name, i in (("head", 1), ("cursor", 2), ("tail", 3))})
    time = F.unix_millis(F.try_to_timestamp("cursor", spark_pattern(F.col("pattern"))))
    number = F.when(F.col("cursor").rlike("^[+-]?[0-9]+$"), F.col("cursor").try_cast("decimal(38,0)"))
    return j.withColumn("value", F.when(F.col("ctype") == "DATE", time.cast("decimal(38,0)")).otherwise(number)).drop("_fits")


def rebuilt_state(descriptors: DataFrame, archive: DataFrame) -> DataFrame:
    """Poll state (id, executeTime, syncValue) as the archive shows it, for every descriptor with a success.

    A cursor counts as complete when every URL requested with it succeeded at least once; the greatest one is the
    state's.
    """
    x = archived_cursors(descriptors, archive)
    ok = F.col("status") == 200
    urls = x.groupBy("id", "cursor", "value", "url").agg(
        F.coalesce(F.max(ok), F.lit(False)).alias("ok"), F.max(F.when(ok, F.unix_millis("fetched_at"))).alias("at"))
    cursors = urls.groupBy("id", "cursor", "value").agg(F.min("ok").alias("complete"), F.max("at").alias("at"))
    done = F.when(F.col("complete") & F.col("value").isNotNull(), F.struct("value", "cursor"))
    return cursors.groupBy("id").agg(F.max("at").alias("executeTime"), F.max(done)["cursor"].alias("syncValue")).where(
        "executeTime IS NOT NULL").fillna("-", ["syncValue"])


def poll_state_rebuild(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Rebuild lost poll state from the archive and write it as a new version under ``state_dir``."""
    configure(spark)
    state_dir = state_dir or scratch_path(spark, "poll-state")
    return read_version(spark, state_dir, write_version(
        rebuilt_state(endpoints(spark, folder), responses(spark, folder)), state_dir))


def cursor_gap_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Periods that date cursors passed without a successful fetch, with the URL to request again."""
    configure(spark)
    d = endpoints(spark, folder)
    x = archived_cursors(d.where(enabled()), responses(spark, folder)).where((F.col("ctype") == "DATE") & F.col("value").isNotNull())
    fetched = x.groupBy("id", "url").agg(
        F.count("*").alias("attempts"), F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("ok"),
        F.max_by("status", F.struct("fetched_at", "exchange_id")).alias("last_status"))
    series = x.groupBy("id", "head", "tail", "steps", "pattern").agg(
        F.min("value").cast("bigint").alias("least"), F.max("value").cast("bigint").alias("most"))
    steps = F.filter(F.transform(F.split("steps", "_"), lambda s: s.try_cast("bigint")), lambda s: s > 0)
    reach = F.col("most") - F.col("least")
    step = F.coalesce(F.array_min(steps), F.greatest(reach, F.lit(1)))
    times = F.array_append(F.sequence("least", "most", step), F.col("most"))
    texts = F.array_distinct(F.transform(times, lambda t: F.call_function("date_format", F.timestamp_millis(t), spark_pattern(F.col("pattern")))))
    periods = series.select("id", "head", "tail", F.explode(texts).alias("cursor")).select(
        "id", F.concat("head", "cursor", "tail").alias("url"), "cursor")
    return periods.join(fetched, ["id", "url"], "left").where("ok IS NULL OR NOT ok").select(
        "id", "url", "cursor", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")


def descriptor_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that an admin change altered, with its value before and after; headers are masked.

    Each change turns the version before it, at first the row of the descriptor table, into its own; a deleted
    descriptor has none."""
    configure(spark)
    fields = [c for c in DESCRIPTOR_COLUMNS if c != "id"]
    new = F.when(F.col("op") == "upsert", F.struct(*fields))
    changes = endpoint_changes(spark, folder).select("change_id", "changed_at", "id", "op", new.alias("new"))
    first = endpoints(spark, folder).select("id", F.struct(*fields).alias("first"))
    steps = with_previous(changes, "id", ["new"], time="changed_at", tie="change_id").join(first, "id", "left")
    old = F.when(F.col("previous").isNull(), F.col("first")).otherwise(F.col("previous.new"))
    steps = steps.withColumn("old", old)
    action = F.when(F.col("op") == "delete", "delete").when(F.col("old").isNull(), "create").otherwise("update")

    def altered(field: str) -> Column:
        values = [F.col(f"{side}.{field}") for side in ("old", "new")]
        shown = [F.when(v.isNotNull(), "***") if field == "headers" else v.cast("string") for v in values]
        return F.when(~values[0].eqNullSafe(values[1]), F.struct(
            F.lit(field).alias("field"), shown[0].alias("old_value"), shown[1].alias("new_value")))

    return steps.select("change_id", "changed_at", "id", action.alias("action"), F.inline(
        F.array_compact(F.array(*[altered(f) for f in fields]))))
