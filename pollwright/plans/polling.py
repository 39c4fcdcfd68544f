"""Jobs of incremental polling: state, due times, cursors, commits, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.operators import incremental as inc
from pollwright.operators.descriptors import enabled
from pollwright.operators.timeline import with_previous
from pollwright.operators.versions import read_version, write_version
from pollwright.session import configure, scratch_path
from pollwright.sources.tables import endpoints, poll_state, responses

# The tick of the standard runs: 2026-03-10 15:00 UTC in epoch ms.
TICK_MS = 1773154800000


def attach_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every descriptor with its current saved poll state."""
    configure(spark)
    d = endpoints(spark, folder).select("id")
    return inc.attach_state(d, poll_state(spark, folder))


def due_descriptors(spark: SparkSession, folder: str, now_ms: int = TICK_MS) -> DataFrame:
    """Whether each descriptor is due at ``now_ms``."""
    configure(spark)
    d = inc.attach_state(endpoints(spark, folder).select("id", "schedule"), poll_state(spark, folder))
    return d.select("id", "schedule", "executeTime", inc.due(now_ms).alias("due"))


def _with_state(spark, folder):
    d = endpoints(spark, folder).select("id", "url", "metastat", "schedule")
    return inc.attach_state(d, poll_state(spark, folder))


def date_cursor_advance(spark: SparkSession, folder: str, now_ms: int = TICK_MS) -> DataFrame:
    """Next DATE cursor of each descriptor whose URL holds a DATE token."""
    configure(spark)
    c = inc.with_cursor(_with_state(spark, folder), now_ms)
    return c.where(F.col("__ctype") == "DATE").select(
        "id", F.col("syncValue").alias("stored"), "next_value", "ok")


def number_cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Next numeric cursor of each descriptor whose URL holds another token."""
    configure(spark)
    c = inc.with_cursor(_with_state(spark, folder), TICK_MS)
    return c.where(F.col("__ctype").isNotNull() & (F.col("__ctype") != "DATE")).select(
        "id", F.col("syncValue").alias("stored"), "next_value", "ok")


def render_cursor_urls(spark: SparkSession, folder: str, now_ms: int = TICK_MS) -> DataFrame:
    """Each descriptor's URL rendered at ``now_ms`` and its new cursor."""
    configure(spark)
    r = inc.render_cursor(_with_state(spark, folder), now_ms)
    return r.select("id", F.when(~F.col("failed"), F.col("rendered_url")).alias("rendered_url"),
                    F.when(~F.col("failed"), F.col("sync_value")).alias("sync_value"), "failed")


def commit_poll_state(spark: SparkSession, folder: str, now_ms: int = TICK_MS, state_dir: str | None = None) -> DataFrame:
    """Poll state after a tick in which every request succeeded, written as a new version under ``state_dir``
    (default: a new folder of the run)."""
    state_dir = state_dir or scratch_path(configure(spark), "poll-state")
    ran = inc.ran_this_tick(_with_state(spark, folder), now_ms)
    return read_version(spark, state_dir, write_version(inc.commit_state(poll_state(spark, folder), ran, now_ms), state_dir))


def state_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """State ids naming no descriptor, and descriptors that never ran."""
    configure(spark)
    cur = inc.current_state(poll_state(spark, folder)).select("id", "versions", F.col("executeTime").alias("last_run"))
    d = endpoints(spark, folder).select("id")
    orphan = cur.join(d, "id", "left_anti").withColumn("kind", F.lit("orphan_state"))
    never = d.join(cur.select("id"), "id", "left_anti").select(
        "id", F.lit(0).cast("bigint").alias("versions"), F.lit(None).cast("bigint").alias("last_run"),
        F.lit("never_ran").alias("kind"))
    return orphan.unionByName(never).select("id", "kind", "versions", "last_run")


def endpoint_poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between successive exchanges longer than twice the schedule."""
    configure(spark)
    d = endpoints(spark, folder).where(F.col("schedule") > 0).select("id", "schedule")
    r = responses(spark, folder).select("exchange_id", "endpoint_id", "fetched_at")
    j = r.join(d, r.endpoint_id == d.id, "inner")
    j = with_previous(j, "endpoint_id", ["fetched_at"])
    j = j.withColumn("gap_ms", F.floor((F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")) / 1000)
                     .cast("bigint"))
    j = j.where(F.col("gap_ms") > 2 * F.col("schedule"))
    return j.select("endpoint_id", F.col("previous.fetched_at").alias("gap_start"), F.col("fetched_at").alias("gap_end"), "gap_ms",
                    (F.floor(F.col("gap_ms") / F.col("schedule")) - 1).cast("bigint").alias("missed"))


# Reference SQL (DuckDB dialect) for the jobs above, over the tables as views.
CURRENT_STATE = """(SELECT id, max(executeTime) AS executeTime,
    arg_max(syncValue, (executeTime, syncValue)) AS syncValue, count(*) AS versions
    FROM poll_state GROUP BY id)"""

ATTACH_STATE_SQL = f"""
SELECT e.id, s.executeTime, s.syncValue FROM endpoints e LEFT JOIN {CURRENT_STATE} s ON e.id = s.id
"""

DUE_DESCRIPTORS_SQL = f"""
SELECT e.id, e.schedule, s.executeTime,
       CASE WHEN e.schedule IS NULL OR e.schedule = 0 THEN true
            WHEN e.schedule > 0 THEN 1773154800000 > e.schedule + coalesce(s.executeTime, 0)
            WHEN e.schedule = -1 THEN s.executeTime IS NOT NULL
            ELSE false END AS due
FROM endpoints e LEFT JOIN {CURRENT_STATE} s ON e.id = s.id
"""

STATE_ORPHANS_SQL = f"""
SELECT s.id, 'orphan_state' AS kind, s.versions, s.executeTime AS last_run
FROM {CURRENT_STATE} s WHERE s.id NOT IN (SELECT id FROM endpoints)
UNION ALL
SELECT id, 'never_ran', 0, NULL FROM endpoints WHERE id NOT IN (SELECT id FROM poll_state)
"""

ENDPOINT_POLL_GAPS_SQL = """
WITH x AS (SELECT DISTINCT ON (exchange_id) exchange_id, endpoint_id, fetched_at FROM responses ORDER BY exchange_id),
j AS (SELECT x.*, e.schedule,
             lead(fetched_at) OVER (PARTITION BY endpoint_id ORDER BY fetched_at, exchange_id) AS gap_end
      FROM x JOIN endpoints e ON x.endpoint_id = e.id WHERE e.schedule > 0)
SELECT endpoint_id, fetched_at AS gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(fetched_at)) // 1000 AS gap_ms,
       CAST(floor(((epoch_us(gap_end) - epoch_us(fetched_at)) // 1000) / schedule) - 1 AS BIGINT) AS missed
FROM j WHERE (epoch_us(gap_end) - epoch_us(fetched_at)) // 1000 > 2 * schedule
"""
