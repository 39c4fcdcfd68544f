"""Incremental polling: saved state, due times and URL cursors.

A URL may hold one cursor token ``{syncValue::TYPE::STEPS::PATTERN}``:

* ``DATE``: PATTERN is a date format and STEPS a ``_`` list of steps in ms.
  With N = now cut to the pattern's resolution and C the stored cursor (N
  when none), the next cursor is C plus the largest step not beyond N - C,
  or N when no step fits.  So a first run does not backfill, a caught-up
  cursor fetches the current period again and a cursor in the future snaps
  back to now.
* any other TYPE: PATTERN is the start value and STEPS one integer step; the
  next cursor is (stored or start) + step, so the start itself is never
  fetched.

Time is always an argument (epoch ms, UTC), one value per tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.operators.descriptors import enabled

TOKEN_RE = r"\{syncValue::([A-Z]+)::([0-9_]+)::([^}]*)\}"


def current_state(state: DataFrame) -> DataFrame:
    """The current version per id of keyless poll state: greatest
    executeTime, ties broken by the greatest syncValue."""
    key = F.struct("executeTime", "syncValue")
    return state.groupBy("id").agg(
        F.max("executeTime").alias("executeTime"),
        F.max_by("syncValue", key).alias("syncValue"),
        F.count("*").alias("versions"),
    )


def attach_state(descriptors: DataFrame, state: DataFrame) -> DataFrame:
    """Every descriptor with its current executeTime and syncValue (NULL
    when it never ran).  State of unknown ids is ignored."""
    cur = current_state(state).select("id", "executeTime", "syncValue")
    return descriptors.join(cur, "id", "left")


def due(now_ms: int, schedule: str = "schedule", execute_time: str = "executeTime",
        run_once: bool = False) -> Column:
    """Is a descriptor due at ``now_ms``?

    schedule NULL or 0: always.  Above 0: when now > schedule + executeTime,
    strictly, a missing time counting as 0.  -1: only when it ran before
    (``run_once=True`` inverts this into "only when it never ran").  Below
    -1: never.
    """
    s, t = F.col(schedule), F.col(execute_time)
    minus_one = t.isNull() if run_once else t.isNotNull()
    return (
        F.when(s.isNull() | (s == 0), True)
        .when(s > 0, F.lit(now_ms) > s + F.coalesce(t, F.lit(0)))
        .when(s == -1, minus_one)
        .otherwise(False)
    )


def token_parts(url: str = "url") -> dict[str, Column]:
    """The first cursor token of a URL and its parts (NULL without one)."""
    u = F.col(url)
    tok = F.regexp_extract(u, TOKEN_RE, 0)
    has = tok != ""
    return {
        "token": F.when(has, tok),
        "ctype": F.when(has, F.regexp_extract(u, TOKEN_RE, 1)),
        "steps": F.when(has, F.regexp_extract(u, TOKEN_RE, 2)),
        "pattern": F.when(has, F.regexp_extract(u, TOKEN_RE, 3)),
    }


def spark_pattern(pattern: Column) -> Column:
    """Date patterns are written in the Joda style; Spark rejects week-year
    'YYYY', which such patterns use for the calendar year."""
    return F.regexp_replace(pattern, "Y", "y")


def next_date_cursor(stored: Column, steps: Column, pattern: Column, now_ms: int) -> Column:
    """Next DATE cursor text, NULL when the stored value does not parse."""
    p = spark_pattern(pattern)
    now_ts = F.timestamp_millis(F.lit(now_ms))
    n = F.unix_millis(F.try_to_timestamp(_format(now_ts, p), p))
    none = stored.isNull() | (stored == "-")
    c = F.when(none, n).otherwise(F.unix_millis(F.try_to_timestamp(stored, p)))
    step_list = F.transform(F.split(steps, "_"), lambda x: x.try_cast("bigint"))
    fit = F.array_max(F.filter(step_list, lambda x: x <= n - c))
    nxt = F.when(fit.isNull(), n).otherwise(c + fit)
    return F.when(c.isNotNull() & n.isNotNull(), _format(F.timestamp_millis(nxt), p))


def _format(ts: Column, pattern: Column) -> Column:
    """date_format with a pattern taken from the data."""
    return F.call_function("date_format", ts, pattern)


def next_number_cursor(stored: Column, steps: Column, start: Column) -> Column:
    """Next numeric cursor text, NULL for a non-integer base or step or a
    result beyond 64 bits."""
    base = F.when(stored.isNull() | (stored == "-"), start).otherwise(stored)
    int_re = r"^[+-]?[0-9]+$"
    b = F.when(base.rlike(int_re), base.try_cast("bigint"))
    s = F.when(steps.rlike(int_re), steps.try_cast("bigint"))
    return F.try_add(b, s).cast("string")


def with_cursor(df: DataFrame, now_ms: int, url: str = "url", stored: str = "syncValue") -> DataFrame:
    """Add token parts, ``next_value`` and ``ok`` (next computed)."""
    parts = token_parts(url)
    df = df.withColumns({f"__{k}": v for k, v in parts.items()})
    st = F.col(stored)
    nxt = F.when(F.col("__ctype") == "DATE", next_date_cursor(st, F.col("__steps"), F.col("__pattern"), now_ms)) \
        .when(F.col("__ctype").isNotNull(), next_number_cursor(st, F.col("__steps"), F.col("__pattern")))
    return df.withColumn("next_value", nxt).withColumn("ok", F.col("next_value").isNotNull())


def render_cursor(df: DataFrame, now_ms: int, url: str = "url", stored: str = "syncValue") -> DataFrame:
    """Add ``rendered_url``, ``sync_value`` and ``failed``.

    Without a token the URL is unchanged and sync_value is '-'.  Otherwise
    exactly the first token's characters are replaced by the next cursor;
    a cursor that cannot be computed fails the row (NULL url and value).
    """
    df = with_cursor(df, now_ms, url, stored)
    u = F.col(url)
    pos = F.instr(u, F.col("__token"))
    replaced = F.concat(
        F.substring(u, F.lit(1), pos - 1), F.col("next_value"),
        F.expr(f"substring(`{url}`, instr(`{url}`, __token) + length(__token))"),
    )
    no_tok = F.col("__token").isNull()
    return df.withColumns({
        "rendered_url": F.when(no_tok, u).otherwise(replaced),
        "sync_value": F.when(no_tok, F.lit("-")).otherwise(F.col("next_value")),
        "failed": ~no_tok & F.col("next_value").isNull(),
    })


def ran_this_tick(descriptors_with_state: DataFrame, now_ms: int) -> DataFrame:
    """Descriptors that run at ``now_ms``: enabled, due and with a cursor
    that could be rendered.  Adds rendered_url and sync_value."""
    r = render_cursor(descriptors_with_state, now_ms)
    return r.where(enabled() & due(now_ms) & ~F.col("failed"))


def commit_state(state: DataFrame, ran: DataFrame, now_ms: int) -> DataFrame:
    """Poll state after a tick: ids that ran get (now, new cursor); every
    other id keeps its current version.  One row per id."""
    cur = current_state(state).select("id", "executeTime", "syncValue")
    new = ran.select("id", F.lit(now_ms).cast("bigint").alias("executeTime"),
                     F.col("sync_value").alias("syncValue"))
    keep = cur.join(new.select("id"), "id", "left_anti")
    return keep.unionByName(new)
