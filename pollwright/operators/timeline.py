"""Each row's predecessor on a timeline, with busy timelines split by day.

A window over a whole timeline puts all its rows into one task.  Here windows span one day, and the last value of
each day is carried to the days after it by a table of one row per timeline and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest_before(df: DataFrame, timeline: str, value: Column, when: Column, out: str = "before",
                       time: str = "fetched_at", tie: str = "exchange_id") -> DataFrame:
    """Add ``out``: ``value`` of the latest earlier row of the same ``timeline`` for which ``when`` holds, or NULL.

    Rows are ordered by ``time``, then ``tie``.  ``df`` is read twice, so it should be cheap to compute.
    """
    rows = df.withColumns({
        "_day": F.to_date(time), "_value": F.when(when, F.struct(F.col(time).alias("t"), F.col(tie).alias("x"), value.alias("v")))})
    earlier = (Window.unboundedPreceding, -1)
    days = rows.groupBy(timeline, "_day").agg(F.max("_value").alias("_last")).select(
        timeline, "_day", F.last("_last", ignorenulls=True).over(
            Window.partitionBy(timeline).orderBy("_day").rowsBetween(*earlier)).alias("_carried"))
    within = F.last("_value", ignorenulls=True).over(Window.partitionBy(timeline, "_day").orderBy(time, tie).rowsBetween(*earlier))
    return rows.withColumn("_within", within).join(days, [timeline, "_day"]).withColumn(
        out, F.coalesce("_within", "_carried")["v"]).drop("_day", "_value", "_within", "_carried")


def with_previous(df: DataFrame, timeline: str, columns: list[str], out: str = "previous",
                  time: str = "fetched_at", tie: str = "exchange_id") -> DataFrame:
    """Add ``out``: a struct of ``columns`` from the row before on the same ``timeline``, NULL for its first row.

    Rows are ordered by ``time``, then ``tie``; rows equal in both are copies, of which one stays.  Only the first
    and last row of each day meet in a window over the whole timeline.
    """
    row = F.struct(*columns)
    day = Window.partitionBy(timeline, "_day").orderBy(time, tie)
    rows = df.withColumn("_day", F.to_date(time)).withColumn("_copied", F.lag(tie).over(day)).where(
        ~F.col("_copied").eqNullSafe(F.col(tie)))
    rows = rows.withColumns({out: F.lag(row).over(day), "_last": F.lead(tie).over(day).isNull()})
    first = F.col(out).isNull()
    edges = rows.where(first | F.col("_last")).withColumns({
        "_first": first, out: F.lag(row).over(Window.partitionBy(timeline).orderBy(time, tie))}).where("_first")
    return rows.where(~first).unionByName(edges.drop("_first")).drop("_day", "_copied", "_last")
