"""Record shaping: the ``key_records`` value of an exchange becomes rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_member(m: str, key: str) -> Column:
    """Member ``key`` of a map parsed from a JSON object; a repeated name
    keeps its last value."""
    return F.expr(f"try_element_at(filter(map_entries({m}), rme -> rme.key = '{key}'), -1).value")


def explode_records(df: DataFrame, keep: list[str], output: str = "output") -> DataFrame:
    """Rows of (keep..., position, device, metric, ts, value, pday, has_both,
    output) from a ``rec_kind``/``rec_text``/``rec_mkinds``/``rec_mtexts``
    evaluation of the key_records path.

    An object gives one record (position 0); an array gives one per element
    that is an object; anything else gives none.  ``date`` moves to
    ``pday`` when present, even if null; the descriptor's output tag
    overwrites the record's own.
    """
    arr_texts = F.expr("CASE WHEN rec_kind = 'array' THEN from_json(rec_text, 'array<string>') "
                       "WHEN rec_kind IS NULL AND rec_mtexts IS NOT NULL THEN rec_mtexts END")
    arr_kinds = F.expr(
        "CASE WHEN rec_kind = 'array' THEN transform(from_json(rec_text, 'array<variant>'), rv -> "
        "CASE WHEN rv IS NULL THEN NULL WHEN substring_index(schema_of_variant(rv), '<', 1) = 'OBJECT' "
        "THEN 'object' ELSE 'other' END) WHEN rec_kind IS NULL THEN rec_mkinds END")
    recs = F.when(F.col("rec_kind") == "object",
                  F.array(F.struct(F.lit(0).alias("position"), F.col("rec_text").alias("rec")))) \
        .otherwise(F.expr(
            "filter(transform(__atexts, (rt, ri) -> IF(__akinds[ri] = 'object', "
            "named_struct('position', ri, 'rec', rt), NULL)), rx -> rx IS NOT NULL)"))
    d = df.withColumn("__atexts", arr_texts).withColumn("__akinds", arr_kinds)
    # An inner generator would have Spark build all records twice, to filter by their number.
    d = d.select(*keep, output, F.explode_outer(recs).alias("r")).where("r IS NOT NULL")
    d = d.select(*keep, output, F.col("r.position").cast("int").alias("position"),
                 F.expr("from_json(r.rec, 'map<string,string>')").alias("m"))
    has_date = F.expr("array_contains(map_keys(m), 'date')")
    has_pday = F.expr("array_contains(map_keys(m), 'pday')")
    return d.select(
        *keep, "position",
        last_member("m", "device").alias("device"),
        last_member("m", "metric").alias("metric"),
        last_member("m", "ts").try_cast("bigint").alias("ts"),
        last_member("m", "value").try_cast("double").alias("value"),
        F.when(has_date, last_member("m", "date")).otherwise(last_member("m", "pday")).alias("pday"),
        (has_date & has_pday).alias("has_both"),
        F.col(output).alias("output"),
    )


def latest_records(records: DataFrame, key=("device", "metric", "ts")) -> DataFrame:
    """One record per key: the greatest (fetched_at, exchange_id, position),
    with the number of copies seen."""
    order = F.struct("fetched_at", "exchange_id", "position")
    cols = [c for c in records.columns if c not in key]
    g = records.groupBy(*key).agg(F.max_by(F.struct(*cols), order).alias("r"), F.count("*").alias("copies"))
    return g.select(*key, "r.*", "copies")


def merge_records(target: DataFrame | None, batch: DataFrame, key=("device", "metric", "ts")) -> DataFrame:
    """Merge a batch into a keyed target: a record replaces the stored row
    when its (fetched_at, exchange_id, position) is not smaller.  Merging
    the same batch twice changes nothing."""
    both = batch if target is None else target.unionByName(batch)
    return latest_records(both, key).drop("copies")
