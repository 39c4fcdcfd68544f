"""Descriptor-table operators: enabling, roots, snapshots, paging, upkeep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ABSENT = ("", "-")


def absent(c: str | Column) -> Column:
    """NULL, '' and '-' all mean that a field is absent."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | col.isin(*ABSENT)


def enabled(c: str = "metastat") -> Column:
    """Only metastat exactly 'invalid' disables; NULL or anything else passes."""
    return ~F.col(c).eqNullSafe("invalid")


def enabled_only(df: DataFrame) -> DataFrame:
    return df.where(enabled())


def is_root(c: str = "metaref") -> Column:
    return absent(c)


def parent_of(c: str = "metaref") -> Column:
    """The parent id, NULL for a root."""
    return F.when(absent(c), None).otherwise(F.col(c))


def nullify_sentinels(df: DataFrame, cols=("metaref", "headers", "params")) -> DataFrame:
    """Turn the exact strings '-' and '' into real NULLs in ``cols``."""
    return df.withColumns({c: F.when(F.col(c).isin(*ABSENT), None).otherwise(F.col(c)) for c in cols})


def split_roots(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(roots, pending children) among the given descriptors."""
    return df.where(is_root()), df.where(~is_root())


def page(df: DataFrame, sort: str, page_no: int = 1, rows: int = 10, ascending: bool = True) -> DataFrame:
    """One page of ``df`` ordered by ``sort`` (NULLs first when ascending),
    ties by id, with its 1-based rank, the record count and page count.

    ``orderBy().offset().limit()`` is planned as a top-k: each partition
    keeps at most ``page_no * rows`` rows, so no task ever holds the whole
    table.  Ranks are numbered within the returned page only.  The count is
    a one-row aggregate, broadcast to the page.
    """
    order = F.col(sort).asc_nulls_first() if ascending else F.col(sort).desc_nulls_last()
    lo = rows * (page_no - 1)
    sel = df.orderBy(order, F.col("id").asc()).offset(lo).limit(rows)
    sel = sel.withColumn("rank", (F.lit(lo) + F.row_number().over(
        Window.orderBy(order, F.col("id").asc()))).cast("bigint"))
    total = df.agg(F.count("*").alias("records"))
    total = total.withColumn("pages", F.ceil(F.col("records") / F.lit(rows)).cast("bigint"))
    return sel.crossJoin(F.broadcast(total))


def latest_change_per_id(changes: DataFrame) -> DataFrame:
    """The change that counts for each id: latest changed_at, then greatest
    change_id; repeats of a change_id are copies."""
    key = F.struct("changed_at", "change_id")
    cols = [c for c in changes.columns if c != "id"]
    g = changes.groupBy("id").agg(F.max_by(F.struct(*cols), key).alias("c"))
    return g.select("id", "c.*")


def apply_changes(current: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Upserts wholly replace or create a descriptor; deletes remove it.

    Ids without a change keep their row.  No cascade to children or state.
    """
    last = latest_change_per_id(changes)
    kept = current.join(last.select("id"), "id", "left_anti").select(*columns)
    upserts = last.where(F.col("op") == "upsert").select(*columns)
    return kept.unionByName(upserts)
