"""Mixing of sources to target weights by Efraimidis-Spirakis sampling.

A source is taken whole as often as its target allows.  The rest of the target is filled with
documents drawn without replacement: each gets an exponential key divided by its quality weight,
and documents are taken in the order of their keys until their sizes reach the words that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwright.llm.common import settle, uniform

# Keys are counted in this many parts per source; only the part where the budget ends is sorted.
PARTS = 4096
SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; NULL and empty texts have none."""
    found = F.split(text, SPACES)
    ends = (F.element_at(found, 1) == "").cast("int") + (F.element_at(found, -1) == "").cast("int")
    return F.when(F.coalesce(F.length(F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))), F.lit(0)) == 0, 0).otherwise(
        F.size(found) - ends).cast("long")


def plain_share(text: Column) -> Column:
    """A quality weight between 0.05 and 1: how free the text is of symbols that mark junk."""
    symbols = F.size(F.split(text, SYMBOLS)) - 1
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets of sources from their sizes: (source, source_size, target).

    Sources in order of their names, NULL last, weigh ``weights`` in turn and share ``share`` times all
    sizes.  A target stops at ``most`` times the source's size, and the rest is shared again by weight.
    Filling all sources at once up to a common level per weight gives the same targets: in the order
    in which sources fill up, the level is where those still open take exactly what the full ones leave.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn(
        "at", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("at") % len(weights) + 1).cast("int")))
    full = most * F.col("source_size")
    filling = everything.orderBy(full / F.col("weight"), "at")
    up_to = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(up_to), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)))
    ranked = ranked.withColumn("level", level).withColumn("turn", F.row_number().over(filling))
    first_open = F.min(F.when(F.col("level") * F.col("weight") <= full, F.struct("turn", "level"))).over(everything)
    return ranked.withColumn("open", first_open).select(
        "source", "source_size", F.least(full, F.coalesce(F.col("open.level") * F.col("weight"), full)).alias("target"))


def mix_sources(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    quality: Column | None = None, seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, size (words), source_size, target (of the source, in words), times (how often the
    document is taken) and taken (times * size).  A source takes ``target / source_size`` epochs: the
    complete ones take every document, the last one a sample weighted by ``quality`` (a positive
    column, by default how free the text is of symbols).  Where the next document would pass the
    target, the one whose size comes closest to the missing words is taken instead, if it brings the
    total nearer.  Documents without words are taken in complete epochs only, at least once.  The
    choice depends on ``key``, ``seed`` and the texts alone, so reruns agree.
    """
    quality = plain_share(F.col(text)) if quality is None else quality
    draw = -F.log(uniform(F.col(key), seed=seed)) / quality
    sized = settle(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), draw.alias("draw")))
    targets = settle(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most).withColumn(
        "epochs", F.coalesce(F.floor(F.col("target") / F.col("source_size") + 1e-9), F.lit(0))).withColumn(
        "budget", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))
        .withColumnRenamed("source", "t_source"))
    same = F.col("source").eqNullSafe(F.col("t_source"))
    # exp(-draw) falls from 1 to 0 as keys rise, evenly where weights are 1.
    part = F.floor((1 - F.exp(-F.col("draw"))) * PARTS)
    sized = sized.join(targets, same).drop("t_source").withColumn("part", part)
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    before = F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = settle(parts.withColumn("before", before).where(
        (F.col("before") <= F.col("budget")) & (F.col("before") + F.col("words") > F.col("budget"))).select(
        F.col("source").alias("t_source"), F.col("part").alias("end"), "before"))
    # Only documents of the part where the budget ends are put in order.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw", "key"))
    edge = settle(sized.join(ends, same).where("part = end").withColumn("upto", F.col("before") + running))
    inside = edge.where("upto <= budget")
    missing = ends.join(inside.groupBy("source").agg(F.max("upto").alias("filled")), same, "left").select(
        "t_source", "end", F.coalesce("filled", "before").alias("filled"))
    left_out = sized.join(missing, same).where("part > end").select("source", "key", "size", "budget", "filled").union(
        edge.where("upto > budget").drop("t_source", "end").join(missing, same).select(
            "source", "key", "size", "budget", "filled"))
    short = F.col("budget") - F.col("filled")
    closest = left_out.where((F.col("size") > 0) & (F.col("size") < 2 * short)).groupBy("source").agg(
        F.min_by("key", F.struct(F.abs(F.col("size") - short), "key")).alias("key"))
    extra = settle(inside.select("key").union(closest.select("key"))).select(F.col("key").alias("x_key"))
    taken = sized.join(ends, same, "left").join(extra, F.col("key") == F.col("x_key"), "left")
    times = F.col("epochs") + (F.coalesce(F.col("part") < F.col("end"), F.col("budget") > 0) & (F.col("size") > 0)
                               | F.col("x_key").isNotNull()).cast("long")
    times = F.when(F.col("size") == 0, F.greatest(F.col("epochs"), F.lit(1))).otherwise(times)
    return taken.select(
        F.col("key").alias(key), "size", "source_size", "target", times.alias("times"),
        (times * F.col("size")).cast("long").alias("taken"))
