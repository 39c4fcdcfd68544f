"""Jobs over the descriptor dependency forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.operators import hierarchy
from pollwright.operators.descriptors import enabled
from pollwright.session import configure
from pollwright.sources.tables import endpoints


def descriptor_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Each descriptor's chain of ancestors with their distance."""
    configure(spark)
    return hierarchy.walk(endpoints(spark, folder).select("id", "metaref")).ancestors


def descriptor_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Root, depth or fault (cycle, missing parent) of each descriptor."""
    configure(spark)
    return hierarchy.walk(endpoints(spark, folder).select("id", "metaref")).ends.drop("last")


def descriptor_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptors on a metaref cycle, the least id and length of the cycle."""
    configure(spark)
    d = endpoints(spark, folder).select("id", "metaref")
    w = hierarchy.walk(d)
    # A walk from a node on a cycle ends by revisiting its own start: its
    # last step names the start again.
    ends = w.ends.where(F.col("status") == "cycle").select("id", "last")
    par = d.select(F.col("id").alias("lid"), F.col("metaref").alias("lparent"))
    on_cycle = ends.join(par, ends.last == par.lid).where(F.col("lparent") == F.col("id")).select("id")
    members = on_cycle.join(w.ancestors, "id", "left").groupBy("id").agg(
        F.least(F.first("id"), F.min("ancestor")).alias("cycle_id"),
        (F.count("ancestor") + 1).cast("int").alias("cycle_len"),
    )
    return members


def descriptor_families(spark: SparkSession, folder: str) -> DataFrame:
    """Per root: members, greatest depth, enabled and reachable members."""
    configure(spark)
    d = endpoints(spark, folder).select("id", "metaref", "metastat")
    w = hierarchy.walk(d.select("id", "metaref"))
    rooted = w.ends.where(F.col("status") == "rooted").select("id", "root_id", "depth")
    flags = d.select("id", enabled().alias("on"))
    anc_off = w.ancestors.join(flags.withColumnRenamed("id", "ancestor"), "ancestor") \
        .groupBy("id").agg(F.bool_and("on").alias("chain_on"))
    j = rooted.join(flags, "id").join(anc_off, "id", "left")
    reach = F.col("on") & F.coalesce(F.col("chain_on"), F.lit(True))
    return j.groupBy("root_id").agg(
        F.count("*").alias("members"), F.max("depth").cast("int").alias("max_depth"),
        F.count(F.when(F.col("on"), 1)).alias("enabled"), F.count(F.when(reach, 1)).alias("reachable"),
    )
