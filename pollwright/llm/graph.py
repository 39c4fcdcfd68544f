"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.llm.common import settle


def _both_ways(edges: DataFrame) -> DataFrame:
    """Every edge in both directions."""
    return edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the least node among u and all its neighbours in the table."""
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(least, "u")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node that has a lesser neighbour has no other neighbour."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("upper")), F.struct(F.col("v").alias("node"), F.lit(0).alias("upper")))))
    nodes = ends.groupBy("node").agg(F.max("upper").alias("upper"), F.count("*").alias("n"))
    return nodes.agg(F.count_if((F.col("upper") == 1) & (F.col("n") > 1))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (u BIGINT, v BIGINT) to the least node it can reach.

    Returns (node, component).  Loops, repeats and either direction are allowed; rows with a
    NULL end are ignored.  Each round re-hangs neighbours onto the least node near them, so the
    table never grows beyond the first one and shrinks to stars in a logarithmic number of
    rounds.  Every round is written to the checkpoint folder.
    """
    now = settle(edges.where("u <> v").selectExpr("greatest(u, v) AS u", "least(u, v) AS v").distinct())
    while not _only_stars(now):
        large = _least_neighbour(_both_ways(now)).where("v > u").selectExpr("v AS u", "m AS v").where("u <> v")
        small = _least_neighbour(large)
        small = small.select(F.inline(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
        now = settle(small.where("u <> v").distinct())
    return now.selectExpr("u AS node", "v AS component").union(
        now.selectExpr("v AS node", "v AS component").distinct())
