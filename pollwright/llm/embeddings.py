"""Near-duplicate embeddings: spherical k-means cells, compared by blocked cosine products.

Equal vectors are one class.  Each class lives in the cell of its nearest centroid and visits the
cells whose centroid is nearly as close, so that near vectors on either side of a border still
meet.  A cell's residents are compared with all its rows; each task takes one block of either
side and compares them with one matrix product.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.llm.common import settle, uniform
from pollwright.llm.graph import connected_components

CELL_ROWS = 6000
BLOCK_ROWS = 8000
SLICE_ROWS = 500  # asking rows of one matrix product
MOST_CELLS = 2048


def _unit(x: np.ndarray) -> np.ndarray:
    """The rows of ``x`` at length 1, in double precision."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # keeps the squares of very small and large numbers apart from 0 and infinity
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of the unit rows of ``x``; starts from evenly spaced rows."""
    centroids = x[np.linspace(0, len(x) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def spacing(centroids: np.ndarray) -> np.ndarray:
    """The distance between each two of the unit rows of ``centroids``."""
    return np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))


def reachable_cells(
    x: np.ndarray, centroids: np.ndarray, apart: np.ndarray, threshold: float, certainty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each row of ``x``, and which cells a vector within ``threshold`` of it may call home.

    Moving from x by the allowed angle in a random direction shifts the preference between two
    centroids by their distance (``apart``) over the root of the dimension, as one standard
    deviation; ``certainty`` such deviations are covered.
    """
    near = x @ centroids.T
    home = near.argmax(1)
    slack = certainty * math.tan(math.acos(threshold)) / math.sqrt(x.shape[1])
    return home, near >= near.max(1, keepdims=True) - slack * apart[home]


def near_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the unit rows of ``x`` and ``y`` whose cosine, in double precision, is at least ``threshold``.

    Single precision settles all pairs but those close to the threshold.
    """
    rough = x.astype(np.float32) @ y.astype(np.float32).T
    margin = 1e-6 * (16 + x.shape[1])
    rows, columns = np.divmod(np.flatnonzero(rough >= threshold - margin), max(1, len(y)))
    sure = rough[rows, columns] >= threshold + margin
    doubtful = np.flatnonzero(~sure)
    for at in np.array_split(doubtful, len(doubtful) // 10_000 + 1):
        sure[at] = np.einsum("ij,ij->i", x[rows[at]], y[columns[at]]) >= threshold
    return rows[sure], columns[sure]


def near_links(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray, copies: np.ndarray, threshold: float) -> pa.Table:
    """Links between the vectors ``x`` with ids ``a`` and ``y`` with ids ``b``, which stand for ``copies`` rows each.

    Returns (id, links, root): the rows that each of ``a`` is linked to, and the least id it reaches over these links.
    """
    rows, columns = near_pairs(x, y, threshold)
    other = a[rows] != b[columns]
    rows, columns = rows[other], columns[other]
    count = np.bincount(rows, copies[columns], len(a)).astype(np.int64)
    low, least = a.copy(), b.copy()
    _, asking, listing = np.intersect1d(a, b, return_indices=True)
    while len(rows):
        before = low.copy(), least.copy()
        np.minimum.at(low, rows, least[columns])
        np.minimum.at(least, columns, low[rows])
        low[asking] = least[listing] = np.minimum(low[asking], least[listing])
        if (low == before[0]).all() and (least == before[1]).all():
            break
    ids, links, roots = np.r_[a, b], np.r_[count, np.zeros(len(b), np.int64)], np.r_[low, least]
    told = (links > 0) | (roots != ids)
    return pa.table({"id": ids[told], "links": links[told], "root": roots[told]})


def _compare(threshold: float):
    """Compare the asking rows of a task with its listed rows."""
    def links(block: pa.Table) -> pa.Table:
        ids, copies, asks, listed = (block[c].to_numpy() for c in ("id", "copies", "asks", "listed"))
        x = _unit(block["unit"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        a, near, b, far, copies = ids[asks], x[asks], ids[listed], x[listed], copies[listed]
        found = [near_links(a[at:at + SLICE_ROWS], near[at:at + SLICE_ROWS], b, far, copies, threshold)
                 for at in range(0, max(1, len(a)), SLICE_ROWS)]
        return pa.concat_tables(found)

    return links


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    threshold: float = 0.93, certainty: float = 5.0, sample_rows: int = 20_000,
) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``threshold``.

    Returns one row per vector: ``key`` (BIGINT), n_links (other vectors linked directly),
    component_id (the least ``key`` reachable by links) and kept (it is its group's representative).
    Vectors that are NULL, zero, or hold a NULL, NaN or infinite component link with nothing, nor do
    those with a NULL label; vectors of different lengths never link.

    Centroids are fitted on about ``sample_rows`` vectors; every vector is assigned and compared.
    """
    value = F.col(vector)
    usable = (F.col(label).isNotNull() & value.isNotNull()
              & F.coalesce(F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)), F.lit(False))
              & F.coalesce(F.exists(value, lambda v: v != 0), F.lit(False)))
    number = "float" if vectors.schema[vector].dataType.elementType.typeName() == "float" else "double"
    # Adding 0 makes the two zeros equal, so that equal vectors have equal bytes.
    rows = settle(vectors.select(
        F.col(key).cast("long").alias("id"), F.struct(F.col(label)).alias("label"),
        F.when(usable, F.transform(value, lambda v: v.cast(number) + F.lit(0.0).cast(number))).alias("unit")))
    classes = settle(rows.where("unit IS NOT NULL").groupBy("label", "unit").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("length", F.size("unit")))

    sizes = classes.groupBy("label", "length").count().groupBy("length").agg(
        F.max("count").alias("largest"), F.sum("count").alias("n")).orderBy(F.desc("n")).first()
    length, cells = (sizes.length, min(MOST_CELLS, math.ceil(sizes.largest / CELL_ROWS))) if sizes else (0, 1)
    centroids = apart = None
    if cells > 1:
        share = min(1.0, sample_rows / sizes.n)
        sample = classes.where((F.col("length") == length) & (uniform(F.col("id"), seed=3) < share)).select("id", "unit")
        found = _unit(np.stack(sample.toPandas().sort_values("id").unit))
        centroids = spherical_kmeans(found, min(cells, max(1, len(found) // 4)))
        apart = spacing(centroids)

    @F.pandas_udf("struct<home:int,cells:array<int>>")
    def cells_of(units: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"home": 0, "cells": [[0]] * len(units)}, index=units.index)
        usual = units.map(len) == length
        if centroids is not None and usual.any():
            home, reached = reachable_cells(_unit(np.stack(units[usual])), centroids, apart, threshold, certainty)
            out.loc[usual, "home"] = home
            out.loc[usual, "cells"] = pd.Series([np.flatnonzero(row) for row in reached], index=units.index[usual])
        return out

    placed = settle(classes.withColumn("at", cells_of("unit"))).select("*", F.explode("at.cells").alias("cell")).withColumn(
        "home", F.col("at.home") == F.col("cell")).drop("at")
    def blocks(rows):
        return F.greatest(F.ceil(rows / BLOCK_ROWS), F.lit(1)).cast("int")

    # Only cells of more than one block are listed, so there are few.
    crowded = placed.groupBy("label", "length", "cell").agg(
        blocks(F.count_if("home")).alias("asking"), blocks(F.count("*")).alias("listing")).where("listing > 1")
    blocked = placed.join(F.broadcast(crowded), ["label", "length", "cell"], "left").withColumns({
        "asking": F.coalesce("asking", F.lit(1)), "listing": F.coalesce("listing", F.lit(1))}).withColumns({
        "i": F.expr("CAST(pmod(xxhash64(id), asking) AS INT)"), "j": F.expr("CAST(pmod(xxhash64(id, 1), listing) AS INT)")})
    # Every task holds one block of the residents, which ask, and one block of all rows of the cell, which are listed.
    tasks = F.expr("""
        concat(
            IF(home, transform(sequence(0, listing - 1), t -> struct(i AS i, t AS j, true AS asks, t = j AS listed)), array()),
            transform(filter(sequence(0, asking - 1), t -> NOT home OR t <> i),
                      t -> struct(t AS i, j AS j, false AS asks, true AS listed)))""")
    found = blocked.select("label", "length", "cell", "id", "copies", "unit", F.explode(tasks).alias("t")).select(
        "label", "length", "cell", "id", "copies", "unit", "t.*").groupBy("label", "length", "cell", "i", "j").applyInArrow(
        _compare(threshold), "id long, links long, root long")
    found = settle(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v"))).withColumnRenamed(
        "node", "id")
    # One row per class; most classes of one member need no join on the vector itself.
    linked = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "id", "label", "unit", "copies", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("component", "id").alias("component"))
    copied = linked.where("copies > 1").select(
        "label", "unit", (F.col("links") + F.col("copies") - 1).alias("more"), F.col("component").alias("shared"))
    single = linked.where("copies = 1").select("id", "links", "component")
    return rows.join(copied, ["label", "unit"], "left").join(single, "id", "left").select(
        F.col("id").alias(key), F.coalesce("more", "links", F.lit(0)).alias("n_links"),
        F.coalesce("shared", "component", "id").alias("component_id")).withColumn(
        "kept", F.col(key) == F.col("component_id"))
