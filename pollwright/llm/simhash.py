"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

Equal fingerprints are one class.  Between classes, the 64 bits are divided into groups of
correlated bits, and each group gets its own distance threshold so that two fingerprints within
the allowed distance must agree within the threshold in at least one group.  Dynamic programming
picks the thresholds with the least expected work.  Candidates that a group brings together are
then verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.llm.common import settle
from pollwright.llm.graph import connected_components

BITS = 64
# Fingerprints that share a group's bits in larger numbers than this are not compared in pairs.
CROWD = 40


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the whole text as a signed 64-bit number; 0 if it has no word.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A bit is set if it
    is set in over half the XXH64 values (seed 42) of the shingles, repeats included.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(count)),
                         np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 4096):
        part = hashes[start:start + 4096].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint_of(text: Column | str, shingle: int) -> Column:
    """BIGINT column of whole texts' fingerprints."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how often each pair of bits is set, over all of them."""
    def count(batches):
        both = np.zeros((BITS, BITS), np.int64)
        n = 0
        for batch in batches:
            values = batch["print"].to_numpy(np.int64).astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1)[:, ::-1].astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            n += len(batch)
        yield pd.DataFrame({"at": np.arange(BITS * BITS + 1), "n": np.r_[both.ravel(), n]})

    sums = np.zeros(BITS * BITS + 1, np.int64)
    for at, n in prints.select("print").mapInPandas(count, "at int, n long").groupBy("at").agg(F.sum("n")).collect():
        sums[at] = n
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def correlated_groups(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Divide the bits into ``groups`` of near-equal size, putting correlated bits together."""
    p = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    tie = np.abs((both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    free, out = set(range(BITS)), []
    for g in range(groups):
        size = len(free) // (groups - g)
        group = [min(free)]
        free.discard(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda b: tie[b, group].sum())
            group.append(best)
            free.discard(best)
        out.append(sorted(group))
    return out


def allocate_thresholds(n: int, share_set: np.ndarray, groups: list[list[int]], most: int) -> tuple[float, list[int]]:
    """Thresholds, -1 to ``most``, that sum to ``most - len(groups) + 1`` at the least expected work.

    A group's work is its probes plus the pairs expected to come within its threshold; a group
    with threshold -1 is not searched.
    """
    differ = 2 * share_set * (1 - share_set)

    def work(group: list[int], t: int) -> float:
        if t < 0:
            return 0.0
        near = np.zeros(t + 2)
        near[0] = 1
        for d in differ[group]:
            near[1:] = near[1:] * (1 - d) + near[:-1] * d
            near[0] *= 1 - d
        return 4.0 * n * sum(comb(len(group), k) for k in range(t + 1)) + n * n / 2 * near[:t + 1].sum()

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, most + 1):
                new = (cost + work(group, t), [*chosen, t])
                if total + t not in step or new < step[total + t]:
                    step[total + t] = new
        best = step
    return best[most - len(groups) + 1]


def plan_search(prints: DataFrame, most: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of every group to search, for fingerprints at most ``most`` bits apart."""
    n, both = _bit_statistics(prints)
    options = []
    for count in range(1, most + 4):
        groups = correlated_groups(n, both, count)
        cost, thresholds = allocate_thresholds(n, both.diagonal() / max(n, 1), groups, most)
        options.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(options, key=lambda x: x[0])[1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _near_pairs(classes: DataFrame, most: int) -> DataFrame:
    """Edges (u, v) between the representatives of classes whose fingerprints are near.

    Every near pair is linked, at least through classes that are themselves near to both.
    """
    own, probes = [], []
    for part, (bits, threshold) in enumerate(plan_search(classes, most)):
        key = F.col("print").bitwiseAND(F.lit(_signed(bits)))
        own.append(F.struct(F.lit(part).alias("part"), key.alias("key")))
        probes += [F.struct(F.lit(part).alias("part"), key.bitwiseXOR(F.lit(_signed(flips))).alias("key"))
                   for k in range(threshold + 1) for flips in combinations(bits, k)]

    def keyed(keys):
        return classes.select("print", "id", F.explode(F.array(*keys)).alias("k")).select("print", "id", "k.*")

    index, probe = keyed(own), keyed(probes)
    crowds = index.groupBy("part", "key").count().where(F.col("count") > CROWD).select(
        "part", "key", F.lit(True).alias("crowded"))
    probe = probe.join(crowds, ["part", "key"], "left")
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    pairs = (probe.where("crowded IS NULL")
             .join(index.select("part", "key", F.col("print").alias("other"), F.col("id").alias("v")), ["part", "key"])
             .where((F.col("id") < F.col("v")) & (apart <= most)).select(F.col("id").alias("u"), "v"))
    return pairs.union(_crowd_links(probe.where("crowded").select("print", "id").distinct(), most))


def _crowd_links(members: DataFrame, most: int) -> DataFrame:
    """Links within crowds, without comparing pairs.

    Two fingerprints at most ``most`` bits apart can both reach some value by flipping at most half
    of ``most`` bits, one side one bit more if ``most`` is odd.  Each member is listed under the
    values it reaches and linked to the least member listed there, which is near enough by the same
    count of flips.
    """
    half = most // 2
    flips = [F.lit(_signed(x)) for k in range(half + 1) for x in combinations(range(BITS), k)]
    reached = members.select("print", "id", F.explode(F.array(*flips)).alias("flip")).select(
        "print", "id", F.col("print").bitwiseXOR(F.col("flip")).alias("hub"))
    least = reached.groupBy("hub").agg(F.min("id").alias("v"), F.count("*").alias("n"))
    links = reached.join(least.where("n > 1"), "hub").where("id <> v").select(F.col("id").alias("u"), "v").distinct()
    if most % 2 == 0:
        return links
    wider = reached.select("id", "hub", F.explode(F.array(*[F.lit(_signed([b])) for b in range(BITS)])).alias("f"))
    further = wider.select(F.col("id").alias("u"), F.col("hub").bitwiseXOR(F.col("f")).alias("hub")).join(
        least.select("hub", "v"), "hub").where("u <> v").select("u", "v").distinct()
    return links.union(further)


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, most: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most`` bits.

    Returns one row per document: ``key`` (BIGINT), fingerprint (16 hexadecimal digits) and
    component_id, the least ``key`` of its group.  Texts that are NULL, empty or without words have
    fingerprint zero and are linked like any other.  Other columns of ``docs`` are not read.
    """
    prints = settle(docs.select(F.col(key).cast("long").alias("id"), fingerprint_of(text, shingle).alias("print")))
    classes = settle(prints.groupBy("print").agg(F.min("id").alias("id")))
    found = connected_components(_near_pairs(classes, most)).withColumnRenamed("node", "id")
    grouped = classes.join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(grouped, "print").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                     most: int = 2) -> DataFrame:
    """``docs`` without the documents that repeat one of a lesser ``key``; rows with a NULL key stay."""
    repeats = near_duplicates(docs, text, key, shingle, most).where(F.col("component_id") < F.col(key)).select(key)
    return docs.join(repeats, key, "left_anti")
