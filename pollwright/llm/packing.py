"""Packing of pieces into sequences by minimum bin slack.

Only how many pieces there are of each length matters for the plan, and lengths are bounded by the
capacity.  So the plan is made from that short table: for each sequence, subset sums kept as bits of
one number find the fullest combination that the lengths left over allow, and the combination is
repeated as often as they last.  Spark then gives every piece a number among those of its length and
looks up its place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.llm.common import settle

SALT_ROWS = 20_000


def fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination with the greatest total up to ``capacity``, with the longest length in it.

    ``left`` maps lengths to how many there are.  Returns the count taken of each length.
    """
    longest = max(left)
    taken = {longest: 1}
    room = capacity - longest
    sums, history = 1, []
    for length in sorted((n for n in left if n <= room), reverse=True):
        spare = left[length] - (length == longest)
        copies = 1
        while spare > 0 and copies * length <= room:  # 1, 2, 4, ... copies reach every count up to spare
            copies = min(copies, spare)
            new = (sums | sums << (copies * length)) & ((1 << room + 1) - 1)
            if new != sums:
                history.append((length, copies, sums))
                sums = new
            spare -= copies
            copies *= 2
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    for length, copies, before in reversed(history):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + copies
            total -= copies * length
    return taken


@dataclass
class PackingPlan:
    """Where the pieces of each length go, by their numbers; one entry per run of equal places."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.length * (1 << 40) + self.first, length * (1 << 40) + number, "right") - 1
        past = number - self.first[at]
        return self.sequence[at] + past // self.each[at], self.offset[at] + past % self.each[at] * length


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Plan sequences of at most ``capacity`` for ``counts`` pieces of each length."""
    left = {n: c for n, c in counts.items() if c > 0}
    if left and (max(left) > capacity or min(left) < 1):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        taken = fullest(left, capacity)
        times = min(left[n] // k for n, k in taken.items())
        offset = 0
        for length, k in taken.items():
            rows.append((length, used[length], k, sequence, offset))
            used[length] += k * times
            left[length] -= k * times
            if not left[length]:
                del left[length]
            offset += k * length
        sequence += times
    rows.sort()
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return PackingPlan(*columns, sequences=sequence)


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece"),
         ) -> DataFrame:
    """Add sequence_id and offset (both BIGINT) to every piece, in as few sequences as possible.

    Within a sequence, pieces follow each other without gaps from offset 0.  ``order`` names columns
    that tell pieces apart; rows equal in all of them still get places of their own.  An input column
    named sequence_id or offset is replaced.  Lengths must lie between 1 and ``capacity``.
    """
    pieces = settle(pieces.drop("sequence_id", "offset"))
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    plan = plan_packing(counts, capacity)
    salts = 1 + sum(counts.values()) // SALT_ROWS
    # Numbers within a length: the pieces of one length are numbered in parts, each from where the last ended.
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    starts = salted.groupBy(length, "_salt").count().selectExpr(
        f"`{length}` AS _length", "_salt AS _part",
        f"sum(count) OVER (PARTITION BY `{length}` ORDER BY _salt) - count AS _before")

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(lengths.to_numpy(np.int64), numbers.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    by_part = ", ".join(f"`{c}`" for c in order)
    numbered = salted.withColumn(
        "_number", F.expr(f"row_number() OVER (PARTITION BY `{length}`, _salt ORDER BY {by_part}) - 1"))
    return numbered.join(starts, (F.col(length) == F.col("_length")) & (F.col("_salt") == F.col("_part"))).withColumn(
        "_place", place(F.col(length), F.col("_before") + F.col("_number"))).select(
        *[F.col(f"`{c}`") for c in pieces.columns], "_place.sequence_id", "_place.offset")
