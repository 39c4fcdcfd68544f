"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of the lines around it.
The forward-backward marginals, weighted by line length, give the share of the text that is
good, and a logistic curve fitted on labelled documents turns that share into the probability
that the document is a good one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.llm.common import labelled_sample

SYMBOLS, UPPER, DIGITS, STOPS = range(4)
CHARACTER_CLASSES = [b"#*$%&|<>{}[]\\^~=_@/+", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?"]

# Upper edges of the bins of each line feature.
BINS = {
    "characters": [1, 20, 60, 200, 600],
    "symbols": [0.0, 0.01, 0.04, 0.1, 0.2],
    "capitals": [0.0, 0.03, 0.1, 0.3, 0.6],
    "digits": [0.0, 0.02, 0.08, 0.2, 0.5],
    "stops": [0.0, 0.02, 0.06, 0.12, 0.25],
    "word_length": [2.0, 3.5, 5.0, 7.0, 12.0],
    "repeated_neighbours": [0.0, 0.05, 0.15, 0.4, 0.7],
    "distinct_words": [0.1, 0.3, 0.6, 0.85, 0.99],
    "seen_before": [0.0],
}
WIDTH = 6


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binned features of every line, the lines' lengths, and how many lines each text has.

    A text has at least one line; None counts as an empty text.
    """
    lines: list[str] = []
    counts, words_of = [], []
    for text in texts:
        own = (text or "").split("\n")
        counts.append(len(own))
        lines += own
        seen: set[str] = set()
        for line in own:
            words = line.split()
            n = len(words)
            again = sum(map(str.__eq__, words, words[1:])) / (n - 1) if n > 1 else 0.0
            words_of.append((len(line), len(line) / n if n else 0.0, again, len(set(words)) / n if n else 1.0,
                             float(n > 0 and line in seen)))
            seen.add(line)
    length, word_length, again, distinct, seen_before = np.array(words_of, float).T
    raw = np.frombuffer("\n".join([*lines, ""]).encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.r_[0, ends[:-1] + 1]
    table = np.zeros((len(CHARACTER_CLASSES), 256), np.uint8)
    for k, members in enumerate(CHARACTER_CLASSES):
        table[k, list(members)] = 1
    shares = [np.add.reduceat(row.take(raw), starts, dtype=np.int64) / np.maximum(length, 1) for row in table]
    columns = {
        "characters": length, "symbols": shares[SYMBOLS], "capitals": shares[UPPER], "digits": shares[DIGITS],
        "stops": shares[STOPS], "word_length": word_length, "repeated_neighbours": again,
        "distinct_words": distinct, "seen_before": seen_before,
    }
    binned = np.stack([np.searchsorted(edges, columns[k], "left") for k, edges in BINS.items()], 1)
    return binned.astype(np.uint8), length, np.array(counts)


def _with_neighbours(binned: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weight positions of each line: its own bins, those of the line before and of the line after."""
    n, k = binned.shape
    own = binned + WIDTH * np.arange(k)
    first = np.cumsum(counts) - counts
    edge = np.full((1, k), WIDTH * k)  # no such line
    before, after = np.r_[edge, own[:-1]], np.r_[own[1:], edge]
    before[first], after[first + counts - 1] = edge, edge
    span = WIDTH * k + 1
    return np.concatenate([own, before + span, after + 2 * span], 1)


PLACES = 3 * (WIDTH * len(BINS) + 1)


def marginals(unary: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``unary`` (lines, 2) and ``moves`` (2, 2) are log potentials.  Returns each line's probability
    of either label and the expected number of each move.
    """
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    starts, sizes = first[order], counts[order]
    forward, backward = unary.copy(), np.zeros_like(unary)
    # At step t only the chains longer than t still have a line; they come first in this order.
    alive = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")
    for t in range(1, sizes[0]):
        at = starts[:alive[t]] + t
        past = forward[at - 1]
        forward[at] += np.logaddexp(past[:, :1] + moves[0], past[:, 1:] + moves[1])
    for t in range(sizes[0] - 1, 0, -1):
        at = starts[:alive[t]] + t
        ahead = unary[at] + backward[at]
        backward[at - 1] = np.logaddexp(ahead[:, :1] + moves[:, 0], ahead[:, 1:] + moves[:, 1])
    last = forward[first + counts - 1]
    total = np.repeat(np.logaddexp(last[:, 0], last[:, 1]), counts)
    inner = np.ones(len(unary), bool)
    inner[first] = False
    here = np.flatnonzero(inner)
    pairs = (forward[here - 1][:, :, None] + moves + (unary[here] + backward[here])[:, None, :]
             - total[here][:, None, None])
    return np.exp(forward + backward - total[:, None]), np.exp(pairs).sum(0)


@dataclass
class LineModel:
    """CRF weights, with label 1 for good lines, and the curve from good share to document score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(PLACES))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    offset: float = 0.0

    def unary(self, places: np.ndarray) -> np.ndarray:
        good = self.weights[places].sum(1)
        return np.stack([np.zeros_like(good), good], 1)

    def good_share(self, binned: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Length-weighted share of good lines, as log odds."""
        p, _ = marginals(self.unary(_with_neighbours(binned, counts)), self.moves, counts)
        first, weight = np.cumsum(counts) - counts, np.maximum(length, 1)
        share = np.add.reduceat(p[:, 1] * weight, first) / np.add.reduceat(weight, first)
        share = np.clip(share, 1e-3, 1 - 1e-3)
        return np.log(share / (1 - share))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.good_share(*line_features(texts)) - self.offset))


def _fit_chain(model: LineModel, places: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int) -> None:
    """Adam on the penalised conditional log-likelihood of ``labels``."""
    first = np.cumsum(counts) - counts
    inner = np.ones(len(labels), bool)
    inner[first] = False
    here = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[here - 1], labels[here]), 1)
    x = np.r_[model.weights, model.moves.ravel()]
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        model.weights, model.moves = x[:PLACES], x[PLACES:].reshape(2, 2)
        p, moves = marginals(model.unary(places), model.moves, counts)
        wrong = np.repeat(labels - p[:, 1], places.shape[1])
        g = np.r_[np.bincount(places.ravel(), wrong, PLACES), (seen - moves).ravel()] / len(labels) - 1e-4 * x
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x = x + 0.15 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    model.weights, model.moves = x[:PLACES], x[PLACES:].reshape(2, 2)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty."""
    z, w = np.stack([x, np.ones_like(x)], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w = w + np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(2), z.T @ (y - p) - 1e-2 * w)
    return float(w[0]), float(w[1])


def train_line_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
    per_label: int = 1500, steps: int = 60,
) -> LineModel:
    """Learn from whole documents that ``labels`` (key, label) calls good (1) or bad (0).

    About ``per_label`` documents of each label are used, chosen by a hash of ``key``; only the
    binned features of their lines reach the driver.  All lines first carry their document's
    label.  The chain is then fitted again with those lines of bad documents relabelled good that
    it finds good, unless that would leave the document without a bad line.
    """
    @F.pandas_udf("struct<binned:binary,length:binary>")
    def packed(texts: pd.Series) -> pd.DataFrame:
        rows = [line_features([t]) for t in texts]
        return pd.DataFrame({"binned": [b.tobytes() for b, _, _ in rows],
                             "length": [n.astype("<f4").tobytes() for _, n, _ in rows]})

    sample = labelled_sample(docs.select(key, text), labels, label, key, per_label).select(
        F.xxhash64(key).alias("at"), F.col(label).cast("int").alias("y"), packed(text).alias("v")).collect()
    model = LineModel()
    if not sample:
        return model
    sample.sort(key=lambda r: r.at)
    length = [np.frombuffer(r.v.length, "<f4") for r in sample]
    counts, length = np.array([len(x) for x in length]), np.concatenate(length).astype(float)
    binned = np.frombuffer(b"".join(r.v.binned for r in sample), np.uint8).reshape(-1, len(BINS))
    y, places = np.array([r.y for r in sample]), _with_neighbours(binned, counts)
    labels = np.repeat(y, counts)
    _fit_chain(model, places, counts, labels, steps)
    p, _ = marginals(model.unary(places), model.moves, counts)
    first = np.cumsum(counts) - counts
    worst = np.repeat(np.minimum.reduceat(p[:, 1], first), counts)
    labels = np.where((labels == 0) & (p[:, 1] > 0.5) & (p[:, 1] > worst), 1, labels)
    _fit_chain(model, places, counts, labels, steps)
    model.slope, model.offset = _fit_curve(model.good_share(binned, length, counts), y)
    return model


def quality_of(text: Column | str, model: LineModel) -> Column:
    """The probability, from 0 to 1, that each whole text is of good quality.

    NULL and empty texts are scored as one empty line.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found, part, size = [], [], 0
        for t in texts:  # a megabyte of text at a time bounds the memory of the arrays
            part.append(t)
            size += len(t or "")
            if size > 1_000_000:
                found.append(model.score(part))
                part, size = [], 0
        return pd.Series(np.concatenate([*found, model.score(part)] if part else found or [np.empty(0)]))

    return score(text)
