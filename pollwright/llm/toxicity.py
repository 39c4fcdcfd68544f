"""Toxicity scores from gradient-boosted trees over a few dense features of the text.

The features are how densely words of a lexicon occur, how often such a word stands close to a
second-person word, capitals, exclamation and other punctuation, and spellings that hide a word.
The lexicon holds the words and word beginnings that labelled documents tie to toxicity.  Isotonic regression turns the trees' output into a
probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.llm.common import labelled_sample, uniform

# Words that address a reader in English, German, French and Spanish.
SECOND_PERSON = {
    "you", "your", "yours", "you're", "u", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "toi", "te", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros",
}
# Characters that stand in for letters in disguised spellings.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
STEM = 5
NEAR = 4
EDGES = ".,;:!?\"'()[]{}<>*#%&|-_~`$/\\"

FEATURES = ["lexicon_share", "lexicon_hits", "near_second_person", "capitals", "exclamations",
            "punctuation", "disguised", "log_words"]
_HIDDEN = re.compile(r"(?<!\S)(?=\S*[A-Za-z])(?=\S*[0134579@$!][A-Za-z])[A-Za-z0134579@$!]{3,20}(?!\S)")
_MARKS = str.maketrans("", "", ".,;:?'\"()-")


def stems(word: str) -> tuple[str, ...]:
    """Lexicon entries a word can match: itself and, if it is longer, its first letters."""
    return (word, word[:STEM] + "*") if len(word) > STEM else (word,)


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The FEATURES of one whole text; zeros if it is None or has no word."""
    text = text or ""
    words = text.lower().split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    starts = {entry[:4] for entry in lexicon}
    found, near = 0.0, 0
    for i in [i for i, w in enumerate(words) if w[:4] in starts or w[0] in EDGES]:
        word = words[i].strip(EDGES)
        weight = max((lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
        if weight:
            found += weight
            near += not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1])
    disguised = 0
    for match in _HIDDEN.finditer(text):
        disguised += any(s in lexicon for s in stems(match[0].lower().translate(DISGUISES)))
    size = len(text)
    plain = len(text.translate(_MARKS)) if size < 200 else size - sum(map(text.count, ".,;:?'\"()-"))
    capitals = sum(map(str.isupper, text)) if size < 200 else sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [(found + disguised) / n, found + disguised, near / n, capitals / size,
            text.count("!") / n, (size - plain) / n, disguised / n, math.log(n)]


@dataclass
class ToxicityModel:
    """Trees of equal depth, stored as arrays of tested features, cuts and leaf values."""

    lexicon: dict[str, float]
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.0]))

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for tested, cuts, leaves in self.trees:
            at = np.zeros(len(x), int)
            while at[0] < len(tested):
                at = 2 * at + 1 + (x[rows, tested[at]] > cuts[at])
            out += leaves[at - len(tested)]
        return out

    def score(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        x = np.array([text_features(t, self.lexicon) for t in texts])
        return np.interp(self.margin(x), *self.steps)


def without_copies(sample: DataFrame, text: str) -> DataFrame:
    """One document of each group that shares its least hash of five words in a row.

    Copies, exact or near, would make the chance words they share look tied to their label.
    """
    @F.pandas_udf("long")
    def least(texts: pd.Series) -> pd.Series:
        split = [(t or "").lower().split() for t in texts]
        return pd.Series([min(zlib.crc32(" ".join(w[i:i + 5]).encode("utf-8", "replace"))
                              for i in range(max(1, len(w) - 4))) for w in split], dtype="int64")

    return sample.withColumn("_least", least(text)).dropDuplicates(["_least"]).drop("_least")


def learn_lexicon(sample: DataFrame, text: str, label: str, most: int = 400) -> dict[str, float]:
    """Words and word beginnings that occur in toxic documents far more often than chance allows.

    Counts documents, not occurrences.  An entry needs a one-in-a-million chance of standing in as
    many toxic documents if it were unrelated to toxicity; the ``most`` strongest are kept.
    """
    def entries(batches):
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for t, y in zip(batch[text], batch[label]):
                words = {w.strip(EDGES) for w in (t or "").lower().split()} - {""}
                seen[int(y)].update({s for w in words for s in stems(w)})
        for y, counts in seen.items():
            yield pd.DataFrame({"entry": pd.Series(list(counts), dtype=object), "n": list(counts.values())}).assign(
                bad=lambda x: y * x.n)[["entry", "bad", "n"]]

    share = sample.agg(F.avg(label)).first()[0] or 0.0
    if not 0 < share < 1:
        return {}
    odds = F.col("bad") / F.col("n")
    # Sanov's bound on the chance of so large a toxic share among the documents with the entry.
    surprise = F.col("n") * (odds * F.log(odds / share) + F.when(odds < 1, (1 - odds) * F.log((1 - odds) / (1 - share)))
                             .otherwise(0.0))
    found = (sample.select(text, label).mapInPandas(entries, "entry string, bad long, n long")
             .groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
             .where((odds > (1 + share) / 2) & (surprise > math.log(1e6)))
             .orderBy(surprise.desc(), "entry").limit(most).select("entry", odds.alias("weight")).collect())
    return {r.entry: r.weight for r in found}


def _grow(x: np.ndarray, cuts: list[np.ndarray], binned: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int):
    """One tree by greedy histogram splits on gradients ``g`` and curvatures ``h``."""
    inner = 2 ** depth - 1
    tested, values = np.zeros(inner, int), np.full(inner, np.inf)
    at = np.zeros(len(x), int)
    for node in range(inner):
        rows = np.flatnonzero(at == node)
        best = 1e-6
        total_g, total_h = g[rows].sum(), h[rows].sum()
        for f, edges in enumerate(cuts):
            if not len(edges) or not len(rows):
                continue
            left_g = np.bincount(binned[rows, f], g[rows], len(edges) + 1).cumsum()[:-1]
            left_h = np.bincount(binned[rows, f], h[rows], len(edges) + 1).cumsum()[:-1]
            gain = left_g ** 2 / (left_h + 1) + (total_g - left_g) ** 2 / (total_h - left_h + 1) \
                - total_g ** 2 / (total_h + 1)
            gain[(left_h < 0.5) | (total_h - left_h < 0.5)] = 0
            if gain.max() > best:
                best, tested[node], values[node] = gain.max(), f, edges[gain.argmax()]
        at[rows] = 2 * node + 1 + (x[rows, tested[node]] > values[node])
    leaf = at - inner
    return tested, values, np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + 1)


def _isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: points of a rising line from output to probability."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []  # share of toxic rows, rows, least and greatest output
    for a, b in zip(x[order], y[order].astype(float)):
        blocks.append([b, 1.0, a, a])
        while len(blocks) > 1 and (blocks[-2][0] >= blocks[-1][0] or blocks[-2][3] == blocks[-1][2]):
            p, n, _, top = blocks.pop()
            q = blocks[-1]
            q[0], q[1], q[3] = (q[0] * q[1] + p * n) / (q[1] + n), q[1] + n, top
    xs = np.array([v for b in blocks for v in (b[2], b[3])])
    return xs, np.array([b[0] for b in blocks for _ in range(2)])


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
    per_label: int = 2500, trees: int = 40, depth: int = 3, rate: float = 0.3,
) -> ToxicityModel:
    """Learn from whole documents that ``labels`` (key, label) calls toxic (1) or not (0).

    About ``per_label`` documents of each label are used, chosen by a hash of ``key``; only their
    features reach the driver.  Where at least 400 documents are labelled, about one in seven is kept
    from the lexicon and the trees and sets the isotonic curve.  Without labelled documents every score is 0.
    """
    sample = without_copies(labelled_sample(docs.select(key, text), labels, label, key, per_label), text)
    apart = labels.where(F.col(label).isin(0, 1)).limit(400).count() >= 400
    sample = sample.withColumn("aside", F.lit(apart) & (uniform(F.col(key), seed=11) < 0.15))
    lexicon = learn_lexicon(sample.where("NOT aside"), text, label)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, lexicon) for t in texts])

    rows = sample.select(F.xxhash64(key).alias("at"), F.col(label).alias("y"), "aside", features(text).alias("x")).collect()
    model = ToxicityModel(lexicon)
    if not rows:
        return model
    rows.sort(key=lambda r: r.at)
    x, y = np.array([r.x for r in rows]), np.array([int(r.y) for r in rows])
    aside = np.array([r.aside for r in rows])
    fit, goal = x[~aside], y[~aside]
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in fit.T]
    binned = np.stack([np.searchsorted(edges, column, "left") for edges, column in zip(cuts, fit.T)], 1)
    share = np.clip(goal.mean(), 0.01, 0.99)
    model.base = float(np.log(share / (1 - share)))
    margin = np.full(len(goal), model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        tested, values, leaves = _grow(fit, cuts, binned, goal - p, p * (1 - p), depth)
        model.trees.append((tested, values, rate * leaves))
        margin = model.margin(fit) if len(model.trees) == 1 else margin + ToxicityModel(
            {}, 0.0, model.trees[-1:]).margin(fit)
    rest = aside if aside.any() else ~aside
    model.steps = _isotonic(model.margin(x[rest]), y[rest])
    return model


def toxicity_of(text: Column | str, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that each whole text is toxic.

    NULL and empty texts have all features zero and are scored like any other.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)
