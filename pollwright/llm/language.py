"""Language identification: sparse multinomial logistic regression on character n-grams.

A text becomes a TF-IDF vector of hashed n-grams of one to three characters, taken from its
lower-cased letters.  The weights are learned by follow-the-regularised-leader with L1 and L2
penalties, which leaves most of them zero, and a temperature fitted on rows set aside makes
the scores honest probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.llm.common import stratified_sample

BITS = 14
SLOTS = 1 << BITS
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint32)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the n-grams of the whole text, and how often each occurs.

    Both are empty if the text is None or holds no letter.
    """
    codes = np.frombuffer(f"  {(text or '').lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    codes = _letters().take(codes)
    if not codes.any():
        return np.empty(0, np.int64), np.empty(0)
    codes = codes[1:][(codes[1:] | codes[:-1]) != 0]  # a run of other characters counts as one
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE3D)
    counts = np.bincount(np.concatenate([one, two, three]) >> np.uint32(32 - BITS), minlength=SLOTS)
    slots = (counts != 0).nonzero()[0]
    return slots, counts[slots]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        v = (1 + np.log(counts)) * self.idf[slots]
        return v / max(np.linalg.norm(v), 1e-12)

    def logits(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(slots, counts) @ self.weights[slots]

    def predict(self, text: str | None) -> tuple[str, float]:
        slots, counts = ngrams(text)
        if not len(slots) or not self.languages:
            return UNKNOWN, 0.0
        p = _softmax(self.logits(slots, counts) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def document_frequencies(texts: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """How many texts with letters there are, and in how many each slot occurs.

    Every task counts its own texts; only sums per slot (at most SLOTS + 1 rows) reach the driver.
    """
    def count(batches):
        seen = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for text in batch[column]:
                slots, _ = ngrams(text)
                seen[slots] += 1
                seen[SLOTS] += len(slots) > 0
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": used, "n": seen[used]})

    sums = texts.select(column).mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect()
    found = np.zeros(SLOTS + 1, np.int64)
    for slot, n in sums:
        found[slot] = n
    return int(found[SLOTS]), found[:SLOTS]


def _ftrl(model: LanguageModel, rows: list, epochs: int, alpha: float, l1: float, l2: float) -> None:
    """Fit ``model.weights`` in place to (slots, counts, language number) rows."""
    z = np.zeros_like(model.weights)
    n = np.zeros_like(model.weights)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1.0 + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for slots, counts, y in rows:
            v, w = model.vector(slots, counts), weights(slots)
            p = _softmax(v @ w)
            p[y] -= 1
            g = np.outer(v, p)
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / alpha * w
            n[slots] += g * g
    model.weights = weights(slice(None))


def train_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", per_language: int = 400,
    epochs: int = 3, alpha: float = 0.5, l1: float = 0.02, l2: float = 0.1,
) -> LanguageModel:
    """Learn a model from rows of ``docs`` whose ``language`` is not NULL.

    Document frequencies cover all those rows.  The weights are fitted on about ``per_language``
    rows of each language, chosen by a hash of ``key``; one in five of them only sets the
    temperature.  With no labelled row, the model answers ``und`` to everything.
    """
    docs = docs.where(F.col(language).isNotNull())

    @F.pandas_udf("struct<slots:binary,counts:binary>")
    def packed(texts: pd.Series) -> pd.DataFrame:
        pairs = [ngrams(t) for t in texts]
        return pd.DataFrame({"slots": [s.astype("<i4").tobytes() for s, _ in pairs],
                             "counts": [c.astype("<i4").tobytes() for _, c in pairs]})

    sample = stratified_sample(docs, language, key, per_language).select(
        F.xxhash64(key).alias("at"), F.col(language).alias("language"), packed(text).alias("v")).collect()
    languages = sorted({r.language for r in sample})
    total, seen = document_frequencies(docs, text)
    model = LanguageModel(languages, np.log((1 + total) / (1 + seen)) + 1, np.zeros((SLOTS, len(languages))))
    rows = [(np.frombuffer(r.v.slots, "<i4"), np.frombuffer(r.v.counts, "<i4"), languages.index(r.language))
            for r in sorted(sample, key=lambda r: r.at) if r.v.slots]
    aside = rows[::5] if len(rows) >= 50 else []
    _ftrl(model, [r for i, r in enumerate(rows) if not aside or i % 5], epochs, alpha, l1, l2)
    if aside:
        logits, y = np.array([model.logits(s, c) for s, c, _ in aside]), [r[2] for r in aside]
        loss = {t: -np.log(_softmax(logits / t)[range(len(y)), y] + 1e-12).mean() for t in np.geomspace(0.05, 5, 60)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct (lang_pred STRING, score DOUBLE) for each whole text.

    NULL, empty and letterless texts give ``und`` with score 0.
    """
    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
