"""Operators that hold documents against benchmark items, compared with plain versions on made-up rows."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pollwright.llm import contamination, resampling, search

PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return PATTERN.findall((text or "").translate(UPPER))


@pytest.fixture(scope="module")
def items(spark):
    """Items of many and of few words, one without words, one NULL, two that share a window, one repeated id."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("Abc déf x1 ghi jk LM no pq rs tu vw ÄÖ".split(), k=k))) for i, k in enumerate((25, 14, 10, 7, 3, 2))]
    rows += [(10, "..."), (11, None), (12, rows[0][1]), (13, "one word more"), (13, "another one")]
    return spark.createDataFrame([(*r, "x") for r in rows], "item_id long, text string, doc_id string").cache()


@pytest.fixture(scope="module")
def docs(spark, items):
    """Texts with whole items, parts of items and chance matches; NULL, empty, long and repeated ones; a NULL key twice."""
    rng = random.Random(4)
    passages = [words(r.text) for r in items.collect() if r.text]
    rows = []
    for i in range(150):
        parts = [rng.choice("abc déf x1 ghi jk lm zz yy ww".split()) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage)) if passage and rng.random() < 0.5 else 0
            parts += passage[cut:] + ["und"]
        rows.append((i, rng.choice(["", "«", "-- "]) + rng.choice([" ", ", ", "\n"]).join(p.title() if rng.random() < 0.2 else p for p in parts)))
    rows += [(200, None), (201, ""), (202, "?!"), (203, " ".join(passages[0] * 300)), (204, rows[0][1]), (None, rows[1][1]), (None, rows[1][1])]
    rows += [(205, rows[2][1]), (205, rows[3][1])]
    return spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, spans string, score int").cache()


def windows(items, n=10):
    found = {}
    for r in items.collect():
        w = words(r.text)
        for at in range(max(1, len(w) - n + 1) if w else 0):
            found.setdefault(tuple(w[at:at + n]), set()).add(str(r.item_id))
    return found


def hits(text, known, n=10):
    w, marked, seen = words(text), set(), set()
    for size in {len(k) for k in known}:
        for at in range(len(w) - size + 1):
            if ids := known.get(tuple(w[at:at + size])):
                marked.update(range(at, at + size))
                seen |= ids
    return len(w), marked, sorted(seen)


@pytest.mark.parametrize("most", [500_000, 0])
def test_passages_equal_brute_force(docs, items, monkeypatch, most):
    monkeypatch.setattr(contamination, "MOST_BROADCAST", most)
    known = windows(items)
    found = contamination.find_passages(docs, items).collect()
    given = [(r.doc_id, *hits(r.text, known)) for r in docs.collect()]
    expected = sorted((str(i), n, sorted(m), s) for i, n, m, s in given)
    assert sorted((str(r.doc_id), r.n_words, sorted(x for s in r.spans for x in range(s.start, s.end)), r["items"]) for r in found) == expected
    assert any(m for _, _, m, _ in given) and any(not m for _, n, m, _ in given if n)


def test_removal(docs, items):
    known = windows(items)
    before = [(r, words(r.text), hits(r.text, known)[1]) for r in docs.collect()]
    after = contamination.remove_passages(docs, items).collect()
    assert after[0].__fields__ == docs.columns
    assert sorted((str(r.doc_id), words(r.text)) for r in after) == sorted(
        (str(r.doc_id), [x for i, x in enumerate(w) if i not in marked]) for r, w, marked in before)
    clean = Counter(tuple(r) for r, _, marked in before if not marked)
    assert clean <= Counter(map(tuple, after))
    assert Counter(map(tuple, contamination.remove_passages(docs, items, whole_documents=True).collect())) == clean


def test_no_items_and_no_documents(docs, items):
    assert all(r.spans == [] and r["items"] == [] for r in contamination.find_passages(docs, items.limit(0)).collect())
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    assert resampling.resample(docs.limit(0), items).count() == 0
    assert resampling.resample(docs, items.limit(0)).count() == docs.count()
    assert search.search(docs.limit(0), items).count() == search.search(docs, items.limit(0)).count() == 0


def test_resampling_equals_plain_version(docs, items):
    def features(text):
        w = words(text)
        return [zlib.crc32(f.encode()) % 10_000 for f in w + [" ".join(p) for p in zip(w, w[1:])]]

    rows, target = docs.collect(), Counter(f for r in items.collect() for f in features(r.text))
    own = Counter(f for r in rows for f in features(r.text))
    s, t = sum(own.values()), sum(target.values())
    gain = [math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    expected = []
    for r in rows:
        f = features(r.text)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append([r.doc_id, len(f), weight, weight + noise, len(words(r.text)) >= 20])
    drawn = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0] is None, e[0]))
    drawn = drawn[:25 * len(drawn) // 100]
    found = resampling.resample(docs, items).collect()
    assert sorted((str(r.doc_id), r.n_features, r.weight, r.score) for r in found) == sorted((str(e[0]), *e[1:4]) for e in expected)
    ranked = sorted((r for r in found if r.rank), key=lambda r: r["rank"])
    assert [(r["rank"], r.doc_id, r.score) for r in ranked] == [(i + 1, e[0], e[3]) for i, e in enumerate(drawn)]


@pytest.mark.parametrize("tile", [1024, 3])
def test_search_equals_plain_version(docs, items, monkeypatch, tile):
    monkeypatch.setattr(search, "ITEM_TILE", tile)
    monkeypatch.setattr(search, "DOC_TILE", 16)
    rows = [(r.doc_id, Counter(words(r.text))) for r in docs.collect()]
    n = sum(bool(c) for _, c in rows)
    total = sum(c.total() for _, c in rows)
    wanted = {}
    for r in items.collect():
        wanted.setdefault(r.item_id, set()).update(words(r.text))
    expected = []
    for name, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in rows) + 1))) for t in terms}
        scored = []
        for key, c in rows:
            m = 50 + (50 * c.total() * n) // total
            scored.append((-sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t]), key is None, key))
        scored = sorted(s for s in scored if s[0] < 0)[:20]
        expected += [(name, i + 1, key, -score) for i, (score, _, key) in enumerate(scored)]
    found = search.search(docs, items, top=20).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_long_sums_stay_exact(docs, items, monkeypatch):
    expected = sorted(map(tuple, search.search(docs, items).collect()), key=lambda r: r[:2])
    monkeypatch.setattr(search, "EXACT", 1)  # every term is multiplied on its own
    assert sorted(map(tuple, search.search(docs, items).collect()), key=lambda r: r[:2]) == expected
