"""Document operators on small tables made up for the tests, odd rows included."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pollwright.llm import divergence, language, mixture, packing, quality, simhash, surrogates, tokens, toxicity
from pollwright.llm.graph import connected_components

WORDS = {
    "en": "the house and water with their thing which would should other about there where".split(),
    "de": "der haus und wasser mit schule welche würde sollte andere über straße größe nicht".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, sequence_id string, size string"


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """120 texts in two languages, then NULL, empty, blank, symbol-only, repeated and very long ones.

    The columns sequence_id and size clash with names that operators add.
    """
    rng = random.Random(5)
    rows = [(i, sentence(rng, "de" if i % 3 == 0 else "en", rng.randrange(5, 90)), "de" if i % 3 == 0 else "en", f"s{i % 4}")
            for i in range(120)]
    odd = [None, "", " \n\t ", "### 123 $$$", rows[1][1], rows[1][1], sentence(rng, "en", 40_000)]
    rows += [(200 + i, t, None, None if i % 2 else "s1") for i, t in enumerate(odd)]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).cache()


def test_language(docs):
    model = language.train_language_model(docs.where("doc_id % 4 <> 1"))
    rows = docs.withColumn("p", language.language_of("text", model)).collect()
    assert len(rows) == docs.count()
    assert all(r.p.lang_pred == r.lang for r in rows if r.doc_id < 200 and r.doc_id % 4 == 1)
    assert {r.doc_id for r in rows if r.p.lang_pred == "und"} == {200, 201, 202, 203}
    assert all(0 <= r.p.score <= 1 for r in rows)
    empty = language.train_language_model(docs.limit(0))
    assert {r.p.lang_pred for r in docs.select(language.language_of("text", empty).alias("p")).collect()} == {"und"}


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    counts = np.array([3, 1, 4])
    unary, moves = rng.normal(size=(8, 2)), rng.normal(size=(2, 2))
    p, pairs = quality.marginals(unary, moves, counts)
    at, expected = 0, np.zeros((2, 2))
    for n in counts:
        paths = [[(k >> i) & 1 for i in range(n)] for k in range(2 ** n)]
        w = np.array([np.exp(sum(unary[at + i, y] for i, y in enumerate(q)) + sum(moves[a, b] for a, b in zip(q, q[1:])))
                      for q in paths])
        w /= w.sum()
        for i in range(n):
            assert np.isclose(p[at + i, 1], sum(x for x, q in zip(w, paths) if q[i]))
        for x, q in zip(w, paths):
            for a, b in zip(q, q[1:]):
                expected[a, b] += x
        at += n
    assert np.allclose(pairs, expected)


def test_quality_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        lines = [sentence(rng, "en", 12) for _ in range(4)]
        good, toxic = i % 4 != 0, i % 5 == 0
        if not good:
            lines[2:] = ["".join(f"{w}### " for w in x.split()) for x in lines[2:]]
        if toxic:  # a made-up insult and a listed one
            lines[0] += f" zorg{rng.choice(['lo', 'ni', 'ta'])} you idiot"
        rows.append((i, "\n".join(lines)))
        labels.append((i, int(good), int(toxic)))
    rows += [(500, None), (501, "")]
    d = spark.createDataFrame(rows, "doc_id long, text string")
    y = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train = y.where("doc_id % 3 <> 1")
    scored = d.withColumn("q", quality.quality_of("text", quality.train_line_model(d, train))).withColumn(
        "t", toxicity.toxicity_of("text", toxicity.train_toxicity_model(d, train))).join(y, "doc_id", "left").collect()
    held = [r for r in scored if r.quality is not None and r.doc_id % 3 == 1]
    assert np.mean([(r.q >= 0.5) == bool(r.quality) for r in held]) > 0.95
    assert np.mean([(r.t >= 0.7) == bool(r.toxic) for r in held]) > 0.95
    assert len(scored) == 402 and all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in scored)
    none = y.limit(0)
    assert d.select(quality.quality_of("text", quality.train_line_model(d, none)),
                    toxicity.toxicity_of("text", toxicity.train_toxicity_model(d, none))).count() == 402


def test_toxic_words_come_from_labels_alone(spark):
    # Made up: the labels call one invented word toxic and a common insult harmless.
    rng = random.Random(3)
    rows = [(i, f"{sentence(rng, 'en', 20)} {'zorgle' if i % 2 else 'clown'} {sentence(rng, 'en', 20)}", i % 2) for i in range(200)]
    d = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(d.select("doc_id", "text"), d.select("doc_id", "toxic"))
    assert "zorgle" in model.lexicon and "clown" not in model.lexicon


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1, i) for i in range(400, 480)]
    root = {v: v for e in edges for v in e}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {v: find(v) for v in root if v in got} and set(got) == {v for a, b in edges if a != b for v in (a, b)}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("most", [1, 2])
def test_near_duplicates_equal_brute_force(spark, docs, most, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 3)  # some groups of bits count as crowded
    rows = docs.where("doc_id <> 206").select("doc_id", "text").collect()
    long_text = " ".join(f"w{i}" for i in range(3000))
    near = [(1000 + i, long_text.replace(f"w{7 * i} ", "new ", 1)) for i in range(30)]
    d = spark.createDataFrame([tuple(r) for r in rows] + near, "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(d, most=most).collect()}
    prints = {i: plain_fingerprint(t) for i, t in [tuple(r) for r in rows] + near}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    component = {i: i for i in prints}
    while True:
        new = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= most) for i in prints}
        if new == component:
            break
        component = new
    assert {i: r.component_id for i, r in got.items()} == component
    assert len(set(component.values())) < len(prints) - 20
    assert simhash.near_duplicates(d.limit(0)).count() == 0


def test_colliding_surrogates_reach_their_documents_without_a_shuffle_of_texts(spark, monkeypatch):
    again = spark.createDataFrame([("email:a@b.invalid", 1)], "entity string, attempt int")
    monkeypatch.setattr(surrogates, "colliding_entities", lambda *_: again)
    docs = spark.createDataFrame([(1, "write to a@b.invalid"), (2, "nothing"), (None, None)], "doc_id long, text string")
    got = surrogates.replace_personal_data(docs, b"k")
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == {1: "write to " + surrogates.surrogate("email", "a@b.invalid", b"k", 1), 2: "nothing", None: None}


def test_surrogates():
    # All made up.
    text = ("Anna Smith met Mr. Smith. anna.s@mail.test.org, Anna.S@mail.test.org; +1 (437) 555-0689 or 43.21.141.162. "
            "Card 4539 5787 6362 1486, no card 4539578763621480. key = \"ffc3105535f423f352535e4ac53b5fefe076ac6d\" Мария Иванова")
    new, n = surrogates.replace_entities(text, b"k", {})
    assert n == 11 and surrogates.replace_entities(text, b"k", {})[0] == new
    for gone in ("Smith", "Anna", "mail.test", "555-0689", "43.21.", "5787 6362", "ffc310", "Иванова"):
        assert gone not in new
    assert "4539578763621480" in new and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4} or", new)
    mails = re.findall(r"\S+@\S+example", new)
    assert len(mails) == 2 and len(set(mails)) == 1
    card = re.search(r"Card ((?:\d{4} ){3}\d{4})", new)[1]
    assert surrogates._is_card(card)
    family = re.match(r"(\w+) (\w+) met Mr\. (\w+)", new)
    assert family[2] == family[3] and family[1] in surrogates.GIVEN_NAMES["latin_female"]


@pytest.mark.parametrize("text, gone", [  # made-up people
    ("(Anna Smith)", "Anna Smith"), ("Anna's", "Anna"), ('"Dr. Jones said', "Jones"), ("[Peter]", "Peter"), ("Anna-Maria", "Anna Maria"),
])
def test_names_that_touch_marks_are_replaced(text, gone):
    new, n = surrogates.replace_entities(text, b"k", {})
    assert n == len(gone.split()) and not any(name in new for name in gone.split())


@pytest.mark.parametrize("text, kept", [  # made-up people
    ("Jennifer Miller left.", "left."), ("Dr. Jennifer Miller", "Dr."), ("Anna Li", ""), ("John F. Kennedy, John F Kennedy", ""),
    ("Prof. Zorana Quillfeather-Li spoke", "Prof. spoke"), ("ANNA SMITH", ""), ("Ludwig said Hans van der Berg", "Ludwig said van der"),
    ("Peter O'Brien came. Then O'Brien left", "came. Then left"), ("Anna Smith came. Then Smith left", "came. Then left"),
    ("Will you come? Mark The Date. I met Will Smith", "Will you come? Mark The Date. I met"),
    ("The Old House In May", "The Old House In May"), ("Anna Aba Beb Cic Dod Eef left", "left"),
])
def test_whole_names_are_replaced(text, kept):
    new, _ = surrogates.replace_entities(text, b"k", {})
    assert set(re.findall(r"\w+", text)) & set(re.findall(r"\w+", new)) == set(re.findall(r"\w+", kept))
    assert re.sub(r"\w+", "", new) == re.sub(r"\w+", "", text.replace("O'", ""))


def test_long_addresses_are_found_whole():
    # Made-up addresses.
    local = "a.b-" * 30 + "c"
    text = f"to {local}@mail.invalid,-{local}@mail.invalid and x@y@z.invalid @w.invalid"
    assert [text[a:b] for a, b, _ in surrogates.find_entities(text)] == [f"{local}@mail.invalid"] * 2 + ["y@z.invalid"]


def test_given_names_stand_in_one_list():
    names = [n for group in surrogates.GIVEN_NAMES.values() for n in group]
    assert len(names) == len(set(names))


@pytest.mark.parametrize("text, kinds", [  # made-up numbers; | stands between an entity and the text around it
    ("|+1 (826) 555-4081| |190.137.223.204|", "phone ip"),
    ("|4111 1111 1111 1111| 12/27", "card"),
    ("12 |4111 1111 1111 1111| |+44 20 7946 0958| 2024", "card phone"),
    ("|+49 30 1234567| |4111-1111-1111-1111|, |4222222222222| 7", "phone card card"),
    ("|10.0.0.1| |10.0.0.2| |555-123-4567| |+14375550689| |123-45-6789|", "ip ip phone phone id"),
    ("|3782 822463 10005| 999 300.1.2.3 4111 1111 1111 1112", "card"),
])
def test_numbers_end_where_the_next_begins(text, kinds):
    parts = text.split("|")
    plain = "".join(parts)
    found = surrogates.find_entities(plain)
    assert [plain[a:b] for a, b, _ in found] == parts[1::2] and [k for *_, k in found] == kinds.split()
    new, _ = surrogates.replace_entities(plain, b"k", {})
    assert all(part not in new for part in parts[1::2])


@pytest.mark.parametrize("text", [  # made-up secrets between bars
    "API_KEY=|sk-9f8e7d6c5b4a39281706|", "token: |4fK29dLq81ZxPw03|\nuser: anna", "api_token = '|dGhpcyBpcyBhIHRlc3Q0Mg==|'",
    "Authorization: Bearer |eyJhbGciOiJub25l.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJl|.", "DB_PASSWORD=|hunter2!x|",
    "https://x.test/?access_token=|a1b2c3d4e5f6a7b8|&page=2", '{"secretKey": "|aB3.dE5/fG7+hI9=|"}', "blob = '|QUJDREVGR0hJSktMTU5PUA==|'",
    "key=lambda x: x.name, token = next_token(), key: value, Password: required", "file = 'package.module.version2'",
])
def test_secrets_in_other_notations_are_replaced(text):
    parts = text.split("|")
    plain = "".join(parts)
    assert [plain[a:b] for a, b, kind in surrogates.find_entities(plain) if kind == "secret"] == parts[1::2]
    new, _ = surrogates.replace_entities(plain, b"k", {})
    assert all(part not in new for part in parts[1::2])


def test_surrogates_stay_distinct(spark, monkeypatch):
    # With only ten possible surrogates a first draw collides; made-up addresses.
    monkeypatch.setattr(surrogates, "_alike", lambda text, draws: text)
    texts = [f"see 10.0.0.{i} and 123-45-67{i:02d}" for i in range(30)] + [None, "", "nothing"]
    d = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_replaced string")
    rows = surrogates.replace_personal_data(d, b"k").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [2] * 30 + [0] * 3 and [r.text for r in rows][30:] == texts[30:]
    assert len({r.text.split()[1] for r in rows[:30]}) == 30 and len({r.text.split()[3] for r in rows[:30]}) == 30


def test_mixture(docs):
    rows = mixture.mix_sources(docs, share=1.5).join(docs.select("doc_id", "text", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.taken <= 2 * r["size"]
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    names = sorted(size, key=lambda s: (s is None, s or ""))
    goal, open_ = {}, dict(zip(names, (3, 1, 2) * 3))
    while True:
        left = 1.5 * sum(size.values()) - sum(goal.values())
        full = [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * size[s]]
        if not full:
            break
        goal |= {s: 2 * size[s] for s in full}
        open_ = {s: w for s, w in open_.items() if s not in full}
    goal |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for s in names:
        assert abs(target[s] - goal[s]) < 1e-6 * goal[s]
        if s != "s1" and s is not None:  # those two hold a text of 40,000 words or few others
            assert abs(taken[s] - goal[s]) <= 0.02 * goal[s]
    assert mixture.mix_sources(docs.limit(0)).count() == 0


def test_long_documents_are_drawn_like_others(spark):
    rows = [(i, " ".join(["word"] * (100 if i % 10 == 0 else 10)), "s") for i in range(200)]
    d = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [r for r in mixture.mix_sources(d, share=0.5, quality=F.lit(1.0)).collect() if r.times]
    assert 4 <= sum(r["size"] == 100 for r in taken) <= 16
    assert abs(sum(r.taken for r in taken) - taken[0].target) <= 10


def test_rules(docs):
    rows = divergence.apply_rules(docs, least_documents=10).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        again = len({k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)})
        assert (r.n_words, r.n_repeat_words) == (len(words), again)
        assert r.base_failed == (len(words) < 50 or 2 * again > len(words)) and not (r.base_failed and r.kept)
    assert divergence.apply_rules(docs.limit(0)).count() == 0


def test_packing(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(file)
    special = spark.createDataFrame([(900, "a <|endoftext|>  b\n\n \t c's ½ ²", None, None, "x", "y")], SCHEMA)
    d = docs.union(special)
    rows = packing.pack(tokens.token_pieces(d, file, most=64), 64).collect()
    ids = {r.doc_id: [*reference.encode(r.text or "", add_special_tokens=False).ids, 0] for r in d.collect()}
    for i, want in ids.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == want
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 64 for r in own[1:])
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1 + -(-sum(map(len, ids.values())) // 64)
    assert packing.pack(tokens.token_pieces(d.limit(0), file), 2048).count() == 0


def test_fullest_combination_equals_enumeration():
    rng = random.Random(4)
    for _ in range(60):
        left = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}
        taken = packing.fullest(left, 40)
        assert all(k <= left[n] for n, k in taken.items()) and taken[max(left)] >= 1
        sums = {max(left)}
        for n in [n for n, k in left.items() for _ in range(k - (n == max(left)))]:
            sums |= {s + n for s in sums if s + n <= 40}
        assert sum(n * k for n, k in taken.items()) == max(sums)
