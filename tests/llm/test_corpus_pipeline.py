"""Stages of the corpus pipeline on small tables made up for the tests."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def words(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def test_rows_with_null_or_repeated_ids_pass_once(spark):
    rows = [(i, words(i), "en", "s") for i in range(20)]
    rows += [(None, words(100), "en", "s"), (None, words(101), "en", "s"), (None, words(101), "en", "s")]
    rows += [(50, words(102), "en", "s")] * 3 + [(50, words(103), "en", "s"), (51, words(3), "en", "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(r.text for r in kept) == Counter({r[1] for r in rows}) and (3 in {r.doc_id for r in kept})
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    # One source is taken one and a half times, so each row comes once or twice.
    there = Counter(r[1] for r in rows)
    assert all(n <= mixed[text] <= 2 * n for text, n in there.items()) and mixed.keys() == there.keys()


def test_texts_without_any_language_label_are_kept(spark):
    texts = [words(1), "über", "123 $$$", "", None]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {0, 1}
