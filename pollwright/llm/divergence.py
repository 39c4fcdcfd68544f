"""Quality rules that hold a document against how its language usually looks.

A document's histogram of character classes and its histogram of common words are compared with
those of its language by the Jensen-Shannon distance.  Too short a text says little about either, so
each comparison has a least length.  Simple counts of repetition and symbols come first.  All of it
runs as Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.llm.common import settle

SPACE = "[\\x20\\x09-\\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"

# Frequent words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "that", "is", "for", "it", "was",
    "der", "die", "und", "den", "von", "zu", "ist", "das", "nicht", "ein",
    "de", "la", "le", "les", "et", "des", "un", "une", "pour", "que",
    "el", "y", "los", "las", "por", "del", "no", "con",
]


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the array holds at least twice.

    Each window becomes one number: the upper bits of its hash, then its place.  Sorted, equal windows
    stand side by side.  The few that do are compared again by their whole 64-bit hashes.
    """
    def beside_equal(items: Column, value: Callable[[Column], Column]) -> Column:
        return F.filter(items, lambda x, i: value(F.get(items, i - 1)).eqNullSafe(value(x))
                        | value(F.get(items, i + 1)).eqNullSafe(value(x)))

    def covered(hashes: Column, place: Column) -> Column:
        numbers = F.sort_array(F.transform(
            hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long"))))
        alike = bound(numbers, lambda n: beside_equal(n, lambda x: x.bitwiseAND(F.bitwise_not(place))))
        whole = F.sort_array(F.transform(alike, lambda x: F.struct(
            F.get(hashes, x.bitwiseAND(place).cast("int")).alias("h"), x.bitwiseAND(place).alias("at"))))
        equal = bound(whole, lambda w: beside_equal(w, lambda x: x["h"]))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(F.sort_array(F.transform(equal, lambda x: x["at"])), start, lambda a, i: F.struct(
            i.alias("last"), (a["words"] + F.least(F.lit(3), i - a["last"])).alias("words")))["words"]

    def counted(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                             lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        place = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(w)))).cast("long") - 1
        return F.when(F.size(w) < 4, 0).otherwise(
            bound(hashes, lambda h: bound(place, lambda p: covered(h, p))))

    return bound(words, counted)


def _matches(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern)) - 1


def shares(counts: Column) -> Column:
    """An array of counts as shares of their sum; NULL if the sum is 0."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return bound(total, lambda t: F.when(t > 0, F.transform(counts, lambda x: x / t)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, between 0 and 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def text_statistics(docs: DataFrame, text: str, key: str, language: str) -> DataFrame:
    """Counts of every whole text, with its two histograms; a NULL text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    common = F.array(*[F.lit(w) for w in COMMON_WORDS])

    def common_counts(words: Column) -> Column:
        hits = F.filter(F.transform(words, F.lower), lambda w: w.isin(COMMON_WORDS))
        return bound(hits, lambda h: F.concat(
            F.transform(common, lambda c: F.size(F.filter(h, lambda w: w == c)).cast("long")),
            F.array((F.size(words) - F.size(h)).cast("long"))))

    def all_of(parts: Column) -> Column:
        return bound(F.array_remove(parts, ""), lambda words: F.struct(
            (F.size(parts) - 1).alias("blanks"),
            F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words"),
            common_counts(words).alias("word_counts")))

    size = F.length(body)
    beyond_ascii = F.octet_length(body) - size
    counted = docs.select(
        F.col(key).alias("key"), F.col(language).alias("language"), bound(F.split(body, SPACE), all_of).alias("w"),
        size.alias("size"), beyond_ascii.alias("beyond_ascii"),
        _matches(body, SYMBOLS).alias("symbols"), _matches(body, "[A-Z]").alias("capitals"),
        _matches(body, "[0-9]").alias("digits"), _matches(body, "[.,;:!?'\"()-]").alias("stops"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    counted = counted.withColumn("blanks", F.col("w.blanks"))
    classes = ["blanks", "beyond_ascii", "symbols", "capitals", "digits", "stops"]
    rest = F.col("size") - sum((F.col(c) for c in classes[1:]), F.col(classes[0]))
    return counted.select(
        "key", "language", "w.n_words", (F.col("size") - F.col("blanks")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"), "n_dup_lines", "w.n_repeat_words",
        shares(F.array(*[F.col(c).cast("long") for c in classes], F.greatest(rest, F.lit(0)).cast("long"))).alias("classes"),
        shares(F.col("w.word_counts")).alias("words"), "size")


def apply_rules(
    docs: DataFrame, text: str = "text", key: str = "doc_id", language: str = "lang", least_words: int = 50,
    most_repeated: float = 0.5, most_class_distance: float = 0.3, most_word_distance: float = 0.3,
    least_class_chars: int = 200, least_compared_words: int = 100, least_documents: int = 20,
) -> DataFrame:
    """Judge every document; one row each.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than
    ``least_words`` words, or over ``most_repeated`` of them repeated in windows of three), class_distance,
    word_distance and kept.  A language's histograms are the means over all its documents that pass the
    base rules.  A document whose language is NULL or has fewer than ``least_documents`` such documents is
    held against the nearest reference.  A distance is NULL, and passes, if the text is shorter than
    ``least_class_chars`` or ``least_compared_words``, or if there is no reference at all.  NULL and empty
    texts have no words and fail.
    """
    found = settle(text_statistics(docs, text, key, language)).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    sound = found.where("NOT base_failed AND language IS NOT NULL").groupBy("language")
    bins = {"classes": 7, "words": len(COMMON_WORDS) + 1}
    means = sound.agg(F.count("*").alias("n"), *[
        F.array(*[F.avg(F.col(c)[i]) for i in range(n)]).alias(c) for c, n in bins.items()])
    references = means.where(F.col("n") >= least_documents).collect()  # one short row per language

    def distance(column: str, enough: Column) -> Column:
        if not references:
            return F.lit(None).cast("double")
        to = [(r.language, jensen_shannon(F.col(column), F.array(*[F.lit(x) for x in r[column]]))) for r in references]
        known = F.col("language").isin([r.language for r in references])
        chosen = F.when(~F.coalesce(known, F.lit(False)), F.least(*[d for _, d in to], F.lit(1.0)))
        for name, d in to:
            chosen = chosen.when(F.col("language") == name, d)
        return F.when(enough, chosen)

    judged = found.withColumn("class_distance", distance("classes", F.col("size") >= least_class_chars)).withColumn(
        "word_distance", distance("words", F.col("n_words") >= least_compared_words))
    kept = (~F.col("base_failed") & F.coalesce(F.col("class_distance") <= most_class_distance, F.lit(True))
            & F.coalesce(F.col("word_distance") <= most_word_distance, F.lit(True)))
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "class_distance", "word_distance", kept.alias("kept"))
