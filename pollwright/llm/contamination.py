"""Benchmark decontamination: finds passages of test items in documents and removes them.

Items are cut into windows of ``window`` consecutive words; a shorter item is one window.  A window is found
in two steps.  First, hashes of blocks about half as long as a window are looked up in a broadcast hash table:
documents are cut into blocks at every s-th word, items at every word, with s chosen so that an occurrence of a
window always covers exactly one block of the document.  Then the words around a block that was found are
compared with the window itself, so equal hashes alone never count.

NULL and empty texts have no words.  Documents that are equal in key and text share one search, so NULL and
repeated keys are fine; columns beside those named are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.llm.asciiwords import GAP, WORD, words_column

# Up to this many blocks of items are broadcast (about 200 bytes each); more are joined by a shuffle.
MOST_BROADCAST = 500_000
FOUND = "array<struct<start:int,end:int>>"


def item_windows(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """The different windows of all items: (length, words, items), with ids of items as text."""
    words = items.select(F.col(item).cast("string").alias("item"), words_column(F.col(text)).alias("all")).where("size(all) > 0")
    length = F.least(F.size("all"), F.lit(window))
    cut = F.transform(F.sequence(F.lit(1), F.size("all") - length + 1), lambda at: F.slice("all", at, length))
    return words.select("item", F.explode(cut).alias("words")).groupBy("words").agg(
        F.array_sort(F.collect_set("item")).alias("items")).withColumn("length", F.size("words"))


def _half(length):
    """Length of the blocks that stand for windows of ``length`` words."""
    return (length + 1) // 2


def _item_blocks(windows: DataFrame) -> DataFrame:
    """Every block of every window with its offset in the window."""
    half = F.floor((F.col("length") + 1) / 2).cast("int")
    offsets = F.sequence(F.lit(0), F.col("length") - half)
    return windows.withColumn("offset", F.explode(offsets)).select(
        F.xxhash64("length", F.slice("words", F.col("offset") + 1, half)).alias("block"),
        F.col("length").alias("window"), "offset", F.array_join("words", " ").alias("passage"), "items")


def _text_blocks(words: Column, length: int) -> Column:
    """Blocks of a text for windows of ``length`` words: the hash, the place, and the words around it."""
    half = _half(length)
    step = length - half + 1
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - half, F.lit(step)))

    def block(at: Column) -> Column:
        first = F.greatest(at - (step - 1), F.lit(0))
        return F.struct(
            F.xxhash64(F.lit(length), F.slice(words, at + 1, half)).alias("block"), at.alias("at"), first.alias("first"),
            F.array_join(F.slice(words, first + 1, at - first + length), " ").alias("around"))

    return F.coalesce(F.transform(starts, block), F.array().cast(
        "array<struct<block:bigint,at:int,first:int,around:string>>"))


def _covered(spans: Column) -> Column:
    """Overlapping and touching spans (start, end) merged, in order."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"], F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(FOUND), add)


def find_passages(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", window: int = 10,
) -> DataFrame:
    """Where documents repeat passages of ``items``.

    Returns (key, n_words, spans, items) for every row of ``docs``: ``spans`` are the ranges of words, from 0 and
    without their ends, that lie in any occurrence of a window; ``items`` are the ids, as sorted text, of the items
    with such a window.  Both are empty for clean documents.
    """
    windows = item_windows(items, item, item_text, window)
    blocks = _item_blocks(windows)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most ``window`` numbers
    if not lengths:
        return docs.select(key, F.size(words_column(F.col(text))).cast("long").alias("n_words"), F.array().cast(
            FOUND).alias("spans"), F.array().cast("array<string>").alias("items"))
    if blocks.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        blocks = F.broadcast(blocks)
    texts = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text"), words_column(F.col(text)).alias("_words"))
    # An inner generator would have Spark add a filter that cuts every text into blocks a second time.
    probes = texts.select("_key", "_text", F.concat(*[_text_blocks(F.col("_words"), n) for n in lengths]).alias("_blocks")).select(
        "_key", "_text", F.inline_outer("_blocks"))
    start = F.col("at") - F.col("offset")
    here = F.array_join(F.slice(F.split("around", " "), start - F.col("first") + 1, F.col("window")), " ")
    hits = probes.join(blocks, "block").where((start >= F.col("first")) & (here == F.col("passage")))
    found = hits.groupBy("_key", "_text").agg(
        F.collect_set(F.struct(start.alias("start"), (start + F.col("window")).alias("end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return texts.select("_key", "_text", F.size("_words").cast("long").alias("n_words")).alias("d").join(
        found.alias("f"), F.col("d._key").eqNullSafe(F.col("f._key")) & (F.col("d._text") == F.col("f._text")), "left").select(
        F.col("d._key").alias(key), "n_words", F.coalesce(_covered(F.col("spans")), F.array().cast(FOUND)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def remove_passages(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", window: int = 10, whole_documents: bool = False,
) -> DataFrame:
    """``docs`` without the passages that repeat ``items``, or without the documents that hold one.

    A removed word takes the separators after it along.  Clean rows stay as they are, NULL texts included.
    """
    marked = docs.withColumn("_row", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    found = find_passages(marked, items, "_row", text, item, item_text, window).where(F.size("spans") > 0).select(
        F.col("_row.key").alias("_k"), F.col("_row.text").alias("_t"), F.col("spans").alias("_spans")).dropDuplicates(["_k", "_t"])
    same = F.col("_row.key").eqNullSafe(F.col("_k")) & (F.col("_row.text") == F.col("_t"))
    if whole_documents:
        return marked.join(found, same, "left_anti").select(docs.columns)
    parts = F.regexp_extract_all(text, F.lit(f"{WORD}{GAP}*"), 0)
    kept = F.filter(parts, lambda part, at: ~F.exists("_spans", lambda span: (span["start"] <= at) & (at < span["end"])))
    clean = F.concat(F.regexp_extract(text, f"^{GAP}*", 0), F.array_join(kept, ""))
    return marked.join(found, same, "left").withColumn(
        text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(clean)).select(docs.columns)
