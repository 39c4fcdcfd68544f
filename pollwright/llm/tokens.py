"""Token ids of whole documents with a byte-level BPE tokenizer file, in pieces of bounded length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE divides a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The visible letter that byte-level tokenizer files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts to little-endian 32-bit ids.

    Where the file is plain byte-level BPE with ids in the order of its merges, the ids come from
    tiktoken, which gives the same ones in a quarter of the time.  Texts that name a special token,
    and files of other kinds, go through the tokenizers library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.definition = definition
        parts = json.loads(definition)
        split, model = parts.get("pre_tokenizer") or {}, parts["model"]
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.fast = None
        if (parts.get("normalizer") is None and parts.get("post_processor") is None and model["type"] == "BPE"
                and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                and not split.get("add_prefix_space") and model.get("dropout") is None):
            merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
            if merged == sorted(merged):
                letters = _byte_letters()
                self.fast = tiktoken.Encoding("file", pat_str=WORDS, special_tokens={}, mergeable_ranks={
                    bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if word not in self.special})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def encode(self, text: str) -> bytes:
        if self.fast and not any(s in text for s in self.special):
            return _packed(self.fast.encode_ordinary(text))
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """One encoder per worker process, kept for its later tasks."""
    return Encoder(definition)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def token_pieces(
    docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id", most: int = 2048, end: int = 0,
) -> DataFrame:
    """Token ids of every whole text followed by id ``end``, cut only where there are over ``most``.

    Returns ``key`` (BIGINT), piece (from 0), start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers) and token_ids (those bytes).  All pieces
    but the first of a long document have exactly ``most`` ids.  A NULL text counts as empty and
    gives the single id ``end``.  The tokenizer file is read here and travels with the job.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    last = end.to_bytes(4, "little")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(definition)
        for batch in batches:
            rows, size = [], 0
            for at, body in zip(batch["key"].astype(object), batch["text"]):
                ids = encoder.encode(body if isinstance(body, str) else "") + last
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + (min(most, total) if piece else (total - 1) % most + 1)
                    part = ids[4 * start:4 * stop]
                    rows.append((at, piece, start, stop - start, zlib.crc32(part), part))
                    start, piece = stop, piece + 1
                size += len(ids)
                if size > 8_000_000:  # bytes; bounds what a task holds
                    yield pd.DataFrame(rows, columns=NAMES)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=NAMES)

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInPandas(
        pieces, "key long, piece int, start long, length long, ids_crc32 long, token_ids binary",
    ).withColumnRenamed("key", key)


NAMES = ["key", "piece", "start", "length", "ids_crc32", "token_ids"]
