"""Words as runs of letters, digits and non-ASCII characters, with only A-Z lower-cased."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII characters other than digits and letters part words; everything beyond ASCII belongs to one.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# The same on UTF-8 bytes: bytes above 127 stay, so characters beyond ASCII stay whole.
BYTE_TABLE = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def words_column(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    found = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), f"{GAP}+")
    return F.coalesce(F.array_remove(found, ""), F.array().cast("array<string>"))


def words_in(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8, found by one pass of a byte table and one split; none for None."""
    return text.encode("utf-8", "surrogatepass").translate(BYTE_TABLE).split() if text else []
