"""Text helpers for URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(c: Column) -> Column:
    """Percent-encode UTF-8 text keeping only A-Z a-z 0-9 - . _ ~.

    ``url_encode`` follows the HTML form rules (space as '+', '*' kept,
    '~' encoded); this turns its output into RFC 3986 encoding, space as %20.
    A literal '+' in the input is already %2B, so the swap is safe.
    """
    e = F.url_encode(c)
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))
