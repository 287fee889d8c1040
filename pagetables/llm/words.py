"""Words of a text as the licence and contamination searches compare them.

A-Z is lower-cased; a word is a run of digits, Latin letters a-z and characters
beyond ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The same split on UTF-8 bytes: all but digits, letters and bytes beyond ASCII becomes a space.
_TABLE = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)


def spaced_words(text: Column) -> Column:
    """The words joined by single spaces; empty for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.trim(F.regexp_replace(lowered, _BETWEEN, " "))


def split_words(text: str | None) -> list[bytes]:
    """The words of one text as UTF-8."""
    return (text or "").encode().translate(_TABLE).split()
