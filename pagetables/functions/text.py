"""Column functions for card text: stripping, blank handling and line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove Unicode whitespace at both ends; inner whitespace stays."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """``''`` becomes null; everything else, ``'NA'`` included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def cut_address(c) -> Column:
    """An address without its query and fragment, which only track visitors."""
    return F.regexp_extract(_col(c), r"^[^?#]*", 0)


def split_lines(c) -> Column:
    """Split at every LF, keeping empty pieces: ``''`` gives ``['']``."""
    return F.split(_col(c), "\n", -1)


def join_lines(c) -> Column:
    """Join an array of lines with LF; a null array stays null."""
    return F.array_join(_col(c), "\n")
