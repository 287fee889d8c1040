"""Listing dates: strict ISO parsing and the fixed text form of parsed tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally a 'T' or space and HH:mm[:ss[.fraction]], optionally 'Z'
# or a +HH:mm / -HH:mm offset after the time.  \z anchors at the true end.
ISO_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_LONG_FRACTION = r"(\.[0-9]{6})[0-9]+"

# Length of the text form of a parsed listing date, e.g. 2023-08-31 00:00:00.
_TEXT_LENGTH = 19


def parse_listing_date(c) -> Column:
    """ISO date or date-time to TIMESTAMP_NTZ; the offset is dropped and the wall
    time kept.  Anything else, surrounding spaces and impossible dates included,
    gives null."""
    c = F.col(c) if isinstance(c, str) else c
    wall = F.regexp_replace(F.regexp_replace(c, _OFFSET, ""), _LONG_FRACTION, "$1")
    return F.when(c.rlike(ISO_DATE_PATTERN), wall.try_cast("timestamp_ntz"))


def format_listing_date(c) -> Column:
    """Parse as :func:`parse_listing_date` and render as ``yyyy-MM-dd HH:mm:ss``.

    The text comes from the value itself: ``date_format`` would pass through the
    session's time zone, where some wall times do not exist.
    """
    return F.substring(parse_listing_date(c).cast("string"), 1, _TEXT_LENGTH)


def utc_month(c) -> Column:
    """The calendar month in UTC of a timestamp, as ``yyyy-MM``, in any session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
    return F.substring(wall.cast("string"), 1, 7)
