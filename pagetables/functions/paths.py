"""Run numbers in file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(c) -> Column:
    """Last component of a path (after the last '/')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(c, "/", -1)


def extract_file_number(c) -> Column:
    """First run of ASCII digits in the file name as a BIGINT; null without one.
    Digits in folder names never count."""
    digits = F.regexp_extract(file_name(c), "[0-9]+", 0)
    return digits.try_cast("bigint")


def format_file_name(prefix: str, number, extension: str) -> Column:
    """``prefix`` + number + ``extension``, e.g. ``postings_list7.csv``."""
    n = F.col(number) if isinstance(number, str) else number
    return F.concat(F.lit(prefix), n.cast("string"), F.lit(extension))
