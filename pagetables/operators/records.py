"""Records and tables: nested arrays of structs to rows and back.

Extraction helpers return per-page arrays of records; these turn them into
rows (and rows into record columns) with built-in generators, never through
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def records_to_table(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """One row per record of the ``array<struct>`` ``column``, its fields as
    columns, next to the ``keep`` columns.  A null or empty array gives no rows."""
    return df.select(*(keep or []), F.inline(column))


def table_to_records(df: DataFrame, columns: list[str], name: str = "record") -> DataFrame:
    """Each row's ``columns`` as one struct column ``name``."""
    return df.select(F.struct(*columns).alias(name))


def first_match(matches) -> Column:
    """The first element of an array of matches, or null when it is empty
    (safe under ANSI mode, unlike ``matches[0]``)."""
    c = F.col(matches) if isinstance(matches, str) else matches
    return F.get(c, 0)
