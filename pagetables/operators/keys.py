"""Null-safe key comparison shared by joins and audits.

Listing keys compare exactly and treat null as equal to null, so a card without a
company still matches a stored posting without one.  ``eqNullSafe`` keeps the
join an equi-join, so Spark plans a shuffle (or broadcast) join, never a nested
loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX = "_r_"


def key_side(df: DataFrame, key: list[str], extra: list[Column] | None = None) -> DataFrame:
    """The key columns of ``df`` renamed for the right side of a join."""
    return df.select(*[F.col(k).alias(_PREFIX + k) for k in key], *(extra or []))


def null_safe_on(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    """Join condition: every key column equal, null matching null."""
    parts = [left[k].eqNullSafe(right[_PREFIX + k]) for k in key]
    return reduce(lambda a, b: a & b, parts)


def join_on_key(left: DataFrame, right: DataFrame, key: list[str], how: str) -> DataFrame:
    """Join ``left`` to the prepared ``right`` (see :func:`key_side`) on ``key``."""
    joined = left.join(right, null_safe_on(left, right, key), how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*[_PREFIX + k for k in key])


def semi_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``."""
    return join_on_key(left, key_side(right, key), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs nowhere in ``right``."""
    return join_on_key(left, key_side(right, key), key, "left_anti")
