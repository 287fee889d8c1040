"""A filter of bounded size that tells which rows may have a listed number.

Joining a wide table with a list shuffles the whole table when the list is too long to
be broadcast.  This filter leaves out most rows without a match before the shuffle.  It
lets some of them through, so a join must follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.operators.arrow import ship_package

# Bits of the filter (4 MB).  A longer list lets more rows through.
FILTER_BITS = 1 << 25
_BITMAP = 1 << 15  # bits in one of Spark's bitmaps
# With so many bits for each listed number, at most one other number in 64 gets through.
_BITS_EACH = 64


def filter_size(numbers: int, most: int = FILTER_BITS) -> int:
    """Bits of a filter for so many numbers, a power of two; ``most`` for a long list.

    The filter passes through the memory of the driver, so a short list gets a small one.
    """
    return min(most, max(_BITMAP, 1 << (numbers * _BITS_EACH - 1).bit_length()))


def filter_of(table: DataFrame, column: str, size: int = FILTER_BITS) -> np.ndarray:
    """A bit for each remainder (by ``size``, a power of two) of a number in the column."""
    place = F.col(column).bitwiseAND(F.lit(size - 1))
    maps = table.where(F.col(column).isNotNull()).groupBy(F.shiftright(place, 15).alias("map")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(_BITMAP - 1))).alias("bits")
    )
    bits = np.zeros((size // _BITMAP, _BITMAP // 8), np.uint8)
    for batch in maps.toArrow().to_batches():
        # Buffers are views, so the bitmaps are not held a third time.
        for place, own in zip(batch.column("map").to_pylist(), batch.column("bits")):
            bits[place] = np.frombuffer(own.as_buffer(), np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which numbers may be in the table of a filter."""
    place = numbers & (8 * len(bits) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def maybe_listed(column: str, listed: DataFrame, listed_column: str | None = None) -> Column:
    """Whether ``column`` is in ``listed``; true for a few other values, too."""
    spark = listed.sparkSession
    ship_package(spark)
    ids = listed.select(F.xxhash64(listed_column or column).alias("id"))
    known = spark.sparkContext.broadcast(filter_of(ids, "id"))

    def test(numbers: pa.Array) -> pa.Array:
        return pa.array(passes(known.value, numbers.to_numpy()))

    return F.arrow_udf(test, "boolean")(F.xxhash64(column))


def rows_maybe_listed(df: DataFrame, column: str, listed: DataFrame, listed_column: str | None = None) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``listed``, and a few others."""
    return df.where(maybe_listed(column, listed, listed_column))


def rows_not_listed(df: DataFrame, column: str, listed: DataFrame, listed_column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not in ``listed``; null equals null.

    Most of them pass the filter's test and stay where they are.  Only the others are
    joined with the list.
    """
    tested = df.withColumn("_maybe", maybe_listed(column, listed, listed_column))
    unsure = tested.where("_maybe").join(listed, F.col(column).eqNullSafe(F.col(listed_column)), "left_anti")
    return tested.where("not _maybe").union(unsure).drop("_maybe")
