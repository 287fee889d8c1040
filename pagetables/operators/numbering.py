"""Consecutive numbering and sequence numbers without a single-task window.

A plain ``row_number()`` over the whole table moves every row into one task.
:func:`number_rows` instead range-partitions the rows on the ordering, numbers
rows inside each partition, and adds the partition's offset, taken from a
running sum over the per-partition counts (one row per partition, so that tiny
table is the only thing broadcast).  The partitioned rows are checkpointed
once, so counts and numbers always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetables.functions.paths import extract_file_number
from pagetables.session import spark_checkpoint


def number_rows(
    df: DataFrame,
    order: list,
    name: str = "row_number",
    start: Column | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... in ascending ``order``.

    ``order`` holds column names or sort expressions (e.g. ``asc_nulls_last``).
    Rows that tie on every ordering column get consecutive numbers in any
    order, so the ordering should be total up to exact copies.
    """
    # Exact ties cannot be split by range bounds alone, so a group of copies
    # holding a large share of the rows would land in one range.  A random
    # last key spreads such ties over several ranges; rows that tie on every
    # ordering column may take their numbers in any order anyway.
    spread = df.withColumn("_tie", F.rand(seed=17))
    by = [*order, F.col("_tie")]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of small inputs; merged ranges stay in order.
    spread = spread.repartitionByRange(partitions, *by) if partitions else spread.repartitionByRange(*by)
    ranged = (
        spread
        .sortWithinPartitions(*by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
    )
    # Range bounds come from a sample, so the counts and the rows must come
    # from one materialization: a reliable checkpoint in the shared folder,
    # which also survives the loss of the executors that computed it.
    ranged = spark_checkpoint(ranged)
    counts = ranged.groupBy("_part").agg(
        F.count("*").alias("_n"), F.min("_idx").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), "_part")
    value = start_col + F.col("_offset") + (F.col("_idx") - F.col("_first")) + 1
    return numbered.select(*df.columns, value.cast("bigint").alias(name))


def max_or_zero(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the largest value of ``column``, 0 on empty input."""
    return df.select(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def next_sequence_numbers(raw_postings: DataFrame, batch_files: DataFrame) -> DataFrame:
    """One row: the next free capture number and the next free run-file number.

    Gaps below the maximum are never reused; a store or folder without numbers
    starts at 1.  Both maxima come from one aggregation over a union, so no
    join of single-row results is needed.
    """
    ids = raw_postings.select(
        F.col("capture_id").alias("_capture"), F.lit(None).cast("bigint").alias("_run")
    )
    runs = batch_files.select(
        F.lit(None).cast("bigint").alias("_capture"),
        extract_file_number("file_path").alias("_run"),
    )
    return ids.unionByName(runs).agg(
        (F.coalesce(F.max("_capture"), F.lit(0)) + 1).alias("next_capture_id"),
        (F.coalesce(F.max("_run"), F.lit(0)) + 1).alias("next_run_number"),
    )


def assign_capture_ids(
    pending: DataFrame, store: DataFrame, order: list, name: str = "capture_id"
) -> DataFrame:
    """Number ``pending`` consecutively in ``order`` after the store's largest
    capture number (1 when the store is empty)."""
    return number_rows(pending, order, name=name, start=max_or_zero(store, "capture_id"))
