"""Deduplication and duplicate audits over listing keys.

The groupings use partial (map-side) aggregation, so a key holding a large
share of the rows is collapsed inside each input partition before the shuffle
instead of landing whole in one task.  Joins back to the rows go on a unique
row identity or on keys that occur once on the joined side, which adaptive
execution can split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.keys import semi_join
from pagetables.schemas import KEY, ORDER


def keep_first(df: DataFrame, key: list[str] = KEY, order: list[str] = ORDER) -> DataFrame:
    """One row per distinct ``key``: the row first in ascending ``order``.

    Keys compare exactly, null equal to null (grouping semantics).  Exact
    repeated rows count once.  The choice does not depend on input order or
    partitioning because ``order`` decides it, not arrival.
    """
    columns = df.columns
    rest = [c for c in columns if c not in key and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    return df.groupBy(*key).agg(first).select(*key, "_first.*").select(*columns)


# Copies of one row beyond this many are written by several tasks.
COPIES_PER_TASK = 100_000


def dropped_by_keep_first(
    df: DataFrame,
    key: list[str] = KEY,
    order: list[str] = ORDER,
    row_id: list[str] | None = None,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """The rows :func:`keep_first` removes: later rows of a repeated key and the
    extra copies of exactly repeated rows, each as often as it occurs beyond the
    kept copy.  Kept plus dropped is exactly the input (multiset difference).

    With ``row_id`` (columns that identify each input row, such as a Parquet
    file's path and row index), copies are told apart by it: the kept row is
    the first in ``order`` and then ``row_id``, and the dropped rows are the
    input rows whose identity is not a kept one.  That anti join shuffles on
    a unique identity, so every task gets an even share however the keys and
    copies are skewed.  The ``row_id`` columns are not returned.

    Without it, each distinct row is tallied once (+1 per occurrence, -1 if it
    is the kept row) with partial aggregation, so a large group of copies
    shrinks before the shuffle.  Writing its copies back out is then split
    into chunks of ``copies_per_task`` rows spread over the shuffle
    partitions, so no single task writes a hot group whole.
    """
    if row_id:
        kept = keep_first(df, key, [*order, *row_id]).select(*row_id)
        out = [c for c in df.columns if c not in row_id]
        return df.join(kept, row_id, "left_anti").select(*out)
    columns = df.columns
    kept = keep_first(df, key, order).withColumn("_n", F.lit(-1))
    tally = (
        df.withColumn("_n", F.lit(1))
        .unionByName(kept)
        .groupBy(*columns)
        .agg(F.sum("_n").alias("_n"))
        .where(F.col("_n") > 0)
    )
    few = tally.where(F.col("_n") <= copies_per_task)
    last_chunk = F.floor((F.col("_n") - 1) / copies_per_task).cast("long")
    chunks = (
        tally.where(F.col("_n") > copies_per_task)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
        .withColumn("_n", F.least(F.lit(copies_per_task).cast("long"),
                                  F.col("_n") - F.col("_chunk") * copies_per_task))
    )
    # An explicit partition count keeps adaptive execution from merging the
    # few chunk rows back into one task.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts, "_chunk", *columns).drop("_chunk")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))
    return few.unionByName(spread).select(*columns, copies.alias("_copy")).drop("_copy")


def duplicate_members(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Every row whose key is shared with at least one other row."""
    repeated = df.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    return semi_join(df, repeated, key)


def has_duplicates(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row, one boolean: do two rows agree on all ``columns``?"""
    counts = df.groupBy(*columns).count()
    return counts.agg(F.coalesce(F.max("count") > 1, F.lit(False)).alias("has_duplicates"))


def key_uniqueness(
    df: DataFrame, candidates: dict[str, list[str]]
) -> DataFrame:
    """``(candidate, has_duplicates)`` for each named candidate key."""
    parts = [
        has_duplicates(df, cols).select(F.lit(name).alias("candidate"), "has_duplicates")
        for name, cols in candidates.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(df: DataFrame, key: list[str] = KEY, id_col: str = "capture_id") -> DataFrame:
    """Keys stored two or more times, with row and distinct-link counts and the
    lowest id of each group."""
    return (
        df.groupBy(*key)
        .agg(
            F.count("*").alias("captures"),
            F.count_distinct("link").alias("links"),
            F.min(id_col).alias("first_" + id_col),
        )
        .where(F.col("captures") >= 2)
    )


def conflicting_keys(df: DataFrame, by: str = "link", key: list[str] = KEY) -> DataFrame:
    """Values of ``by`` seen with two or more distinct keys (a null inside a key
    counts as a value)."""
    return (
        df.groupBy(by)
        .agg(
            F.count_distinct(F.struct(*key)).alias("keys"),
            F.count("*").alias("rows"),
        )
        .where(F.col("keys") >= 2)
    )
