"""Cheap full-scale skew checks: distinct keys per company and top companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.schemas import KEY


def approx_distinct_keys(
    df: DataFrame, by: str = "company_name", key: list[str] = KEY, log_size: int = 14
) -> DataFrame:
    """HyperLogLog estimate of distinct keys per ``by`` value (null is a group).

    The sketch is merged map-side.  It lists the keys while there are few, so a
    small company costs little and is counted exactly; ``2 ** log_size`` cells
    keep the error of large ones below 1%.
    """
    # A hash skips nulls, so each column also says whether it is null.
    parts = [part for c in key for part in (F.col(c), F.col(c).isNull())]
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*parts), log_size)).cast("double")
    return df.groupBy(by).agg(estimate.alias("approx_keys"))


def top_companies(df: DataFrame, n: int = 20, by: str = "company_name") -> DataFrame:
    """The ``n`` most frequent non-null ``by`` values with their row counts.

    Counting is a partially aggregated group-by (one small row per company and
    partition before the shuffle) followed by a top-n that keeps ``n`` rows per
    partition, so the result is exact at the cost of an estimate.
    """
    counts = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count("*").alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col(by).asc()).limit(n)
    return top.select(by, F.col("_n").cast("double").alias("approx_rows"))
