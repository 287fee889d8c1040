"""Reading the tables of a dataset root with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetables.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``{root}/{name}.parquet`` read with the declared schema (no inference),
    so column pruning and filters reach the Parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
