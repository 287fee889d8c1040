"""Captured pages: search-result pages and detail pages as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def captured_pages(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """``source, page_id, url, captured_at, html`` for every captured page;
    a failed fetch keeps its null HTML."""
    search = search_pages.select(
        F.lit("search").alias("source"), "page_id", "url", "captured_at", "html"
    )
    detail = detail_pages.select(
        F.lit("detail").alias("source"), "page_id", "url",
        F.col("fetched_at").alias("captured_at"), "html",
    )
    return search.unionByName(detail)


def read_page_folder(spark, path: str, source: str = "saved") -> DataFrame:
    """Saved HTML files under ``path`` as pages: one row per file, the file
    path as address and the file time as capture time."""
    return spark.read.text(path, wholetext=True).select(
        F.lit(source).alias("source"),
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").alias("captured_at"),
        F.col("value").alias("html"),
    )
