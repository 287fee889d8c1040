"""What employers require and offer, from the bullet points of their postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.functions.dates import utc_month
from pagetables.functions.text import WHITESPACE, strip_whitespace
from pagetables.operators.extract import extract_items
from pagetables.sources.tables import read_table


def rank_within(counts: DataFrame, group: str, count: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher count.

    The window runs over the different counts of a group, which are few, not over its rows.
    """
    above = Window.partitionBy(group).orderBy(F.desc(count)).rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy(group, count).agg(F.count("*").alias("_n"))
    ranks = sizes.select(group, count, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("rank"))
    return counts.join(ranks, [group, count])


def item_trends(postings: DataFrame) -> DataFrame:
    """How many postings list each item in each month.

    ``postings`` has ``month``, ``link`` and ``items``, null for a posting without a description.
    A link counts once a month.
    """
    described = postings.where("items is not null")
    spaced = F.regexp_replace("item", f"[{WHITESPACE}]+", " ")
    items = described.select("month", "link", F.explode("items").alias("item")).withColumn("item", F.lower(strip_whitespace(spaced)))
    counts = items.where("item <> ''").distinct().groupBy("month", "item").agg(F.count("*").alias("postings"))
    totals = described.select("month", "link").distinct().groupBy("month").agg(F.count("*").alias("_all"))
    return rank_within(counts, "month", "postings").join(totals, "month").select(
        "month", "item", "postings", (F.col("postings") / F.col("_all")).alias("share"), "rank"
    )


def requirement_trends(spark: SparkSession, root: str) -> DataFrame:
    """The bullet points of stored postings, ranked month by month."""
    stored = read_table(spark, root, "raw_postings").withColumn("month", utc_month("captured_at"))
    return item_trends(extract_items(stored, keep=("link", "month")))
