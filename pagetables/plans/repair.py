"""Repair of the raw store: pages that show no description are replaced by ones that do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators.extract import extract_descriptions
from pagetables.operators.number_filter import rows_maybe_listed
from pagetables.session import new_run_dir, written
from pagetables.sources.tables import read_table


def _parsed(pages: DataFrame, *keep: str) -> DataFrame:
    return extract_descriptions(pages, keep=keep, html="html").select(*keep, F.col("error").isNull().alias("good"))


def repair_postings(stored: DataFrame, sources: list[DataFrame], folder: str) -> DataFrame:
    """Every stored posting, with the last good page of its link where its own is not good.

    A page is good when it has a description.  ``sources`` have the columns ``source``,
    ``source_id`` (unique), ``url``, ``at`` and ``html``; on a tie in time the earlier source wins,
    then the lower id.  ``source`` and ``source_id`` tell where a page came from, null for a posting
    that is unchanged.

    Only pages at the link of a posting that needs one are parsed, and only the HTML of
    chosen ones is moved.  Work tables go to ``folder``.
    """
    own = _parsed(stored.select("capture_id", "link", F.col("posting_html").alias("html")), "capture_id", "link")
    broken = written(own.where("not good").drop("good"), f"{folder}/broken")
    links = broken.select(F.col("link").alias("url")).distinct()
    good = []
    for place, pages in enumerate(sources):
        pages = rows_maybe_listed(pages.where("html is not null"), "url", links).join(links, "url", "left_semi")
        parsed = _parsed(pages.withColumn("at", F.unix_micros("at")), "source", "source_id", "url", "at")
        # The largest comes last in time, then from the first source, then has the lowest id.
        order = F.struct("at", F.lit(-place).alias("place"), (-F.col("source_id")).alias("id"))
        good.append(parsed.where("good").select("url", "source", "source_id", order.alias("order")))
    found = good[0]
    for other in good[1:]:
        found = found.union(other)
    last = found.groupBy("url").agg(F.max_by(F.struct("source", "source_id"), "order").alias("page")).select("url", "page.*")
    fixes = written(broken.join(last, F.col("link") == F.col("url")).select("capture_id", "source", "source_id"), f"{folder}/fixes")

    pages = None
    for each in sources:
        chosen = rows_maybe_listed(each, "source_id", fixes).select("source", "source_id", "html")
        pages = chosen if pages is None else pages.union(chosen)
    fixed = fixes.join(pages, ["source", "source_id"])
    joined = stored.join(fixed, "capture_id", "left")
    return joined.select(
        *[F.coalesce("html", c).alias(c) if c == "posting_html" else c for c in stored.columns], "source", "source_id"
    )


def repair_store(spark: SparkSession, root: str) -> DataFrame:
    """The raw store with its broken pages replaced, written as a new dataset."""
    folder = new_run_dir(spark, "repaired-store")
    sources = [
        read_table(spark, root, table).select(
            F.lit(table).alias("source"), F.col(page_id).alias("source_id"), "url", F.col(at).alias("at"), "html"
        )
        for table, page_id, at in (("detail_pages", "page_id", "fetched_at"), ("page_visits", "visit_id", "visited_at"))
    ]
    return written(repair_postings(read_table(spark, root, "raw_postings"), sources, f"{folder}/work"), f"{folder}/store")
