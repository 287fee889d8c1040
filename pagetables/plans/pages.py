"""Jobs that extract tables from captured HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.text import split_lines as split
from pagetables.operators import extract
from pagetables.sources.tables import read_table

# Selectors counted on detail pages.
DETAIL_PAGE_SELECTORS = {
    "n_ul": "ul",
    "n_ol": "ol",
    "n_criteria": "ul.description__job-criteria-list > li",
}


def cards_and_rejects(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_cards(read_table(spark, root, "search_pages"))


def extract_listing_cards(spark: SparkSession, root: str) -> DataFrame:
    """One five-field listing row per good card of every search page."""
    return extract.good_cards(cards_and_rejects(spark, root))


def card_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Search pages without a results list and cards missing a part."""
    return extract.rejected_cards(cards_and_rejects(spark, root))


def parsed_raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """Every stored posting parsed: id, link, error, text and bullet lines."""
    raw = read_table(spark, root, "raw_postings")
    return extract.extract_descriptions(raw, keep=("capture_id", "link"))


def extract_description(spark: SparkSession, root: str) -> DataFrame:
    """Description text and bullet lines of each stored posting that has one."""
    parsed = parsed_raw_postings(spark, root)
    return parsed.where(F.col("error").isNull()).select(
        "capture_id", "link", "raw_text", "parsed_lists"
    )


def split_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each description split into lines, empty lines kept."""
    return extract_description(spark, root).select("capture_id", split("raw_text").alias("lines"))


def explode_lists(spark: SparkSession, root: str) -> DataFrame:
    """One row per bullet list of every parsed posting, or one null row."""
    return extract.explode_lists(extract_description(spark, root), ["capture_id"])


def extract_bullet_lists(spark: SparkSession, root: str) -> DataFrame:
    """The bullet-list table: one row per list, its lines joined by newlines."""
    return extract.bullet_lists(extract_description(spark, root), ["capture_id", "link"])


def _no_description(pages: DataFrame, id_col: str, address: str, html: str, source: str) -> DataFrame:
    """Rows of ``pages`` with null HTML or without a description container.
    Only the container is looked up; no description text is built."""
    checked = extract.count_description_lists(
        pages.withColumn("_null", F.col(html).isNull()), keep=(id_col, address, "_null"), html=html
    )
    error = F.when(F.col("_null"), F.lit("no_html")).otherwise(F.lit("no_description"))
    return checked.where(~F.col("has_container")).select(
        F.lit(source).alias("source"), F.col(id_col).alias("id"), F.col(address).alias("address"),
        error.alias("error"),
    )


def description_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings and detail pages from which no description parses."""
    raw = _no_description(read_table(spark, root, "raw_postings"), "capture_id", "link",
                          "posting_html", "raw_postings")
    detail = _no_description(read_table(spark, root, "detail_pages"), "page_id", "url",
                             "html", "detail_pages")
    return raw.unionByName(detail)


def html_select(spark: SparkSession, root: str) -> DataFrame:
    """Element counts per fetched detail page: lists and criteria items."""
    detail = read_table(spark, root, "detail_pages").where(F.col("html").isNotNull())
    return extract.count_elements(detail, DETAIL_PAGE_SELECTORS)


def html_attribute(spark: SparkSession, root: str) -> DataFrame:
    """The href of every link element of each search page, as written."""
    pages = read_table(spark, root, "search_pages")
    selected = extract.select_elements(pages, {"links": "a[href]"})
    rows = extract.match_rows(selected, "links", ["page_id"])
    return rows.select("page_id", "ord", extract.element_attribute("href").alias("href"))


def html_text(spark: SparkSession, root: str) -> DataFrame:
    """The text of every h3 of each search page, joined plainly and by lines."""
    pages = read_table(spark, root, "search_pages")
    rows = extract.match_rows(extract.select_elements(pages, {"h3": "h3"}), "h3", ["page_id"])
    return rows.select(
        "page_id", "ord",
        extract.element_text("").alias("text_plain"),
        extract.element_text("\n").alias("text_lines"),
    )


def bullet_list_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bulleted and numbered lists inside each stored posting's description."""
    raw = read_table(spark, root, "raw_postings")
    counts = extract.count_description_lists(raw)
    return counts.where("has_container").select("capture_id", "n_lists", "n_ordered")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined pages and cards per source and reason."""
    cards = card_rejects(spark, root).select(F.lit("search_pages").alias("source"), "error")
    described = description_rejects(spark, root).select("source", "error")
    return cards.unionByName(described).groupBy("source", "error").agg(F.count("*").alias("n"))
