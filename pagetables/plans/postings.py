"""Jobs over the store of captured postings and the collection work list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.dates import format_listing_date as format_date
from pagetables.operators import dedup, joins, numbering
from pagetables.plans.listings import _FIRST_ROWS, _KEYS, _PARSED_DATE_SQL
from pagetables.schemas import KEY, LISTING_COLUMNS, ORDER
from pagetables.sources import pages as page_sources
from pagetables.sources.raw_store import RawStore
from pagetables.sources.tables import read_table, table_path

_NULL_SAFE = " AND ".join(f"l.{k} IS NOT DISTINCT FROM r.{k}" for k in KEY)
_PENDING = f"""
SELECT * FROM ({_FIRST_ROWS}) l
WHERE NOT EXISTS (SELECT 1 FROM raw_postings r WHERE {_NULL_SAFE})"""


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_batches").select(*LISTING_COLUMNS)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_postings")


def kept_listings(spark: SparkSession, root: str) -> DataFrame:
    return dedup.keep_first(_listings(spark, root))


DUPLICATE_MEMBERS_SQL = f"""
SELECT capture_id, link, {_KEYS} FROM raw_postings r
WHERE (SELECT count(*) FROM raw_postings o WHERE {_NULL_SAFE.replace("l.", "o.")}) > 1"""


def duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings whose listing key is shared with another one."""
    raw = _raw(spark, root).select("capture_id", "link", *KEY)
    return dedup.duplicate_members(raw)


KEY_UNIQUENESS_AUDIT_SQL = f"""
SELECT 'key' AS candidate, coalesce(max(n) > 1, false) AS has_duplicates
  FROM (SELECT count(*) AS n FROM raw_postings GROUP BY {_KEYS})
UNION ALL
SELECT 'key_and_link', coalesce(max(n) > 1, false)
  FROM (SELECT count(*) AS n FROM raw_postings GROUP BY {_KEYS}, link)
UNION ALL
SELECT 'link', coalesce(max(n) > 1, false)
  FROM (SELECT count(*) AS n FROM raw_postings GROUP BY link)"""


def key_uniqueness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether stored postings repeat on the key, the key plus link, the link."""
    raw = _raw(spark, root)
    return dedup.key_uniqueness(
        raw, {"key": KEY, "key_and_link": [*KEY, "link"], "link": ["link"]}
    )


CAPTURE_DUPLICATES_SQL = f"""
SELECT {_KEYS}, count(*) AS captures, count(DISTINCT link) AS links,
       min(capture_id) AS first_capture_id
FROM raw_postings GROUP BY {_KEYS} HAVING count(*) >= 2"""


def capture_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Listing keys stored more than once, with their capture and link counts."""
    return dedup.repeated_keys(_raw(spark, root))


FORMAT_LISTING_DATE_SQL = f"SELECT capture_id, strftime({_PARSED_DATE_SQL}, '%Y-%m-%d %H:%M:%S') AS listing_date FROM raw_postings"


def format_listing_date(spark: SparkSession, root: str) -> DataFrame:
    """Each stored posting's listing date in the parsed tables' text form."""
    return _raw(spark, root).select("capture_id", format_date("listing_date").alias("listing_date"))


LEFT_JOIN_INDICATOR_SQL = f"""
SELECT l.batch_id, l.page_id, l.pos, l.link, l.job_title, l.company_name, l.location,
       l.listing_date, CASE WHEN r.capture_id IS NULL THEN 'left_only' ELSE 'both' END AS "exists"
FROM listing_batches l LEFT JOIN raw_postings r ON {_NULL_SAFE}"""


def left_join_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Every card row labelled by whether a stored posting has its key."""
    return joins.left_join_indicator(_listings(spark, root), _raw(spark, root))


PENDING_LISTINGS_SQL = _PENDING


def pending_listings(spark: SparkSession, root: str) -> DataFrame:
    """The collection work list: kept listings whose key is not stored yet."""
    return joins.first_pending(_listings(spark, root), _raw(spark, root))


COUNT_PENDING_SQL = f"""
SELECT (SELECT count(*) FROM ({_FIRST_ROWS})) AS kept, (SELECT count(*) FROM ({_PENDING})) AS pending"""


def _kept_with_pending_flag(spark: SparkSession, root: str) -> DataFrame:
    kept = kept_listings(spark, root)
    stored = _raw(spark, root).select(*KEY).distinct()
    flagged = joins.left_join_indicator(kept, stored)
    return flagged.withColumn("_pending", (F.col("exists") == "left_only").cast("bigint"))


def count_pending(spark: SparkSession, root: str) -> DataFrame:
    """Kept listings and how many of them still lack a stored posting."""
    flagged = _kept_with_pending_flag(spark, root)
    return flagged.agg(
        F.count("*").alias("kept"), F.coalesce(F.sum("_pending"), F.lit(0)).alias("pending")
    )


PENDING_BACKLOG_BY_BATCH_SQL = f"""
SELECT k.batch_id, count(*) AS kept, count(p.pos) AS pending, count(*) - count(p.pos) AS captured
FROM ({_FIRST_ROWS}) k LEFT JOIN ({_PENDING}) p USING (batch_id, page_id, pos)
GROUP BY k.batch_id"""


def pending_backlog_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per run: kept listings, how many are captured and how many still wait."""
    flagged = _kept_with_pending_flag(spark, root)
    counts = flagged.groupBy("batch_id").agg(
        F.count("*").alias("kept"), F.sum("_pending").alias("pending")
    )
    return counts.select("batch_id", "kept", "pending", (F.col("kept") - F.col("pending")).alias("captured"))


PICK_PAGE_PER_URL_SQL = """
SELECT url, min(page_id) FILTER (WHERE html IS NOT NULL) AS page_id,
       arg_min(fetched_at, page_id) FILTER (WHERE html IS NOT NULL) AS fetched_at,
       count(*) AS fetches
FROM detail_pages GROUP BY url HAVING count(html) > 0"""


def pick_page_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The earliest usable fetch of every address."""
    return joins.pick_page_per_url(read_table(spark, root, "detail_pages"))


_FIRST_PAGE = """
SELECT url, min(page_id) AS page_id FROM detail_pages WHERE html IS NOT NULL GROUP BY url"""

ATTACH_POSTING_HTML_SQL = f"""
SELECT p.*, d.page_id AS detail_page_id, d.html AS posting_html
FROM ({_PENDING}) p JOIN ({_FIRST_PAGE}) f ON p.link = f.url
JOIN detail_pages d ON d.page_id = f.page_id"""


def attach_posting_html(spark: SparkSession, root: str) -> DataFrame:
    """Pending listings with the HTML of the first usable page at their link."""
    pending = pending_listings(spark, root)
    return joins.attach_page_html(pending, read_table(spark, root, "detail_pages"))


ASSIGN_CAPTURE_IDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY batch_id, page_id, pos, link)
          + (SELECT coalesce(max(capture_id), 0) FROM raw_postings) AS capture_id
FROM ({_PENDING})"""


def assign_capture_ids(spark: SparkSession, root: str) -> DataFrame:
    """Pending listings numbered after the largest stored capture number."""
    pending = pending_listings(spark, root)
    return numbering.assign_capture_ids(pending, _raw(spark, root), ORDER)


def scan_raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw store with its declared schema (empty when missing)."""
    return RawStore(base=[table_path(root, "raw_postings")]).read(spark)


SCAN_RAW_POSTINGS_SQL = "SELECT * FROM raw_postings"


SCAN_CAPTURED_PAGES_SQL = """
SELECT 'search' AS source, page_id, url, captured_at, html FROM search_pages
UNION ALL
SELECT 'detail', page_id, url, fetched_at, html FROM detail_pages"""


def scan_captured_pages(spark: SparkSession, root: str) -> DataFrame:
    """Search and detail pages as one table of pages."""
    return page_sources.captured_pages(
        read_table(spark, root, "search_pages"), read_table(spark, root, "detail_pages")
    )
