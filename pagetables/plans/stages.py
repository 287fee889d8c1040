"""The three stages of the listing workflow and their end-to-end run.

1. **List**: extract cards from captured search pages, store each run, and
   merge the cards into the deduplicated listing history.
2. **Collect**: find kept listings whose posting is not stored yet, attach a
   fetched detail page, number them and append them to the raw store.
3. **Parse**: parse every stored posting into a postings table and a
   bullet-list table.

All outputs live under one output root::

    runs/                  cards per run (one folder per batch_id)
    rejects/cards/v=N      quarantined pages and cards of all runs
    history/v=N            versions of the merged listing history
    raw_store/             captures appended to the raw store
    compacted/v=N          compacted raw store
    parsed/postings/v=N    parsed postings; parsed/bullets, rejects/descriptions
    reports/collect/v=N    pending listings counted by each collection
    work/                  single-use tables that fix an input before a write

A stage never overwrites what it reads: history and parsed outputs are new
versions, captures are fixed in a work table before being appended.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables import session
from pagetables.functions.dates import format_listing_date, utc_month
from pagetables.operators import dedup, extract, joins, merge, numbering
from pagetables.schemas import (
    BULLET_LISTS, KEY, LISTING, LISTING_COLUMNS, ORDER, PARSED_POSTINGS, struct,
)
from pagetables.sinks import batches as run_sink
from pagetables.sinks import publish
from pagetables.sources import snapshots
from pagetables.sources.raw_store import RawStore
from pagetables.sources.tables import read_table, table_path

# Fixed names under which outputs are published.
PUBLISHED_LISTINGS = "postings_list"
PUBLISHED_POSTINGS = "postings"
PUBLISHED_PARSED = "parsed_postings"
PUBLISHED_BULLETS = "posting_bullet_lists"

CAPTURES = struct(
    "capture_id BIGINT, link STRING, job_title STRING, company_name STRING, location STRING, "
    "listing_date STRING, posting_html STRING, page_id BIGINT, captured_at TIMESTAMP"
)


@dataclass
class Layout:
    """Folders of one output root."""

    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def card_rejects(self) -> str:
        return f"{self.root}/rejects/cards"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def raw_store(self) -> str:
        return f"{self.root}/raw_store"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    @property
    def parsed(self) -> str:
        return f"{self.root}/parsed/postings"

    @property
    def bullets(self) -> str:
        return f"{self.root}/parsed/bullets"

    @property
    def description_rejects(self) -> str:
        return f"{self.root}/rejects/descriptions"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    def work(self, label: str) -> str:
        return f"{self.root}/work/{label}-{uuid.uuid4().hex[:12]}"

    def store(self, tables_root: str) -> RawStore:
        return RawStore(append_dir=self.raw_store, base=[table_path(tables_root, "raw_postings")])


def fix(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back: later steps see exactly
    these rows, and the lineage (a parse, a numbering) is not recomputed."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# 1. list ---------------------------------------------------------------

def run_list_stage(spark: SparkSession, tables_root: str, layout: Layout) -> DataFrame:
    """Extract, store and merge one set of captured search pages."""
    pages = read_table(spark, tables_root, "search_pages")
    extracted = fix(extract.extract_cards(pages), layout.work("cards"))
    cards = extract.good_cards(extracted)
    run_sink.write_runs(cards, layout.runs, runs=pages)
    run_sink.write_small_runs(extract.rejected_cards(extracted), layout.card_rejects, runs=pages)

    # Rows can land in the table at any time, also for old runs.  Merging
    # those that the history has already changes nothing.
    history = snapshots.read_latest(spark, layout.history, LISTING)
    landed = read_table(spark, tables_root, "listing_batches")
    batch = landed.select(*LISTING_COLUMNS).unionByName(cards.select(*LISTING_COLUMNS))
    merged = merge.merge_listings(history, batch)
    version = snapshots.write_version(merged, layout.history)
    result = snapshots.read_version(spark, layout.history, version, LISTING)
    publish.publish_folders(spark, [snapshots.version_path(layout.history, version)], PUBLISHED_LISTINGS)
    return result


def list_stage(spark: SparkSession, root: str) -> DataFrame:
    """Captured search pages merged into the listing history (new output root)."""
    return run_list_stage(spark, root, Layout(session.new_run_dir(spark, "list")))


def merge_listings(spark: SparkSession, root: str) -> DataFrame:
    """The stored history merged with the cards of the captured search pages."""
    history = read_table(spark, root, "listing_batches")
    batch = extract.good_cards(extract.extract_cards(read_table(spark, root, "search_pages")))
    return merge.merge_listings(history, batch)


def write_merged_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Run the list stage and read back the newest complete history version."""
    layout = Layout(session.new_run_dir(spark, "snapshot"))
    run_list_stage(spark, root, layout)
    return snapshots.read_latest(spark, layout.history, LISTING)


def fetch_published(spark: SparkSession, root: str) -> DataFrame:
    """Run the list stage and read the history back from its published name."""
    run_list_stage(spark, root, Layout(session.new_run_dir(spark, "publish")))
    return publish.fetch_published(spark, PUBLISHED_LISTINGS, LISTING)


# 2. collect ------------------------------------------------------------

def captures_for(
    listings: DataFrame, stored: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``(pending, captures)``: the first listing of each key that is not stored,
    numbered after the store, and those of them with a usable page at their link."""
    pending = joins.first_pending(listings, stored)
    numbered = numbering.assign_capture_ids(pending, stored, ORDER)
    attached = joins.attach_page_html(
        numbered, pages, page_id_name="page_id_", html_name="posting_html",
        time_name="captured_at",
    )
    captures = attached.select(
        "capture_id", "link", *KEY, "posting_html", F.col("page_id_").alias("page_id"),
        "captured_at",
    )
    return numbered, captures


def run_collect_stage(
    spark: SparkSession, tables_root: str, layout: Layout, listings: DataFrame | None = None
) -> DataFrame:
    """Capture pending listings into the raw store, compact and publish it."""
    if listings is None:
        listings = read_table(spark, tables_root, "listing_batches").select(*LISTING_COLUMNS)
    store = layout.store(tables_root)
    pending, captures = captures_for(
        listings, store.read(spark), read_table(spark, tables_root, "detail_pages")
    )
    fixed = fix(captures, layout.work("captures"))
    # The collection report: how many kept listings were still pending.
    snapshots.write_version(pending.agg(F.count("*").alias("pending")), f"{layout.reports}/collect")
    store.append(fixed)
    target = snapshots.version_path(layout.compacted, snapshots.next_version(spark, layout.compacted))
    store.compact(spark, target)
    publish.publish_folders(spark, [target], PUBLISHED_POSTINGS)
    return fixed


def collect_stage(spark: SparkSession, root: str) -> DataFrame:
    """Captured pending listings (capture number, listing, HTML, page id)."""
    layout = Layout(session.new_run_dir(spark, "collect"))
    captured = run_collect_stage(spark, root, layout)
    return captured.drop("captured_at")


COLLECT_STAGE_SQL = """
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_title, company_name, location,
         listing_date ORDER BY batch_id, page_id, pos, link) AS rn FROM listing_batches) WHERE rn = 1),
pending AS (
  SELECT * FROM kept l WHERE NOT EXISTS (SELECT 1 FROM raw_postings r WHERE
    l.job_title IS NOT DISTINCT FROM r.job_title AND l.company_name IS NOT DISTINCT FROM r.company_name
    AND l.location IS NOT DISTINCT FROM r.location AND l.listing_date IS NOT DISTINCT FROM r.listing_date)),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY batch_id, page_id, pos, link)
            + (SELECT coalesce(max(capture_id), 0) FROM raw_postings) AS capture_id FROM pending),
first_page AS (SELECT url, min(page_id) AS page_id FROM detail_pages WHERE html IS NOT NULL GROUP BY url)
SELECT n.capture_id, n.link, n.job_title, n.company_name, n.location, n.listing_date,
       d.html AS posting_html, d.page_id
FROM numbered n JOIN first_page f ON n.link = f.url JOIN detail_pages d ON d.page_id = f.page_id"""


def append_raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """Run the collect stage and read the grown raw store back."""
    layout = Layout(session.new_run_dir(spark, "append"))
    run_collect_stage(spark, root, layout)
    rows = layout.store(root).read(spark)
    return rows.select("capture_id", "link", *KEY, "posting_html")


def compact_raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw store rewritten as a few large files in a new location."""
    layout = Layout(session.new_run_dir(spark, "compact"))
    return layout.store(root).compact(spark, snapshots.version_path(layout.compacted, 1))


# 3. parse --------------------------------------------------------------

def parse_rows(stored: DataFrame) -> DataFrame:
    """Every stored posting parsed once; the HTML is dropped by the parse."""
    return extract.extract_descriptions(stored, keep=("capture_id", "link", *KEY))


def postings_table(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select(
        "capture_id", "link", "job_title", "company_name", "location",
        format_listing_date("listing_date").alias("listing_date"), "raw_text",
    )


def bullets_table(parsed: DataFrame) -> DataFrame:
    return extract.bullet_lists(parsed.where(F.col("error").isNull()), ["capture_id", "link"])


def run_parse_stage(spark: SparkSession, tables_root: str, layout: Layout) -> DataFrame:
    """Parse the whole raw store and write, publish and return the postings."""
    parsed = fix(parse_rows(layout.store(tables_root).read(spark)), layout.work("parsed"))
    postings_v = snapshots.write_version(postings_table(parsed), layout.parsed)
    bullets_v = snapshots.write_version(bullets_table(parsed), layout.bullets)
    rejects = parsed.where(F.col("error").isNotNull()).select("capture_id", "error")
    snapshots.write_version(rejects, layout.description_rejects)
    publish.publish_folders(spark, [snapshots.version_path(layout.parsed, postings_v)], PUBLISHED_PARSED)
    publish.publish_folders(spark, [snapshots.version_path(layout.bullets, bullets_v)], PUBLISHED_BULLETS)
    return snapshots.read_version(spark, layout.parsed, postings_v, PARSED_POSTINGS)


def parse_stage(spark: SparkSession, root: str) -> DataFrame:
    """Parsed postings of the whole raw store (new output root)."""
    return run_parse_stage(spark, root, Layout(session.new_run_dir(spark, "parse")))


def write_parsed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the parse stage and read the postings table back."""
    layout = Layout(session.new_run_dir(spark, "parsed"))
    run_parse_stage(spark, root, layout)
    return snapshots.read_latest(spark, layout.parsed, PARSED_POSTINGS)


def scan_parsed_postings(spark: SparkSession, root: str) -> DataFrame:
    """The parsed-postings table reloaded after the parse stage wrote it."""
    layout = Layout(session.new_run_dir(spark, "scan-parsed"))
    run_parse_stage(spark, root, layout)
    return spark.read.schema(PARSED_POSTINGS).parquet(
        snapshots.version_path(layout.parsed, snapshots.latest_complete(spark, layout.parsed))
    )


# end to end ------------------------------------------------------------

STAGES = ("list", "collect", "parse")


def run_end_to_end(
    spark: SparkSession, tables_root: str, out_root: str, run_id: str = "run"
) -> DataFrame:
    """List, collect and parse in order under ``out_root``.

    Each stage finishes writing before the next reads, and a marker written
    after a stage lets a restarted run with the same ``run_id`` resume after
    the last completed stage.  Once all stages are done, the next call is a new
    run that picks up what has arrived since; on the same inputs it adds nothing.
    """
    layout = Layout(out_root)
    attempts = f"{layout.root}/_stages/{run_id}"
    attempt = max([1, *(int(a) for a in session.list_dirs(spark, attempts))])
    if session.exists(spark, f"{attempts}/{attempt}/{STAGES[-1]}/_SUCCESS"):
        attempt += 1
    for stage in STAGES:
        marker = f"{attempts}/{attempt}/{stage}/_SUCCESS"
        if session.exists(spark, marker):
            continue
        if stage == "list":
            run_list_stage(spark, tables_root, layout)
        elif stage == "collect":
            history = snapshots.read_latest(spark, layout.history, LISTING)
            run_collect_stage(spark, tables_root, layout, listings=history)
        else:
            run_parse_stage(spark, tables_root, layout)
        session.touch(spark, marker)
    return snapshots.read_latest(spark, layout.parsed, PARSED_POSTINGS)


def end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    """The three stages in order under one new output root."""
    return run_end_to_end(spark, root, session.new_run_dir(spark, "end-to-end"))


# collection rounds -----------------------------------------------------

ROUND_CAPTURES = struct(
    "round INT, capture_id BIGINT, link STRING, job_title STRING, company_name STRING, "
    "location STRING, listing_date STRING, page_id BIGINT"
)


def month_range(month: str):
    """UTC start of the month ``yyyy-MM`` and of the month after it."""
    year, mon = (int(x) for x in month.split("-"))
    start = datetime.datetime(year, mon, 1, tzinfo=datetime.timezone.utc)
    nxt = datetime.datetime(year + mon // 12, mon % 12 + 1, 1, tzinfo=datetime.timezone.utc)
    return F.lit(start), F.lit(nxt)


def run_collect_rounds(spark: SparkSession, tables_root: str, layout: Layout) -> DataFrame:
    """Collect in rounds, one per calendar month (UTC) of fetched pages.

    Round k runs collection with the pages fetched in the k-th month against
    the store as it stands after the earlier rounds; its captures are appended
    before the next round starts.  A round's captures are fixed in its own
    folder before they enter the store as a named part, and finished rounds
    leave a marker: a restart resumes at the first unfinished round, reusing
    its fixed captures, and a replayed round replaces its part of the store.
    """
    pages = read_table(spark, tables_root, "detail_pages")
    # One value per calendar month present: a short list, not table data.
    months = [
        r[0] for r in pages.select(utc_month("fetched_at").alias("m"))
        .distinct().orderBy("m").collect()
    ]
    listings_path = f"{layout.root}/rounds/_listings"
    if not session.exists(spark, listings_path + "/_SUCCESS"):
        kept = dedup.keep_first(read_table(spark, tables_root, "listing_batches").select(*LISTING_COLUMNS))
        kept.write.mode("overwrite").parquet(listings_path)
    listings = spark.read.schema(LISTING).parquet(listings_path)
    store = layout.store(tables_root)
    for k, month in enumerate(months, start=1):
        out = f"{layout.root}/rounds/r{k:04d}"
        marker = f"{layout.root}/rounds/_done/r{k:04d}"
        if session.exists(spark, marker):
            continue
        if not session.exists(spark, out + "/_SUCCESS"):
            start, end = month_range(month)
            month_pages = pages.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
            _, captures = captures_for(listings, store.read(spark), month_pages)
            captures.withColumn("round", F.lit(k)).write.mode("overwrite").parquet(out)
        store.put(spark.read.schema(CAPTURES).parquet(out), f"round-{k:04d}")
        session.touch(spark, marker)
    if not months:
        return spark.createDataFrame([], ROUND_CAPTURES)
    return spark.read.schema(ROUND_CAPTURES).parquet(f"{layout.root}/rounds/r*")


def collect_rounds_until_settled(spark: SparkSession, root: str) -> DataFrame:
    """Captures of every monthly collection round, with their round number."""
    return run_collect_rounds(spark, root, Layout(session.new_run_dir(spark, "rounds")))


APPEND_RAW_POSTINGS_SQL = f"""
SELECT capture_id, link, job_title, company_name, location, listing_date, posting_html
FROM raw_postings
UNION ALL
SELECT capture_id, link, job_title, company_name, location, listing_date, posting_html
FROM ({COLLECT_STAGE_SQL})"""

COMPACT_RAW_POSTINGS_SQL = "SELECT * FROM raw_postings"
