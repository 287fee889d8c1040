"""Jobs over listing rows: cleaning, deduplication, history and run files.

Every job takes a dataset root holding the tables as ``{root}/{name}.parquet``
and returns a DataFrame.  SQL constants beside a job state, in DuckDB syntax
over the same tables, what that job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables import session
from pagetables.functions.dates import ISO_DATE_PATTERN, parse_listing_date as parse_date
from pagetables.functions.paths import extract_file_number as file_number
from pagetables.functions.text import WHITESPACE, strip_whitespace as strip
from pagetables.operators import dedup, extract, merge, numbering, sketches
from pagetables.schemas import KEY, LISTING, LISTING_COLUMNS
from pagetables.sinks import run_files as run_file_sink
from pagetables.sources import csv as csv_source
from pagetables.sources import snapshots
from pagetables.sources.tables import read_table

# The legacy merged listing file, imported as run 0.
LEGACY_HISTORY_PATH = "data/postings_list/merged.csv"

_KEYS = "job_title, company_name, location, listing_date"
_COLS = "batch_id, page_id, pos, link, " + _KEYS
_FIRST_ROWS = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEYS} ORDER BY batch_id, page_id, pos, link) AS rn
  FROM listing_batches) WHERE rn = 1"""
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_DISTINCT_CARDS = "(SELECT DISTINCT ON (batch_id, page_id, pos) * FROM listing_batches)"
_ISO_SQL = ISO_DATE_PATTERN.replace(r"\z", "$")
_PARSED_DATE_SQL = (
    f"CASE WHEN regexp_matches(listing_date, '{_ISO_SQL}') THEN try_cast(regexp_replace("
    "regexp_replace(listing_date, '(Z|[+-][0-9]{2}:[0-9]{2})$', ''), '(\\.[0-9]{6})[0-9]+', '\\1')"
    " AS TIMESTAMP) END"
)


def _cards(spark: SparkSession, root: str) -> DataFrame:
    """Stored card rows, one per (batch_id, page_id, pos): those are copies."""
    return read_table(spark, root, "listing_batches").dropDuplicates(["batch_id", "page_id", "pos"])


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_batches").select(*LISTING_COLUMNS)


STRIP_WHITESPACE_SQL = f"""
SELECT batch_id, page_id, pos, trim(job_title, {_WS}) AS job_title,
       trim(company_name, {_WS}) AS company_name, trim(location, {_WS}) AS location
FROM {_DISTINCT_CARDS}"""


def strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Card text fields with Unicode whitespace removed at both ends."""
    return _cards(spark, root).select(
        "batch_id", "page_id", "pos",
        *[strip(c).alias(c) for c in ("job_title", "company_name", "location")],
    )


NORMALIZE_BLANK_KEYS_SQL = f"""
SELECT batch_id, page_id, pos, link, nullif(job_title, '') AS job_title,
       nullif(company_name, '') AS company_name, nullif(location, '') AS location,
       nullif(listing_date, '') AS listing_date
FROM {_DISTINCT_CARDS}"""


def normalize_blank_keys(spark: SparkSession, root: str) -> DataFrame:
    """Card rows with blank key fields turned into nulls, as at ingest."""
    return merge.normalize_blank_keys(_cards(spark, root).select(*LISTING_COLUMNS))


PARSE_LISTING_DATE_SQL = f"""
SELECT batch_id, page_id, pos, listing_date, {_PARSED_DATE_SQL} AS listed_at
FROM {_DISTINCT_CARDS}"""


def parse_listing_date(spark: SparkSession, root: str) -> DataFrame:
    """Each card's listing date text and its strict ISO parse."""
    return _cards(spark, root).select(
        "batch_id", "page_id", "pos", "listing_date",
        parse_date("listing_date").alias("listed_at"),
    )


LISTING_DATE_FAILURES_SQL = f"""
SELECT batch_id, page_id, pos, listing_date FROM {_DISTINCT_CARDS}
WHERE listing_date IS NOT NULL AND ({_PARSED_DATE_SQL}) IS NULL"""


def listing_date_failures(spark: SparkSession, root: str) -> DataFrame:
    """Card rows whose date text is present but not a usable ISO date."""
    return (
        _cards(spark, root)
        .where(F.col("listing_date").isNotNull() & parse_date("listing_date").isNull())
        .select("batch_id", "page_id", "pos", "listing_date")
    )


DEDUP_KEEP_FIRST_SQL = _FIRST_ROWS


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first row of each listing key, in run, page, position, link order."""
    return dedup.keep_first(_listings(spark, root))


DROPPED_DUPLICATES_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEYS} ORDER BY batch_id, page_id, pos, link) AS rn
  FROM listing_batches) WHERE rn > 1"""


def dropped_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The rows first-row deduplication folds away, copies included.

    Each stored row is identified by its file and row index, which tells
    exact copies apart without grouping them.
    """
    rows = read_table(spark, root, "listing_batches").select(
        *LISTING_COLUMNS,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    return dedup.dropped_by_keep_first(rows, row_id=["_file", "_row"])


_REPORT_ORDER = ["link", *KEY, "batch_id", "page_id", "pos"]

SORT_DUPLICATE_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS LAST" for c in _REPORT_ORDER)}) AS rank,
       {_COLS}
FROM ({DROPPED_DUPLICATES_SQL})"""


def sort_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Dropped duplicates ranked for review: ascending by link, key and lineage,
    nulls after values."""
    dropped = dropped_duplicates(spark, root)
    order = [F.col(c).asc_nulls_last() for c in _REPORT_ORDER]
    ranked = numbering.number_rows(dropped, order, name="rank")
    return ranked.select("rank", *LISTING_COLUMNS)


def _lower_median_batch(listings: DataFrame):
    ids = listings.select("batch_id").distinct()
    median = ids.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)"))
    return median.scalar()


SNAPSHOT_AS_OF_BATCH_SQL = f"""
WITH ids AS (SELECT DISTINCT batch_id FROM listing_batches),
     b AS (SELECT batch_id FROM (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS r,
                                         count(*) OVER () AS n FROM ids)
           WHERE r = (n + 1) // 2)
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEYS} ORDER BY batch_id, page_id, pos, link) AS rn
  FROM listing_batches WHERE batch_id <= (SELECT batch_id FROM b)) WHERE rn = 1"""


def history_as_of(listings: DataFrame, batch) -> DataFrame:
    """The deduplicated history right after run ``batch`` (a value or scalar)."""
    return dedup.keep_first(listings.where(F.col("batch_id") <= batch))


def snapshot_as_of_batch(spark: SparkSession, root: str) -> DataFrame:
    """The history as it stood right after the median run."""
    listings = _listings(spark, root)
    return history_as_of(listings, _lower_median_batch(listings))


BATCH_NOVELTY_SQL = f"""
SELECT c.batch_id, c.cards, coalesce(k.new_keys, 0) AS new_keys,
       c.cards - coalesce(k.new_keys, 0) AS repeats
FROM (SELECT batch_id, count(*) AS cards FROM listing_batches GROUP BY batch_id) c
LEFT JOIN (SELECT batch_id, count(*) AS new_keys FROM ({_FIRST_ROWS}) GROUP BY batch_id) k
USING (batch_id)"""


def batch_novelty(spark: SparkSession, root: str) -> DataFrame:
    """Per run: cards seen, cards new to the history, and repeats.

    Both counts come from one aggregation over the card rows unioned with the
    kept rows, so no join is needed.
    """
    listings = _listings(spark, root)
    kept = dedup.keep_first(listings)
    tagged = listings.select("batch_id", F.lit(1).alias("_card"), F.lit(0).alias("_new")).unionByName(
        kept.select("batch_id", F.lit(0).alias("_card"), F.lit(1).alias("_new"))
    )
    counts = tagged.groupBy("batch_id").agg(
        F.sum("_card").cast("bigint").alias("cards"), F.sum("_new").cast("bigint").alias("new_keys")
    )
    return counts.select("batch_id", "cards", "new_keys", (F.col("cards") - F.col("new_keys")).alias("repeats"))


LINK_KEY_CONFLICTS_SQL = f"""
SELECT link, count(DISTINCT ({_KEYS})) AS keys, count(*) AS rows
FROM listing_batches GROUP BY link HAVING count(DISTINCT ({_KEYS})) >= 2"""


def link_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Card links seen with more than one listing key."""
    return dedup.conflicting_keys(_listings(spark, root), by="link")


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listing keys per company (null is a group)."""
    return sketches.approx_distinct_keys(_listings(spark, root))


def approx_top_companies(spark: SparkSession, root: str) -> DataFrame:
    """The twenty companies with the most cards, repeats included."""
    return sketches.top_companies(_listings(spark, root), 20)


EXTRACT_FILE_NUMBER_SQL = """
SELECT file_path, try_cast(nullif(regexp_extract(regexp_extract(file_path, '[^/]*$', 0),
       '[0-9]+', 0), '') AS BIGINT) AS file_number
FROM batch_files"""


def extract_file_number(spark: SparkSession, root: str) -> DataFrame:
    """The run number of each saved file, from its file name only."""
    files = read_table(spark, root, "batch_files")
    return files.select("file_path", file_number("file_path").alias("file_number"))


NEXT_SEQUENCE_NUMBER_SQL = f"""
SELECT (SELECT coalesce(max(capture_id), 0) + 1 FROM raw_postings) AS next_capture_id,
       (SELECT coalesce(max(n), 0) + 1 FROM ({EXTRACT_FILE_NUMBER_SQL.replace("file_number", "n")})) AS next_run_number"""


def next_sequence_number(spark: SparkSession, root: str) -> DataFrame:
    """Next free capture number and next free run-file number."""
    return numbering.next_sequence_numbers(
        read_table(spark, root, "raw_postings"), read_table(spark, root, "batch_files")
    )


def scan_listing_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every saved file parsed as listing CSV, one row per complete record."""
    return csv_source.scan_listing_csv(read_table(spark, root, "batch_files"))


def scan_batch_folder(spark: SparkSession, root: str) -> DataFrame:
    """All run files of the listing folder as one table with their run numbers."""
    return csv_source.scan_batch_folder(read_table(spark, root, "batch_files"))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stored run rows and saved run files stacked by column name."""
    stored = read_table(spark, root, "listing_batches")
    files = scan_batch_folder(spark, root).drop("file_path")
    return merge.union_batches(stored, files).select(
        *LISTING_COLUMNS, "captured_at", "loaded_at"
    )


def import_legacy_history(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Import the legacy merged CSV as run 0 and write it as the first version
    of the history; returns the history read back."""
    files = read_table(spark, root, "batch_files")
    rows = merge.normalize_blank_keys(csv_source.legacy_history_rows(files, LEGACY_HISTORY_PATH))
    first = dedup.keep_first(rows)
    history = history or session.new_run_dir(spark, "history") + "/listings"
    version = snapshots.write_version(first, history)
    return snapshots.read_version(spark, history, version, LISTING)


def rebuild_history_from_batches(
    spark: SparkSession, root: str, history: str | None = None
) -> DataFrame:
    """Recover the merged history from every run file, the legacy file and the
    stored run rows, and write it as a new version."""
    files = read_table(spark, root, "batch_files")
    runs = csv_source.scan_batch_folder(files).select(*LISTING_COLUMNS)
    legacy = csv_source.legacy_history_rows(files, LEGACY_HISTORY_PATH)
    stored = _listings(spark, root)
    rows = merge.normalize_blank_keys(merge.union_batches(runs, legacy, stored))
    rebuilt = dedup.keep_first(rows)
    history = history or session.new_run_dir(spark, "history") + "/listings"
    version = snapshots.write_version(rebuilt, history)
    return snapshots.read_version(spark, history, version, LISTING)


CSV_ROUNDTRIP_LISTINGS_SQL = f"""
SELECT batch_id, page_id, pos, nullif(link, '') AS link, nullif(job_title, '') AS job_title,
       nullif(company_name, '') AS company_name, nullif(location, '') AS location,
       nullif(listing_date, '') AS listing_date
FROM ({_FIRST_ROWS})"""


def csv_roundtrip_listings(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Kept listings written in the legacy CSV dialect and read back.

    The file's unnamed first column is the row number; reading uses the same
    record rules as saved run files, with this file's header.
    """
    from pagetables.sinks.csv import write_listing_csv

    kept = dedup_keep_first(spark, root)
    path = path or session.new_run_dir(spark, "csv") + "/listings"
    write_listing_csv(kept, path, order=["batch_id", "page_id", "pos", "link"])
    files = csv_source.read_files(spark, path + "/*.csv")
    types = {"batch_id": "bigint", "page_id": "bigint", "pos": "int"}
    rows = csv_source.scan_listing_csv(files, LISTING_COLUMNS, types, index_name="_row")
    return rows.select(*LISTING_COLUMNS)


# data-quality reports --------------------------------------------------

# Shapes of listing-date text, tested in this order.
DATE_SHAPES = [
    ("iso_date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("iso_datetime", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}.*$"),
    ("day_month_year", r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"),
]


def _date_shape(c):
    shape = F.when(c.isNull(), F.lit("null")).when(c == "", F.lit("blank"))
    for name, pattern in DATE_SHAPES:
        shape = shape.when(c.rlike(pattern), F.lit(name))
    return shape.otherwise(F.lit("other"))


_SHAPE_SQL = (
    "CASE WHEN listing_date IS NULL THEN 'null' WHEN listing_date = '' THEN 'blank' "
    + " ".join(f"WHEN regexp_matches(listing_date, '{p}') THEN '{n}'" for n, p in DATE_SHAPES)
    + " ELSE 'other' END"
)

LISTING_DATE_FORMATS_SQL = f"""
SELECT batch_id, {_SHAPE_SQL} AS shape, count(*) AS cards, count({_PARSED_DATE_SQL}) AS parsed
FROM {_DISTINCT_CARDS} GROUP BY batch_id, shape"""


def listing_date_formats(spark: SparkSession, root: str) -> DataFrame:
    """Card rows per run and date-text shape, with how many parse as ISO dates."""
    cards = _cards(spark, root)
    return cards.groupBy("batch_id", _date_shape(F.col("listing_date")).alias("shape")).agg(
        F.count("*").alias("cards"), F.count(parse_date("listing_date")).alias("parsed")
    )


_FOLDED = ["job_title", "company_name", "location"]

KEY_VARIANTS_SQL = f"""
SELECT lower(trim(job_title, {_WS})) AS job_title_folded,
       lower(trim(company_name, {_WS})) AS company_folded,
       lower(trim(location, {_WS})) AS location_folded, listing_date,
       count(DISTINCT ({_KEYS})) AS keys, count(*) AS rows
FROM listing_batches
GROUP BY job_title_folded, company_folded, location_folded, listing_date
HAVING count(DISTINCT ({_KEYS})) >= 2"""


def key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Keys that collide after case folding and stripping whitespace."""
    rows = _listings(spark, root)
    folded = [F.lower(strip(c)).alias(n) for c, n in
              zip(_FOLDED, ["job_title_folded", "company_folded", "location_folded"])]
    return (
        rows.groupBy(*folded, "listing_date")
        .agg(F.count_distinct(F.struct(*KEY)).alias("keys"), F.count("*").alias("rows"))
        .where(F.col("keys") >= 2)
    )


# A card link without its query string or fragment.
CANONICAL_LINK_PATTERN = r"[?#].*$"

LINK_VARIANTS_SQL = f"""
SELECT regexp_replace(link, '{CANONICAL_LINK_PATTERN}', '') AS canonical_link,
       count(DISTINCT link) AS variants, count(*) AS rows
FROM listing_batches GROUP BY canonical_link HAVING count(DISTINCT link) >= 2"""


def link_variants(spark: SparkSession, root: str) -> DataFrame:
    """Canonical links seen under more than one exact link string."""
    rows = _listings(spark, root)
    canonical = F.regexp_replace("link", CANONICAL_LINK_PATTERN, "").alias("canonical_link")
    return (
        rows.groupBy(canonical)
        .agg(F.count_distinct("link").alias("variants"), F.count("*").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def export_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Each extracted run saved as a listing file, numbered after those that exist."""
    folder = session.new_run_dir(spark, "run-files")
    cards = extract.good_cards(extract.extract_cards(read_table(spark, root, "search_pages")))
    # Written, as both the texts and the numbers of the runs need them.
    cards = session.written(cards, f"{folder}/cards")
    saved = read_table(spark, root, "batch_files").select(file_number("file_path").alias("number"))
    first = numbering.max_or_zero(saved, "number") + 1
    files = session.written(run_file_sink.run_files(cards, first), f"{folder}/table")
    run_file_sink.write_run_files(files, f"{folder}/files")
    return files
