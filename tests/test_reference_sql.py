"""Every job with reference SQL returns exactly what DuckDB returns on the same
tables, at sf0.01 and on the small table copy with nulls and repeated keys."""

import pytest

from table_helpers import data_dir, duck, rows_of, sql_rows
from pagetables.plans import listings as L
from pagetables.plans import postings as P
from pagetables.plans import stages as S

CASES = {
    "strip_whitespace": (L.strip_whitespace, L.STRIP_WHITESPACE_SQL),
    "normalize_blank_keys": (L.normalize_blank_keys, L.NORMALIZE_BLANK_KEYS_SQL),
    "parse_listing_date": (L.parse_listing_date, L.PARSE_LISTING_DATE_SQL),
    "listing_date_failures": (L.listing_date_failures, L.LISTING_DATE_FAILURES_SQL),
    "dedup_keep_first": (L.dedup_keep_first, L.DEDUP_KEEP_FIRST_SQL),
    "dropped_duplicates": (L.dropped_duplicates, L.DROPPED_DUPLICATES_SQL),
    "sort_duplicate_report": (L.sort_duplicate_report, L.SORT_DUPLICATE_REPORT_SQL),
    "snapshot_as_of_batch": (L.snapshot_as_of_batch, L.SNAPSHOT_AS_OF_BATCH_SQL),
    "batch_novelty": (L.batch_novelty, L.BATCH_NOVELTY_SQL),
    "link_key_conflicts": (L.link_key_conflicts, L.LINK_KEY_CONFLICTS_SQL),
    "extract_file_number": (L.extract_file_number, L.EXTRACT_FILE_NUMBER_SQL),
    "next_sequence_number": (L.next_sequence_number, L.NEXT_SEQUENCE_NUMBER_SQL),
    "csv_roundtrip_listings": (L.csv_roundtrip_listings, L.CSV_ROUNDTRIP_LISTINGS_SQL),
    "listing_date_formats": (L.listing_date_formats, L.LISTING_DATE_FORMATS_SQL),
    "key_variants": (L.key_variants, L.KEY_VARIANTS_SQL),
    "link_variants": (L.link_variants, L.LINK_VARIANTS_SQL),
    "format_listing_date": (P.format_listing_date, P.FORMAT_LISTING_DATE_SQL),
    "duplicate_members": (P.duplicate_members, P.DUPLICATE_MEMBERS_SQL),
    "key_uniqueness_audit": (P.key_uniqueness_audit, P.KEY_UNIQUENESS_AUDIT_SQL),
    "capture_duplicates": (P.capture_duplicates, P.CAPTURE_DUPLICATES_SQL),
    "left_join_indicator": (P.left_join_indicator, P.LEFT_JOIN_INDICATOR_SQL),
    "pending_listings": (P.pending_listings, P.PENDING_LISTINGS_SQL),
    "count_pending": (P.count_pending, P.COUNT_PENDING_SQL),
    "pending_backlog_by_batch": (P.pending_backlog_by_batch, P.PENDING_BACKLOG_BY_BATCH_SQL),
    "pick_page_per_url": (P.pick_page_per_url, P.PICK_PAGE_PER_URL_SQL),
    "attach_posting_html": (P.attach_posting_html, P.ATTACH_POSTING_HTML_SQL),
    "assign_capture_ids": (P.assign_capture_ids, P.ASSIGN_CAPTURE_IDS_SQL),
    "scan_raw_postings": (P.scan_raw_postings, P.SCAN_RAW_POSTINGS_SQL),
    "scan_captured_pages": (P.scan_captured_pages, P.SCAN_CAPTURED_PAGES_SQL),
    "collect_stage": (S.collect_stage, S.COLLECT_STAGE_SQL),
    "append_raw_postings": (S.append_raw_postings, S.APPEND_RAW_POSTINGS_SQL),
    "compact_raw_postings": (S.compact_raw_postings, S.COMPACT_RAW_POSTINGS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    job, sql = CASES[name]
    assert rows_of(job(spark, root)) == sql_rows(duck(root), sql)
