"""Dataset schemas, the listing key and the row order used for deduplication."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The listing identity: two cards are the same posting when these agree.
KEY = ["job_title", "company_name", "location", "listing_date"]

# Lineage that decides which of two equal-key rows came first.
ORDER = ["batch_id", "page_id", "pos", "link"]

# A listing row as stored in the history and in run stores.
LISTING_COLUMNS = ["batch_id", "page_id", "pos", "link", *KEY]

# Card fields as saved in run files, after the unnamed row index.
CARD_FIELDS = ["link", *KEY]


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
    "ARRAY<ARRAY<STRING>>": T.ArrayType(T.ArrayType(T.StringType())),
    "MAP<STRING,STRING>": T.MapType(T.StringType(), T.StringType()),
}


def struct(spec: str) -> T.StructType:
    """A schema from ``"name TYPE, ..."`` with the simple types used here.

    Built in Python (not by Spark's DDL parser), so modules defining schemas
    import on Python workers without a SparkContext.
    """
    fields = []
    for part in re.split(r",\s*(?![^<]*>)", spec.strip()):
        name, type_name = part.split(None, 1)
        fields.append(T.StructField(name, _TYPES[type_name.replace(" ", "").upper()]))
    return T.StructType(fields)


LISTING_BATCHES = struct(
    "batch_id BIGINT, page_id BIGINT, pos INT, link STRING, job_title STRING, "
    "company_name STRING, location STRING, listing_date STRING, captured_at TIMESTAMP, "
    "loaded_at TIMESTAMP"
)
LISTING = struct(
    "batch_id BIGINT, page_id BIGINT, pos INT, link STRING, job_title STRING, "
    "company_name STRING, location STRING, listing_date STRING"
)
SEARCH_PAGES = struct(
    "page_id BIGINT, batch_id BIGINT, url STRING, captured_at TIMESTAMP, html STRING"
)
DETAIL_PAGES = struct("page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING")
PAGE_VISITS = struct("visit_id BIGINT, url STRING, visited_at TIMESTAMP, html STRING")
RAW_POSTINGS = struct(
    "capture_id BIGINT, link STRING, job_title STRING, company_name STRING, "
    "location STRING, listing_date STRING, posting_html STRING, captured_at TIMESTAMP"
)
BATCH_FILES = struct("file_path STRING, modified_at TIMESTAMP, csv_text STRING")
CARDS = struct(
    "page_id BIGINT, batch_id BIGINT, pos INT, link STRING, job_title STRING, "
    "company_name STRING, location STRING, listing_date STRING"
)
CARD_REJECTS = struct("page_id BIGINT, batch_id BIGINT, pos INT, error STRING")
PARSED_POSTINGS = struct(
    "capture_id BIGINT, link STRING, job_title STRING, company_name STRING, "
    "location STRING, listing_date STRING, raw_text STRING"
)
BULLET_LISTS = struct("capture_id BIGINT, link STRING, list_pos INT, parsed_lists STRING")
DESCRIPTION_REJECTS = struct("source STRING, id BIGINT, address STRING, error STRING")

# Tables of a dataset root, read as ``{root}/{name}.parquet``.
TABLES = {
    "listing_batches": LISTING_BATCHES,
    "search_pages": SEARCH_PAGES,
    "detail_pages": DETAIL_PAGES,
    "raw_postings": RAW_POSTINGS,
    "batch_files": BATCH_FILES,
    "page_visits": PAGE_VISITS,
}
