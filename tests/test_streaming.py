"""Streaming jobs equal their batch jobs, whatever the micro-batch split, and
resume from their checkpoints."""

import pytest
from pyspark.sql import functions as F

from table_helpers import data_dir, rows_of
from pagetables import session
from pagetables.operators import merge
from pagetables.plans import pages, postings, stages
from pagetables.schemas import CARDS, LISTING, PARSED_POSTINGS
from pagetables.sources import snapshots
from pagetables.sources.tables import read_table
from pagetables.streaming import jobs


def _land(df, landing, column, parts):
    """Write ``df`` as ``parts`` arrival folders split on ``column``."""
    for k in range(parts):
        df.where(F.abs(F.xxhash64(column)) % parts == k).write.parquet(f"{landing}/part-{k:03d}")


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_merge_stream_equals_batch_after_restart(spark, files_per_batch):
    root = data_dir("odd")
    base = session.new_run_dir(spark, "t-stream-merge")
    rows = read_table(spark, root, "listing_batches")
    _land(rows.where(F.col("batch_id") % 2 == 1), f"{base}/landing", "loaded_at", 2)
    run = dict(files_per_batch=files_per_batch)
    jobs.merge_stream(spark, f"{base}/landing/*", f"{base}/history", f"{base}/cp", **run)
    _land(rows.where(F.col("batch_id") % 2 == 0), f"{base}/landing2", "loaded_at", 2)
    for k in range(2):
        spark.read.parquet(f"{base}/landing2/part-{k:03d}").write.parquet(f"{base}/landing/late-{k:03d}")
    jobs.merge_stream(spark, f"{base}/landing/*", f"{base}/history", f"{base}/cp", **run)
    got = snapshots.read_latest(spark, f"{base}/history", LISTING)
    want = merge.merge_listings(None, rows)
    assert rows_of(got) == rows_of(want)


def test_pending_stream_equals_batch(spark):
    root = data_dir("sf0.01")
    base = session.new_run_dir(spark, "t-stream-pending")
    _land(read_table(spark, root, "listing_batches"), f"{base}/landing", "loaded_at", 3)
    jobs.merge_stream(
        spark, f"{base}/landing/*", f"{base}/history", f"{base}/cp", normalize=False,
        worklist=f"{base}/worklist", stored=read_table(spark, root, "raw_postings"),
    )
    got = snapshots.read_latest(spark, f"{base}/worklist", LISTING)
    assert rows_of(got) == rows_of(postings.pending_listings(spark, root))


def test_card_stream_equals_batch(spark):
    root = data_dir("sf0.01")
    base = session.new_run_dir(spark, "t-stream-cards")
    _land(read_table(spark, root, "search_pages"), f"{base}/landing", "captured_at", 3)
    jobs.extract_cards_stream(spark, f"{base}/landing/*", f"{base}/cards", f"{base}/rejects", f"{base}/cp")
    # a second start finds nothing new and writes nothing twice
    jobs.extract_cards_stream(spark, f"{base}/landing/*", f"{base}/cards", f"{base}/rejects", f"{base}/cp")
    assert rows_of(jobs.read_epochs(spark, f"{base}/cards", CARDS)) == rows_of(
        pages.extract_listing_cards(spark, root)
    )


def test_parse_stream_equals_batch(spark):
    root = data_dir("sf0.01")
    base = session.new_run_dir(spark, "t-stream-parse")
    _land(read_table(spark, root, "raw_postings"), f"{base}/landing", "captured_at", 3)
    jobs.parse_stream(
        spark, f"{base}/landing/*", f"{base}/postings", f"{base}/bullets", f"{base}/rejects", f"{base}/cp"
    )
    assert rows_of(jobs.read_epochs(spark, f"{base}/postings", PARSED_POSTINGS)) == rows_of(
        stages.parse_stage(spark, root)
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_merge_into_history_equals_full_merge(spark, scale):
    rows = read_table(spark, data_dir(scale), "listing_batches")
    older = rows.where(F.col("batch_id") % 3 != 1)
    history = merge.merge_listings(None, older)
    late = rows.where(F.col("batch_id") % 3 == 1)
    got = merge.merge_into_history(history, late)
    assert rows_of(got) == rows_of(merge.merge_listings(history, late))
    assert rows_of(got) == rows_of(merge.merge_listings(None, rows))


def test_merge_into_history_does_not_shuffle_history(spark):
    root = data_dir("sf0.01")
    history = spark.read.schema(LISTING).parquet(f"{root}/listing_batches.parquet")
    batch = read_table(spark, root, "listing_batches").where(F.col("batch_id") == 1)
    plan = merge.merge_into_history(history, batch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
