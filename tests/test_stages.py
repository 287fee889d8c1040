"""Stages, storage guarantees and their replays."""

import os
import tempfile

from pyspark.sql import functions as F

from table_helpers import data_dir, rows_of
from pagetables import session
from pagetables.plans import listings, pages, stages
from pagetables.schemas import CARD_REJECTS, LISTING
from pagetables.sinks import batches as run_sink
from pagetables.sinks import publish
from pagetables.sources import raw_store, snapshots, tables


def _layout(spark, label):
    return stages.Layout(session.new_run_dir(spark, label))


def test_list_stage_merges_pages_and_history(spark):
    root = data_dir("sf0.01")
    layout = _layout(spark, "t-list")
    merged = stages.run_list_stage(spark, root, layout)
    assert rows_of(merged) == rows_of(stages.merge_listings(spark, root))
    keys = merged.groupBy("job_title", "company_name", "location", "listing_date").count()
    assert keys.where("count > 1").count() == 0
    # a replay of the same pages returns the same history as a new version
    again = stages.run_list_stage(spark, root, layout)
    assert rows_of(again) == rows_of(merged)
    assert [v for v, done in snapshots.versions(spark, layout.history)] == [1, 2]
    assert rows_of(publish.fetch_published(spark, stages.PUBLISHED_LISTINGS, LISTING)) == rows_of(merged)
    # each run's cards stored once, rejects quarantined under the root
    cards = run_sink.read_runs(spark, layout.runs)
    assert rows_of(cards) == rows_of(pages.extract_listing_cards(spark, root))
    assert run_sink.read_runs(spark, layout.card_rejects, CARD_REJECTS).count() == pages.card_rejects(spark, root).count()


def test_replaying_a_run_replaces_only_that_run(spark):
    root = data_dir("sf0.01")
    path = session.new_run_dir(spark, "t-runs") + "/runs"
    cards = pages.extract_listing_cards(spark, root)
    run_sink.write_runs(cards, path)
    first_batch = cards.select(F.min("batch_id")).first()[0]
    run_sink.write_runs(cards.where(F.col("batch_id") == first_batch), path)
    assert rows_of(run_sink.read_runs(spark, path)) == rows_of(cards)


def test_a_replayed_run_without_rows_replaces_its_old_ones(spark):
    path = session.new_run_dir(spark, "t-runs") + "/rejects"
    rejects = spark.createDataFrame([(1, 7, None, "no list"), (None, 8, 2, "no link")], CARD_REJECTS)
    run_sink.write_runs(rejects, path, runs=rejects)
    run_sink.write_runs(rejects.where("false"), path, runs=rejects.where("batch_id = 7"))
    assert [tuple(r) for r in run_sink.read_runs(spark, path, CARD_REJECTS).collect()] == [(None, 8, 2, "no link")]


def test_collect_then_collect_again_captures_nothing(spark):
    root = data_dir("sf0.01")
    layout = _layout(spark, "t-collect")
    first = stages.run_collect_stage(spark, root, layout)
    assert first.count() > 0
    assert stages.run_collect_stage(spark, root, layout).count() == 0
    store = layout.store(root).read(spark)
    base = spark.read.parquet(os.path.join(root, "raw_postings.parquet"))
    assert store.count() == base.count() + first.count()
    ids = [r.capture_id for r in first.collect()]
    assert min(ids) > base.agg(F.max("capture_id")).first()[0]


def test_raw_store_missing_reads_empty(spark):
    store = raw_store.RawStore(append_dir=tempfile.mkdtemp() + "/absent", base=["/nonexistent/x.parquet"])
    df = store.read(spark)
    assert df.count() == 0
    assert df.columns[0] == "capture_id"


def test_end_to_end_replay_and_restart(spark):
    root = data_dir("sf0.01")
    out = session.new_run_dir(spark, "t-e2e")
    first = stages.run_end_to_end(spark, root, out, run_id="a")
    captured = stages.Layout(out).store(root).read(spark).count()
    second = stages.run_end_to_end(spark, root, out, run_id="b")
    assert rows_of(second) == rows_of(first)
    assert stages.Layout(out).store(root).read(spark).count() == captured

    restarted = session.new_run_dir(spark, "t-e2e-restart")
    layout = stages.Layout(restarted)
    stages.run_list_stage(spark, root, layout)
    session.touch(spark, f"{restarted}/_stages/a/1/list/_SUCCESS")
    resumed = stages.run_end_to_end(spark, root, restarted, run_id="a")
    assert rows_of(resumed) == rows_of(first)


def test_parse_stage_writes_both_tables_from_one_parse(spark):
    root = data_dir("sf0.01")
    layout = _layout(spark, "t-parse")
    postings_df = stages.run_parse_stage(spark, root, layout)
    assert rows_of(postings_df.select("capture_id", "raw_text")) == rows_of(
        pages.extract_description(spark, root).select("capture_id", "raw_text")
    )
    bullets = snapshots.read_latest(spark, layout.bullets, stages.BULLET_LISTS)
    assert rows_of(bullets) == rows_of(pages.extract_bullet_lists(spark, root))


def test_unfinished_version_is_ignored(spark):
    root = session.new_run_dir(spark, "t-versions") + "/h"
    df = spark.createDataFrame([(1, 1, 0, "u", "t", None, "l", "d")], LISTING)
    snapshots.write_version(df, root)
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    hconf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        df.union(df).write.parquet(snapshots.version_path(root, 2))
    finally:
        hconf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert snapshots.latest_complete(spark, root) == 1
    assert snapshots.read_latest(spark, root, LISTING).count() == 1


def test_history_imports_and_rebuilds(spark):
    root = data_dir("sf0.01")
    legacy = listings.import_legacy_history(spark, root)
    assert legacy.where(F.col("batch_id") != 0).count() == 0
    rebuilt = listings.rebuild_history_from_batches(spark, root)
    keys = rebuilt.groupBy("job_title", "company_name", "location", "listing_date").count()
    assert keys.where("count > 1").count() == 0


def test_monthly_rounds(spark):
    root = data_dir("sf0.01")
    rounds = stages.collect_rounds_until_settled(spark, root).collect()
    keys = [(r.job_title, r.company_name, r.location, r.listing_date) for r in rounds]
    assert len(keys) == len(set(keys))
    by_round = {}
    for r in rounds:
        by_round.setdefault(r.round, []).append(r.capture_id)
    ordered = [by_round[k] for k in sorted(by_round)]
    for earlier, later in zip(ordered, ordered[1:]):
        assert max(earlier) < min(later)


def test_monthly_rounds_resume_after_a_crash(spark):
    """Round 1 fixed and stored but not marked done, as when a run stops right
    after storing it: the resumed run must equal an uninterrupted run."""
    root = data_dir("sf0.01")
    clean = rows_of(stages.collect_rounds_until_settled(spark, root))
    layout = _layout(spark, "t-rounds-crash")
    kept = listings.dedup_keep_first(spark, root)
    kept.write.parquet(f"{layout.root}/rounds/_listings")
    detail = spark.read.parquet(os.path.join(root, "detail_pages.parquet"))
    month = detail.select(F.min(F.date_format("fetched_at", "yyyy-MM"))).first()[0]
    start, end = stages.month_range(month)
    pages_1 = detail.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
    store = layout.store(root)
    _, captures = stages.captures_for(
        spark.read.schema(LISTING).parquet(f"{layout.root}/rounds/_listings"), store.read(spark), pages_1
    )
    captures.withColumn("round", F.lit(1)).write.parquet(f"{layout.root}/rounds/r0001")
    store.put(spark.read.schema(stages.CAPTURES).parquet(f"{layout.root}/rounds/r0001"), "round-0001")
    assert rows_of(stages.run_collect_rounds(spark, root, layout)) == clean


def test_collect_reports_pending_count(spark):
    root = data_dir("sf0.01")
    layout = _layout(spark, "t-report")
    stages.run_collect_stage(spark, root, layout)
    report = snapshots.read_latest(spark, f"{layout.reports}/collect", stages.struct("pending BIGINT"))
    from pagetables.plans import postings

    assert report.first().pending == postings.pending_listings(spark, root).count()


def test_command_line_runs_stages_in_order(spark, capsys):
    from pagetables.__main__ import main

    root = data_dir("sf0.001")
    out = session.new_run_dir(spark, "t-cli")
    assert main(["list", "--tables", root, "--out", out]) == 0
    assert main(["collect", "--tables", root, "--out", out]) == 0
    assert main(["parse", "--tables", root, "--out", out]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in printed] == ["list", "collect", "parse"]
    chained = stages.run_end_to_end(spark, root, session.new_run_dir(spark, "t-cli-all"))
    parsed = snapshots.read_latest(spark, stages.Layout(out).parsed, stages.PARSED_POSTINGS)
    assert rows_of(parsed) == rows_of(chained)


def test_compacted_files_follow_bytes(spark, tmp_path):
    rows = tables.read_table(spark, data_dir("sf0.01"), "raw_postings")
    store = raw_store.RawStore(append_dir=str(tmp_path / "store"))
    store.append(rows)
    size = session.stored_bytes(spark, str(tmp_path / "store"))
    whole = store.compact(spark, str(tmp_path / "whole"), file_bytes=size)
    parts = store.compact(spark, str(tmp_path / "parts"), file_bytes=size // 3)
    assert len(whole.inputFiles()) == 1 and len(parts.inputFiles()) in (3, 4)
    assert whole.count() == parts.count() == rows.count()


def test_a_whole_run_makes_no_folder_for_the_rejects_of_each_run(spark):
    layout = _layout(spark, "t-rejects")
    stages.run_end_to_end(spark, data_dir("sf0.001"), layout.root)
    assert session.list_dirs(spark, layout.card_rejects) == ["v=000001"]
