"""Many small runs are written by many tasks."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagetables import session
from pagetables.schemas import CARD_REJECTS, CARDS, SEARCH_PAGES
from pagetables.sinks import batches, run_files
from pagetables.streaming import jobs


@pytest.fixture
def cards(spark):
    """One card for each of 40 runs, in one partition."""
    rest = [F.col("id").cast(f.dataType).alias(f.name) for f in CARDS if f.name != "batch_id"]
    return spark.range(0, 40, 1, 1).select(F.col("id").alias("batch_id"), *rest)


def tasks(names) -> set[str]:
    return {m[0] for m in (re.match(r"part-\d+", name) for name in names) if m}


def test_runs_are_spread(spark, cards, tmp_path):
    batches.write_runs(cards, str(tmp_path / "runs"))
    assert batches.read_runs(spark, str(tmp_path / "runs")).count() == 40
    assert len(tasks(p.name for p in tmp_path.rglob("part-*"))) > 1


def test_runs_of_a_micro_batch_are_spread(spark, cards, tmp_path):
    for _ in range(2):  # the second write replaces the first
        jobs._write_epoch(cards, str(tmp_path / "cards"), 0, ["batch_id"])
    assert jobs.read_epochs(spark, str(tmp_path / "cards"), CARDS).count() == 40
    assert len(tasks(p.name for p in tmp_path.rglob("part-*"))) > 1


def test_rejects_of_a_micro_batch_share_files(spark, tmp_path):
    # Pages made up for the test, without a results list.
    html = {"html": F.lit("<p>made up</p>"), "url": F.lit("made up"), "captured_at": F.lit("2024-01-01")}
    fields = [html.get(f.name, F.col("id")).cast(f.dataType).alias(f.name) for f in SEARCH_PAGES]
    spark.range(0, 40, 1, 1).select(*fields).write.parquet(str(tmp_path / "landing/0"))
    jobs.extract_cards_stream(spark, *(str(tmp_path / name) for name in ("landing/*", "cards", "rejects", "checkpoint")))
    assert jobs.read_epochs(spark, str(tmp_path / "rejects"), CARD_REJECTS).select("batch_id").distinct().count() == 40
    assert len(list((tmp_path / "rejects").rglob("part-*"))) < 20


def test_a_micro_batch_makes_one_folder_for_each_run(spark, cards, tmp_path):
    jobs._write_epoch(cards, str(tmp_path / "cards"), 0, ["batch_id"])
    assert len([p for p in (tmp_path / "cards").rglob("*") if p.is_dir()]) == 41


def test_small_runs_share_files_and_are_replaced(spark, tmp_path):
    path = str(tmp_path / "rejects")
    runs = [None, *range(39)]
    rejects = spark.createDataFrame([(i, run, None, "no list") for i, run in enumerate(runs)], CARD_REJECTS).coalesce(2)
    for _ in range(2):  # the second write replaces the first
        batches.write_small_runs(rejects, path, runs=rejects)
        assert batches.read_runs(spark, path, CARD_REJECTS).count() == 40
    assert len(list((tmp_path / "rejects/v=000001").glob("part-*"))) <= 2
    batches.write_small_runs(rejects.where("false"), path, runs=rejects.where("batch_id = 7 or batch_id is null"))
    left = {r.batch_id for r in batches.read_runs(spark, path, CARD_REJECTS).collect()}
    assert left == set(runs) - {7, None}


def test_run_files_are_spread(spark, tmp_path, monkeypatch):
    moved, move = [], session.move
    monkeypatch.setattr(session, "move", lambda s, source, target: (moved.append(Path(source).name), move(s, source, target)))
    files = spark.range(0, 40, 1, 1).select(F.format_string("list%d.csv", "id").alias("file_name"), F.lit(",link\n0,x\n").alias("csv_text"))
    run_files.write_run_files(files, str(tmp_path / "files"))
    assert {p.name for p in (tmp_path / "files").glob("*.csv")} == {f"list{i}.csv" for i in range(40)}
    assert len(tasks(moved)) > 1
