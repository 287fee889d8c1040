"""Repeated runs pick up new input, and readers see one publication."""

import os
import shutil

from pyspark.sql import functions as F

from pagetables import session
from pagetables.plans import stages
from pagetables.schemas import LISTING
from pagetables.sinks import publish
from pagetables.sources import snapshots
from table_helpers import data_dir


def test_second_run_finds_rows_that_arrived_since(spark, tmp_path):
    for name in ("search_pages", "detail_pages", "raw_postings"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), tmp_path)
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "listing_batches.parquet"))
    table, out = f"{tmp_path}/listing_batches.parquet", session.new_run_dir(spark, "t-rerun")
    late = F.pmod(F.xxhash64("batch_id"), F.lit(2)) == 1
    rows.where(~late).write.parquet(table)
    stages.run_end_to_end(spark, str(tmp_path), out)
    rows.where(late).write.mode("append").parquet(table)
    stages.run_end_to_end(spark, str(tmp_path), out)
    history = snapshots.read_latest(spark, stages.Layout(out).history, LISTING)
    assert history.join(rows.where(late), "batch_id", "left_semi").count()


def test_plain_reader_sees_the_last_publication_only(spark):
    root = session.new_run_dir(spark, "t-publish")
    publish.publish_table(spark.range(5), "numbers", root)
    base = publish.publish_table(spark.range(10, 12), "numbers", root)
    assert sorted(r.id for r in spark.read.parquet(base).collect()) == [10, 11]
