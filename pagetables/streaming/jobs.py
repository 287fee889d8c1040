"""Incremental versions of the merge, extraction and parse jobs.

Each job reads a folder of arriving Parquet files as a Structured Streaming
source, processes micro-batches in ``foreachBatch`` and keeps its progress in a
checkpoint, so a restart continues where the last committed micro-batch ended.

Why ``foreachBatch`` and not streaming deduplication: a duplicate can arrive at
any time and a late row that precedes the kept row must replace it, so no
watermark can ever drop state.  The merged history therefore lives in
versioned snapshots: every micro-batch reads the newest complete version,
merges its rows in lineage order and writes the next version.  Merging is
idempotent, so a micro-batch replayed after a crash writes the same history
again.  Extraction outputs are written into a folder per micro-batch with
dynamic partition overwrite, so a replayed micro-batch replaces its own output
instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.operators import extract, joins, merge
from pagetables.plans.stages import bullets_table, parse_rows, postings_table
from pagetables.schemas import LISTING, LISTING_BATCHES, RAW_POSTINGS, SEARCH_PAGES
from pagetables.session import write_folders
from pagetables.sources import snapshots

EPOCH = "_epoch"


def _run(stream: DataFrame, fold, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Arriving files; a micro-batch takes all there are unless told otherwise."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _write_epoch(df: DataFrame, path: str, epoch_id: int, by: list[str]) -> None:
    rows = df.withColumn(EPOCH, F.lit(epoch_id))
    if by:
        # The other way round, each run would have two folders to create, one of them after the tasks.
        write_folders(rows, path, [EPOCH, *by], partitionOverwriteMode="dynamic")
        return
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def merge_stream(
    spark: SparkSession,
    landing: str,
    history: str,
    checkpoint: str,
    normalize: bool = True,
    files_per_batch: int | None = None,
    worklist: str | None = None,
    stored: DataFrame | None = None,
) -> None:
    """Fold arriving listing rows into the versioned history at ``history``.

    With ``worklist`` and ``stored`` (a raw store), each micro-batch also
    writes the current collection work list: history rows whose key matches
    no stored key.
    """

    def fold(batch: DataFrame, epoch_id: int) -> None:
        current = snapshots.read_latest(spark, history, LISTING)
        fold_in = merge.merge_listings if current is None else merge.merge_into_history
        merged = fold_in(current, batch, normalize=normalize)
        version = snapshots.write_version(merged, history)
        if worklist is not None:
            kept = snapshots.read_version(spark, history, version, LISTING)
            snapshots.write_version(joins.pending_listings(kept, stored), worklist)

    _run(_source(spark, landing, LISTING_BATCHES, files_per_batch), fold, checkpoint)


def extract_cards_stream(
    spark: SparkSession, landing: str, cards: str, rejects: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Extract cards from arriving search pages: cards per ``batch_id`` and a
    rejects side output, each page parsed once per micro-batch.

    A run has few rejects, so those of all runs share the files of a micro-batch.
    """

    def fold(pages: DataFrame, epoch_id: int) -> None:
        extracted = extract.extract_cards(pages).persist()
        _write_epoch(extract.good_cards(extracted), cards, epoch_id, ["batch_id"])
        _write_epoch(extract.rejected_cards(extracted), rejects, epoch_id, [])
        extracted.unpersist()

    _run(_source(spark, landing, SEARCH_PAGES, files_per_batch), fold, checkpoint)


def parse_stream(
    spark: SparkSession, landing: str, postings: str, bullets: str, rejects: str,
    checkpoint: str, files_per_batch: int | None = None,
) -> None:
    """Parse postings as they are appended to the raw store: postings and
    bullet lists appended per micro-batch, rejects as a side output."""
    def fold(stored: DataFrame, epoch_id: int) -> None:
        parsed = parse_rows(stored).persist()
        _write_epoch(postings_table(parsed), postings, epoch_id, [])
        _write_epoch(bullets_table(parsed), bullets, epoch_id, [])
        rejected = parsed.where(F.col("error").isNotNull()).select("capture_id", "error")
        _write_epoch(rejected, rejects, epoch_id, [])
        parsed.unpersist()

    _run(_source(spark, landing, RAW_POSTINGS, files_per_batch), fold, checkpoint)


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything a stream wrote to ``path``, without the micro-batch column."""
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())

