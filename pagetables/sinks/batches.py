"""The run store: extracted cards kept per run, duplicates included."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.operators.keys import anti_join
from pagetables.schemas import CARDS
from pagetables.session import exists, write_folders
from pagetables.sources import snapshots


def write_runs(cards: DataFrame, path: str, fmt: str = "parquet", runs: DataFrame | None = None) -> None:
    """Write cards into one folder per ``batch_id``.

    Dynamic partition overwrite replaces exactly the runs present in
    ``cards``; a replay of a run replaces that run and leaves every other run
    untouched.  Each run is written by few tasks (few files), and many small
    runs are spread over all tasks.

    ``runs`` holds the ``batch_id`` of every run that is replayed.  Each gets a
    row of nulls, which ``read_runs`` leaves out, so that a run without cards
    also replaces what was stored for it.
    """
    if runs is not None:
        cards = cards.unionByName(runs.select("batch_id").distinct(), allowMissingColumns=True)
    write_folders(cards, path, ["batch_id"], fmt, partitionOverwriteMode="dynamic")


def write_small_runs(rows: DataFrame, path: str, runs: DataFrame) -> None:
    """Replace the rows of all ``runs`` in a store that keeps its runs together.

    For runs of few rows, such as rejects: a folder for each would take far longer to
    create than to fill.  Every write is a new version, to which the rows of all other
    runs are copied.
    """
    stored = snapshots.read_latest(rows.sparkSession, path, rows.schema)
    if stored is not None:
        rows = anti_join(stored, runs.select("batch_id").distinct(), ["batch_id"]).unionByName(rows)
    snapshots.write_version(rows, path)


def read_runs(spark: SparkSession, path: str, schema: T.StructType = CARDS) -> DataFrame:
    """All stored runs with the card columns, from either kind of store.

    With a folder for each run, ``batch_id`` comes from the folder names and is
    typed by the declared schema.
    """
    if exists(spark, snapshots.version_path(path, 1)):
        return snapshots.read_latest(spark, path, schema)
    stored = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    filled = [F.col(c).isNotNull() for c in schema.fieldNames() if c != "batch_id"]
    return stored.where(reduce(or_, filled))
