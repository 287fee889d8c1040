"""Runs as numbered listing files, for tools that read the files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables import session
from pagetables.functions.paths import format_file_name
from pagetables.operators.numbering import number_rows
from pagetables.schemas import CARD_FIELDS

# Giving a name is a few short calls to the storage, which mostly wait.
NAMED_AT_ONCE = 16


def _field(name: str) -> Column:
    """A CSV field: quoted, with doubled quotes, if it holds a comma, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(F.col(name), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(F.col(name).rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(name, F.lit("")))


def run_files(cards: DataFrame, first_number: Column) -> DataFrame:
    """One row per run: ``batch_id``, ``file_name``, number of ``cards`` and ``csv_text``.

    Files are numbered from ``first_number`` in the order of ``batch_id``, and cards from 0 in
    the order of pages and positions.  A file is one text, so one run is held by one task.
    """
    record = F.struct("page_id", "pos", F.concat_ws(",", *[_field(c) for c in CARD_FIELDS]).alias("line"))
    runs = cards.groupBy("batch_id").agg(F.array_sort(F.collect_list(record)).alias("records"))
    lines = F.transform("records", lambda r, i: F.concat(i.cast("string"), F.lit(","), r["line"], F.lit("\n")))
    header = F.lit(",".join(["", *CARD_FIELDS]) + "\n")
    numbers = number_rows(cards.select("batch_id").distinct(), ["batch_id"], "number", first_number - 1)
    return runs.join(numbers, "batch_id").select(
        "batch_id", format_file_name("postings_list", "number", ".csv").alias("file_name"),
        F.size("records").cast("bigint").alias("cards"), F.concat(header, F.array_join(lines, "")).alias("csv_text"),
    )


def write_run_files(files: DataFrame, folder: str) -> None:
    """Write each ``csv_text`` to ``folder`` under its ``file_name``; a file that exists is an error.

    Spark writes the files side by side, and each is then given its name, many at a time.
    """
    spark = files.sparkSession
    work = f"{folder}/_unnamed"
    # The writer ends each text with the line break that is taken off here.
    text = F.expr("substring(csv_text, 1, length(csv_text) - 1)").alias("value")
    session.write_folders(files.select("file_name", text), work, ["file_name"], "text")

    def give_name(name: str) -> None:
        part = next(f for f in session.list_files(spark, f"{work}/{name}") if f.startswith("part-"))
        target = f"{folder}/{name.partition('=')[2]}"
        if session.exists(spark, target):
            raise FileExistsError(target)
        session.move(spark, f"{work}/{name}/{part}", target)

    with ThreadPoolExecutor(NAMED_AT_ONCE) as pool:
        for _ in pool.map(give_name, session.list_dirs(spark, work)):
            pass
    session.delete(spark, work)
