"""Saved listing CSV files: whole-file reads and record parsing.

A folder of run files is read with ``spark.read.text(wholetext=True)``, one row
per file, and each file's text is split into records in an Arrow batch.  The
legacy dialect (doubled quotes, quoted line breaks, CRLF, byte-order marks and
cut-off last lines) is handled there exactly; Spark's CSV reader would keep a
cut-off record and read quoted empty fields as ``''``.
"""

from __future__ import annotations

from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions import csvtext
from pagetables.functions.paths import extract_file_number, file_name
from pagetables.operators.arrow import map_pieces, spread
from pagetables.schemas import CARD_FIELDS, LISTING_COLUMNS

# Run files are named postings_list<N>.csv; N is the run number.
RUN_FILE_PATTERN = r"^postings_list[0-9]+\.csv$"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file_path`` and its whole text."""
    return (
        spark.read.text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("csv_text"))
    )


_BITS = {"int": 32, "bigint": 64}


# Records of a file that are Python objects at a time.
PART_RECORDS = 10_000


def _record_parts(batch, fields, index_name, types):
    """The records of one file, in parts of bounded size."""
    (path,), (text,) = batch.column("file_path").to_pylist(), batch.column("csv_text").to_pylist()
    records = enumerate(csvtext.each_record(text))
    while part := list(islice(records, PART_RECORDS)):
        out = {"file_path": [], "rec": [], index_name: []}
        out.update({f: [] for f in fields})
        for rec, values in part:
            out["file_path"].append(path)
            out["rec"].append(rec)
            out[index_name].append(csvtext.to_int(values[0]) if values else None)
            for j, f in enumerate(fields, start=1):
                value = values[j] if j < len(values) else None
                if types[f] != "string":
                    value = csvtext.to_int(value, _BITS[types[f]])
                out[f].append(value)
        yield out


def scan_listing_csv(
    files: DataFrame,
    fields: list[str] = CARD_FIELDS,
    types: dict[str, str] | None = None,
    index_name: str = "pos",
) -> DataFrame:
    """Parse ``(file_path, csv_text)`` rows into one row per complete record.

    Columns: ``file_path``, ``rec`` (0-based place among the file's records),
    ``index_name`` (the unnamed first field as an integer) and ``fields`` in
    header order.  Empty fields are null; ``'NA'`` stays text.
    """
    types = {f: (types or {}).get(f, "string") for f in fields}
    ddl = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType()}
    schema = T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("rec", T.IntegerType()),
            T.StructField(index_name, T.IntegerType()),
        ]
        + [T.StructField(f, ddl[types[f]]) for f in fields]
    )
    source = spread(files.select("file_path", "csv_text"))
    fn = partial(_record_parts, fields=list(fields), index_name=index_name, types=types)
    return map_pieces(source, fn, schema, slice_rows=1)


def scan_batch_folder(files: DataFrame) -> DataFrame:
    """Every run file of the listing folder as one table, duplicates kept.

    Only files named ``postings_list<N>.csv`` count; ``batch_id`` is N (digits
    in folder names never count), ``page_id`` 0 and ``pos`` the row index.
    """
    runs = files.where(file_name("file_path").rlike(RUN_FILE_PATTERN))
    rows = scan_listing_csv(runs)
    return rows.select(
        "file_path",
        extract_file_number("file_path").alias("batch_id"),
        F.lit(0).cast("bigint").alias("page_id"),
        "pos",
        *CARD_FIELDS,
    )


def legacy_history_rows(files: DataFrame, path: str) -> DataFrame:
    """The legacy merged listing file as run 0: ``pos`` is the record's place in
    the file, because the stored index repeats."""
    rows = scan_listing_csv(files.where(F.col("file_path") == path))
    return rows.select(
        F.lit(0).cast("bigint").alias("batch_id"),
        F.lit(0).cast("bigint").alias("page_id"),
        F.col("rec").alias("pos"),
        *CARD_FIELDS,
    ).select(*LISTING_COLUMNS)
