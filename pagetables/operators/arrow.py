"""Running per-row Python helpers over Arrow batches.

Pages and CSV files are parsed in Python because Spark has no parser for them.
The helpers run inside ``mapInArrow``: each task receives Arrow record batches,
parses every row once and returns Arrow batches, so no row-at-a-time UDF is
involved and Catalyst can never evaluate a parse twice.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application)."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    base = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="pagetables-code-"), "pagetables.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, base))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def arrow_type(dt: T.DataType) -> pa.DataType:
    """Arrow type matching a Spark type, for the types extraction returns."""
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(arrow_type(dt.keyType), arrow_type(dt.valueType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"no Arrow mapping for {dt}")


def arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in schema.fields])


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows over all cores before they are parsed.

    Pages compress so well that thousands of them fill one row group of a Parquet
    file, which a single task reads, while Spark's other splits of that file stay empty.
    Parsing a page takes far longer than shuffling it.  All columns are hashed, so rows
    with equal or missing ids spread as well.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(df.rdd.getNumPartitions(), cores), *df.columns)


# Input rows handed to the helper at a time; bounds the Python objects alive
# for one slice of pages whatever Arrow batch size the session uses.
SLICE_ROWS = 64


def map_rows(df: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """Apply ``fn(batch) -> dict of columns`` to every Arrow batch of ``df``,
    one slice of at most ``SLICE_ROWS`` input rows at a time."""
    return map_pieces(df, lambda piece: [fn(piece)], schema, SLICE_ROWS)


def map_pieces(df: DataFrame, fn, schema: T.StructType, slice_rows: int) -> DataFrame:
    """Like :func:`map_rows` for an ``fn`` that yields its result in several parts."""
    ship_package(df.sparkSession)
    target = arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                for part in fn(batch.slice(start, slice_rows)):
                    yield pa.RecordBatch.from_pydict(part, schema=target)

    return df.mapInArrow(run, schema)
