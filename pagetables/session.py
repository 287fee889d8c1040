"""Shared storage locations and small file-system helpers.

Jobs that write intermediate or output datasets put them under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session without
that setting gets a private temporary folder, so tests and single-machine runs
work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a local session without CHECKPOINT_CONF keeps its private folder.
# CHECKPOINT_CONF itself is a core setting that cannot change at runtime.
LOCAL_ROOT_CONF = "spark.pagetables.localRoot"
# For jobs with large shuffles and long texts: shuffle files go once their query is done,
# and Python gets fewer rows at a time.
LEAN = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = spark.conf.get(LOCAL_ROOT_CONF, None)
        if not root:
            root = tempfile.mkdtemp(prefix="pagetables-")
            spark.conf.set(LOCAL_ROOT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job."""
    return f"{shared_root(spark)}/pagetables-runs/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files under a folder."""
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the target must not exist."""
    fs, hpath = _fs(spark, source)
    _, to = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(hpath, to):
        raise OSError(f"could not move {source} to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder.  Callers pass only what they wrote themselves."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries that are built and run inside."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_folders(df: DataFrame, path: str, by: list[str], fmt: str = "parquet", **options: str) -> None:
    """Write one folder for each value of ``by[0]``, with one for each value of further columns inside.

    Creating a file takes longer than writing a few rows to it.  So the values of
    the last column are dealt over as many tasks as a shuffle has, not over as few as their bytes would fill.  A value with
    a large share of the rows is still split.  Tasks put their files in place themselves,
    which nobody sees before the whole write is done, if ``path`` is new or its
    partitions are overwritten dynamically.
    """
    with settings(df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        (
            df.hint("rebalance", by[-1]).write.mode("overwrite" if options else "errorifexists").format(fmt).partitionBy(*by)
            .options(**{"mapreduce.fileoutputcommitter.algorithm.version": "2"}, **options).save(path)
        )


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that its lineage ends there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_stamps(spark: SparkSession, path: str) -> list[str]:
    """Name, length and time of every file under ``path``; none when it does not exist."""
    fs, hpath = _fs(spark, path)
    found, files = [], fs.listFiles(hpath, True) if fs.exists(hpath) else None
    while files and files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()] if fs.exists(hpath) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all."""
    folder, name = path.rsplit("/", 1)
    unfinished = f"{folder}/_{name}-{uuid.uuid4().hex[:12]}"
    fs, hpath = _fs(spark, unfinished)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()
    move(spark, unfinished, path)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parents)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def spark_checkpoint(df):
    """Materialize ``df`` in the checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
