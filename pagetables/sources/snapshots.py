"""Versioned datasets: every write is a new, complete version directory.

A version is ``{root}/v=<n>`` (zero-padded).  Spark writes ``_SUCCESS`` only
after all files of a job are committed, so a version without it is an
unfinished write and readers skip it.  Writers never write into a version that
exists, so a job can read the newest version and write the next one safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagetables import session

_PREFIX = "v="


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:06d}"


def versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """``(version, complete)`` for every version folder, ascending."""
    found = []
    for name in session.list_dirs(spark, root):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            v = int(name[len(_PREFIX):])
            found.append((v, session.exists(spark, version_path(root, v) + "/_SUCCESS")))
    return sorted(found)


def latest_complete(spark: SparkSession, root: str) -> int | None:
    """Newest version whose write finished, or ``None``."""
    done = [v for v, complete in versions(spark, root) if complete]
    return done[-1] if done else None


def next_version(spark: SparkSession, root: str) -> int:
    """The number after every existing version, finished or not."""
    existing = versions(spark, root)
    return existing[-1][0] + 1 if existing else 1


def write_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as a new version (the next number unless given) and return it."""
    if version is None:
        version = next_version(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(version_path(root, version))
    return version


def read_version(spark: SparkSession, root: str, version: int, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The newest complete version, or ``None`` when there is none."""
    v = latest_complete(spark, root)
    return None if v is None else read_version(spark, root, v, schema)


class RecentVersions:
    """Versions that one run writes to a folder of its own, of which it keeps the newest."""

    def __init__(self, spark: SparkSession, label: str, keep: int):
        self.spark, self.keep = spark, keep
        self.root = session.new_run_dir(spark, label)

    def complete(self) -> list[tuple[int, bool]]:
        """Every complete version, and whether it is among the newest to keep."""
        done = [v for v, complete in versions(self.spark, self.root) if complete]
        return [(v, v in done[-self.keep :]) for v in done]

    def clean(self) -> None:
        """Remove the complete versions that are not kept.

        Unfinished versions stay, as they may still be written.
        """
        for version, kept in self.complete():
            if not kept:
                session.delete(self.spark, version_path(self.root, version))
