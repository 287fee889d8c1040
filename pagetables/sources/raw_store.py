"""The store of captured postings.

A store is a set of immutable Parquet locations plus one folder that new
captures are appended to.  Appends add files and never touch existing ones;
reading the store reads every location with the declared schema, and a store
with no files yet reads as an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pagetables import session
from pagetables.schemas import RAW_POSTINGS


@dataclass
class RawStore:
    """``base`` locations are read only; captures go to ``append_dir`` (none
    for a store that is only read)."""

    append_dir: str | None = None
    base: list[str] = field(default_factory=list)

    def locations(self, spark: SparkSession) -> list[str]:
        paths = [p for p in self.base if session.exists(spark, p)]
        if self.append_dir and session.exists(spark, self.append_dir):
            paths.append(self.append_dir)
        return paths

    def read(self, spark: SparkSession) -> DataFrame:
        """Every stored row, retries included, with the declared columns."""
        paths = self.locations(spark)
        if not paths:
            return spark.createDataFrame([], RAW_POSTINGS)
        return spark.read.schema(RAW_POSTINGS).option("recursiveFileLookup", "true").parquet(*paths)

    def _target(self) -> str:
        if not self.append_dir:
            raise ValueError("this store is read only")
        return self.append_dir

    def append(self, rows: DataFrame) -> None:
        """Append rows (store columns, by name) as new files."""
        self._target()
        rows.select(*RAW_POSTINGS.fieldNames()).write.mode("append").parquet(self.append_dir)

    def put(self, rows: DataFrame, part: str) -> None:
        """Store rows as the named part of the store; writing the same part
        again replaces it, so a replayed step cannot add its rows twice."""
        target = f"{self._target()}/{part}"
        rows.select(*RAW_POSTINGS.fieldNames()).write.mode("overwrite").parquet(target)

    def compact(self, spark: SparkSession, target: str, file_bytes: int = 256 << 20) -> DataFrame:
        """Rewrite the whole store, without deduplication, as a few large files
        (about ``file_bytes`` each) in a new location, and read it back.

        The size is that of the stored files; hashing on ``capture_id`` spreads rows evenly and deterministically, without a sort of the HTML.
        """
        rows = self.read(spark)
        stored = sum(session.stored_bytes(spark, path) for path in self.locations(spark))
        n = max(1, -(-stored // file_bytes))
        rows.repartition(n, "capture_id").write.mode("errorifexists").parquet(target)
        return spark.read.schema(RAW_POSTINGS).parquet(target)
