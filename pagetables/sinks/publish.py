"""Publishing outputs under fixed names.

The publish location comes from configuration (``spark.pagetables.publish.root``,
any Hadoop-compatible URI); storage credentials come from the Hadoop settings of
the session, never from code.

A publication is a small file that names the folders with its data, so data that a job
has written already is published without a copy.  The newest file under a name counts.
Nothing is moved or replaced: whoever opened an earlier publication can read on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagetables import session

PUBLISH_CONF = "spark.pagetables.publish.root"


def publish_root(spark: SparkSession) -> str:
    """The configured publish location, or a folder under the shared root."""
    root = spark.conf.get(PUBLISH_CONF, None)
    if not root:
        root = f"{session.shared_root(spark)}/published"
        spark.conf.set(PUBLISH_CONF, root)
    return root.rstrip("/")


def publish_folders(spark: SparkSession, folders: list[str], name: str, root: str | None = None) -> None:
    """Publish the data in ``folders`` under ``name``, instead of what was there before."""
    base = f"{(root or publish_root(spark)).rstrip('/')}/{name}"
    number = max([0, *(int(f) for f in session.list_files(spark, base) if f.isdigit())]) + 1
    session.write_text(spark, f"{base}/{number:08d}", "\n".join(folders))


def publish_table(df: DataFrame, name: str, root: str | None = None) -> str:
    """Write ``df``, publish it under ``name`` and return the folder with its data."""
    spark = df.sparkSession
    folder = f"{(root or publish_root(spark)).rstrip('/')}/_data/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    publish_folders(spark, [folder], name, root)
    return folder


def fetch_published(
    spark: SparkSession, name: str, schema: T.StructType, root: str | None = None
) -> DataFrame:
    """The most recent publication of ``name``."""
    base = f"{(root or publish_root(spark)).rstrip('/')}/{name}"
    found = [f for f in session.list_files(spark, base) if f.isdigit()]
    if not found:
        raise FileNotFoundError(f"nothing published as {name!r}")
    folders = session.read_text(spark, f"{base}/{max(found)}").split("\n")
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)
