"""Placing documents into shards of near equal size by longest-processing-time.

Equal texts form a group and stay together.  Groups go, largest first, to the
shard with the least load so far, which a heap holds.  The heap runs on the
driver over a bounded number of units, whatever the number of groups: a group
above a small share of all bytes is a unit of its own, and the others are
hashed into a fixed number of bundles.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.numbering import number_rows
from pagetables.session import spark_checkpoint

# Bytes that a document takes besides its text.
ROW_BYTES = 8
# Bundles for each shard.  A unit is at most about a thousandth of a shard,
# unless it is one larger group; at most twice as many units reach the driver.
UNITS_PER_SHARD = 1000


def longest_first(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Give each unit, largest first, to the least-loaded shard.

    Ties go to the smaller unit name and the smaller shard number.
    """
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, unit in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heap[0]
        placed[unit] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def assign_shards(
    documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: id, ``size``, ``text_crc32``, ``shard`` and ``slot`` in the shard.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``.  Slots count from 0
    without gaps.  A null text counts as an empty one and stays with those.
    Repeated rows each get a slot.
    """
    spark = documents.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("_group"),
    )
    rows = spark_checkpoint(rows)
    groups = spark_checkpoint(rows.groupBy("_group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0

    bundles = shards * UNITS_PER_SHARD
    bundle = F.pmod("_group", F.lit(bundles))
    alone = F.col("size") * bundles > total
    units = (
        groups.groupBy(alone.alias("alone"), F.when(alone, F.col("_group")).otherwise(bundle).alias("unit"))
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    placed = longest_first([(u["size"], (u["alone"], u["unit"])) for u in units], shards)

    def table(which: bool, key: str, shard: str) -> DataFrame:
        found = [(unit, place) for (own, unit), place in placed.items() if own == which]
        return F.broadcast(spark.createDataFrame(found, f"{key} long, {shard} int"))

    sharded = (
        rows.withColumn("_bundle", bundle)
        .join(table(True, "_group", "_own"), "_group", "left")
        .join(table(False, "_bundle", "_shared"), "_bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    )
    numbered = number_rows(sharded, ["shard"], name="_number")
    first = numbered.groupBy("shard").agg(F.min("_number").alias("_first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_number") - F.col("_first")).alias("slot")
    )
