"""SimHash fingerprints, and groups of texts whose fingerprints differ in few bits.

Linked fingerprints are found by multi-index hashing.  Two that differ in at most
three bits differ in at most one bit of one of their halves.  So each half is looked
up with every value that is at most one bit away, and the whole distance is checked
where a half is met.  A half has 32 bits, so few unrelated texts meet.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.batches import text_column
from pagetables.operators.components import connected_components
from pagetables.session import new_run_dir, written

SHINGLE = 3
DIFFERENT = 3
_HALF = 32
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """Each bit is 1 if it is set in over half the hashes of the text's shingles.

    Repeated shingles count each time.  A text of fewer words is one shingle, and
    one without words has the fingerprint 0.
    """
    words = _WORD.findall((text or "").encode().translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(size, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
    held = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8)
        held += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * held > len(hashes)).tobytes())


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _halves() -> Column:
    """Both halves of a fingerprint, told apart by the bit above them."""
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << _HALF) - 1))
    return F.array(low, F.shiftrightunsigned("fingerprint", _HALF).bitwiseOR(F.lit(1 << _HALF)))


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct ``fingerprint`` values that differ in at most three bits.

    Some pairs are returned twice.
    """
    ball = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit) for bit in range(_HALF)])
    own = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(_halves()).alias("half"))
    tried = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(_halves()).alias("value")).select(
        "a", F.explode(F.transform(ball, lambda bit: F.col("value").bitwiseXOR(bit))).alias("half")
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return tried.join(own, "half").where(F.col("a") < F.col("b")).where(distance <= DIFFERENT).select("a", "b")


def fingerprint_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among all documents that are linked to this
    one, directly or through others.  Null texts and texts without words have the
    fingerprint 0, which is linked like any other.  Equal fingerprints are one node of
    the search, however many documents have them.
    """
    spark = documents.sparkSession
    make = lambda: lambda texts: [_signed(fingerprint(t)) for t in texts]
    found = text_column(spark, text, make, T.LongType())
    rows = written(
        documents.select(F.col(doc_id).alias("doc_id"), found.alias("fingerprint")), new_run_dir(spark, "fingerprints")
    )
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    classes = connected_components(near_fingerprints(nodes)).withColumnRenamed("node", "fingerprint")
    named = nodes.join(classes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
