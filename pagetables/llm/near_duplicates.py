"""Near-duplicate documents by banded DartMinHash signatures.

1. Each text becomes its set of shingles (runs of five words) and a signature.
   Texts with equal sets are one node from here on, however many there are.
2. Nodes whose signatures agree on a whole band share a bucket.  Each is compared
   with the bucket's most central node first, which joins most of a large group of
   copies.  In buckets that still hold several classes, each node is then compared
   with neighbours in the order of the next band, which are all others of a small
   bucket.  Where a large bucket still holds several classes, all its nodes of
   different classes are compared, many at once by products of matrices: the few
   links in a large family of texts from one template are found in no other way.
3. The shingle sets decide whether a pair is linked, and linked nodes form
   classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.batches import text_column
from pagetables.operators.components import connected_components
from pagetables.llm.darts import mix, signatures
from pagetables.llm.words import split_words
from pagetables.session import new_run_dir, spark_checkpoint

SHINGLE = 5
SIMILAR = 0.8
# Two texts with similarity 0.8 share at least one of 32 bands of 4 ranks but
# for one pair in twenty million.
BANDS, RANKS = 32, 4
# Neighbours in a bucket that each node is compared with.  A bucket of up to
# one more is done with that; in a larger one a few join most classes.
NEIGHBOURS, FEW = 12, 3
# Two bits of each of the 128 ranks are compared before the sets are fetched.  With
# similarity 0.8, more than 37 of them differ for one pair in twenty thousand.
DIFFERENT = 37
# A large bucket is cut into blocks of about so many shingles, and a task compares two
# blocks, so many texts of each and so many different shingles at a time.
BLOCK, TILE, COLUMNS = 1 << 22, 1024, 4096

SKETCH = (
    T.StructType().add("node", T.LongType()).add("shingles", T.ArrayType(T.IntegerType()))
    .add("bands", T.ArrayType(T.LongType())).add("bits", T.ArrayType(T.LongType()))
)


def shingle_sets(texts: list[str | None], size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text as hashes; a shorter text is one shingle."""
    words, counts = [], []
    for text in texts:
        own = split_words(text)
        words += own
        words += [b""] * (size - 1)
        counts.append(len(own))
    hashes = pd.util.hash_array(np.array([*words, None], object)[:-1], categorize=False)
    runs = hashes[: max(len(hashes) - size + 1, 0)]
    for i in range(1, size):
        runs = mix(runs) + hashes[i : i + len(runs)]
    begins = np.cumsum([0, *(n + size - 1 for n in counts)])
    return [np.unique(runs[b : b + (max(n - size + 1, 1) if n else 0)]) for b, n in zip(begins, counts)]


def sketch_texts(texts: list[str | None]) -> dict[str, list]:
    """Node, shingles and bands of each text; a text without words has no bands."""
    sets = shingle_sets(texts)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    ranks = signatures(np.concatenate([np.zeros(0, np.uint64), *sets]), owners, len(sets), BANDS * RANKS)
    ranks = ranks.view(np.uint64).reshape(len(sets), BANDS, RANKS)
    bands = ranks[:, :, 0]
    for i in range(1, RANKS):
        bands = mix(bands) + ranks[:, :, i]
    pairs_of_bits = (mix(ranks) & np.uint64(3)).reshape(len(sets), 4, 32)
    bits = (pairs_of_bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
    return {
        "node": [int(mix(s).sum().astype(np.int64)) if len(s) else None for s in sets],
        "shingles": [s.astype(np.uint32).view(np.int32) for s in sets],
        "bands": [b if len(s) else [] for b, s in zip(bands.view(np.int64), sets)],
        "bits": list(bits.view(np.int64)),
    }


_BUCKET = ["band", "key"]
_MEMBER = ["node", "class", "bits"]


def _different(a: str, b: str) -> Column:
    """How many of the ranks' pairs of bits differ."""
    def count(i: int) -> Column:
        bits = F.get(a, i).bitwiseXOR(F.get(b, i))
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    return count(0) + count(1) + count(2) + count(3)


def _to_compare(members: DataFrame, other: str) -> DataFrame:
    """Distinct pairs ``a < b`` of a node and another one (node and class) of another class."""
    return (
        members.where(f"{other}.class <> class").where(_different("bits", f"{other}.bits") <= DIFFERENT)
        .select(F.least("node", f"{other}.node").alias("a"), F.greatest("node", f"{other}.node").alias("b")).distinct()
    )


def _with_central(members: DataFrame) -> DataFrame:
    """Pairs of each member with the one of its bucket that shares buckets with most others."""
    central = members.groupBy(*_BUCKET).agg(F.max_by(F.struct(*_MEMBER), F.struct("met", "node")).alias("other"))
    return _to_compare(members.join(central, _BUCKET), "other")


def _with_neighbours(members: DataFrame) -> DataFrame:
    """Pairs of each member with the ones before it in its bucket."""
    order = Window.partitionBy(*_BUCKET).orderBy("next", "node")
    before = F.array(*[F.lag(F.struct(*_MEMBER), i).over(order) for i in range(1, NEIGHBOURS + 1)])
    many = F.when(F.col("size") > NEIGHBOURS + 1, FEW).otherwise(NEIGHBOURS)
    near = members.select(*_MEMBER, F.slice(before, F.lit(1), many).alias("others"))
    return _to_compare(near.select(*_MEMBER, F.explode("others").alias("other")), "other")


def _still_open(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with their class and the bucket's count of shingles."""
    named = members.drop("class", "total").join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    several = named.groupBy(*_BUCKET).agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.sum("length").alias("total")
    ).where("low <> high").drop("low", "high")
    return spark_checkpoint(named.drop("component").join(several, _BUCKET))


def _linked(pairs: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of at least ``similar``."""
    left, right = sets.toDF("a", "_left"), sets.toDF("b", "_right")
    both = F.size(F.array_intersect("_left", "_right"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(both >= similar * (F.size("_left") + F.size("_right") - both)).select("a", "b")
    )


def _shared(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], kinds: int) -> np.ndarray:
    """How many shingles each text of one tile shares with each of another.

    A tile is the number of a text and of a shingle (below ``kinds``) for each shingle in it.
    """
    in_both = np.zeros((2, kinds), bool)
    in_both[0, left[1]] = in_both[1, right[1]] = True
    in_both = in_both.all(axis=0)
    column = np.cumsum(in_both) - 1
    counts = np.zeros((TILE, TILE), np.float32)
    for start in range(0, int(in_both.sum()), COLUMNS):
        sides = []
        for text, shingle in (left, right):
            at = column[shingle] - start
            held = in_both[shingle] & (at >= 0) & (at < COLUMNS)
            side = np.zeros((TILE, min(COLUMNS, column[-1] + 1 - start)), np.float32)
            side[text[held], at[held]] = 1
            sides.append(side)
        counts += sides[0] @ sides[1].T
    return counts


def uniting_links(classes: np.ndarray, blocks: np.ndarray, shingles: pa.Array, similar: float) -> list[tuple[int, int]]:
    """Pairs of classes that unite all classes with linked texts.

    Each text of the lower block is compared with each of the higher one, or, when
    there is one block only, with each other text of it.
    """
    order = np.lexsort((classes, blocks))
    classes, blocks, shingles = classes[order], blocks[order], shingles.take(pa.array(order))
    sizes = pc.list_value_length(shingles).to_numpy()
    _, kind, times = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    repeated = times > 1
    number, ends = np.cumsum(repeated) - 1, np.cumsum([0, *sizes])

    def tile(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        text, own = np.repeat(np.arange(end - start), sizes[start:end]), kind[ends[start] : ends[end]]
        return text[repeated[own]], number[own[repeated[own]]]

    second = int(np.searchsorted(blocks, blocks[-1]))
    found, now = [], classes.copy()
    for a in range(0, second or len(classes), TILE):
        a_end = min(a + TILE, second or len(classes))
        left = tile(a, a_end)
        for b in range(second or a, len(classes), TILE):
            b_end = min(b + TILE, len(classes))
            if now[a] == now[b] and (now[a:a_end] == now[a]).all() and (now[b:b_end] == now[a]).all():
                continue
            both = _shared(left, tile(b, b_end), int(repeated.sum()))[: a_end - a, : b_end - b]
            linked = both >= similar * (sizes[a:a_end, None] + sizes[None, b:b_end] - both)
            linked &= now[a:a_end, None] != now[None, b:b_end]
            for row in np.flatnonzero(linked.any(axis=1)):
                own = now[a + row]
                others = np.setdiff1d(now[b:b_end][linked[row]], own)
                if len(others):
                    now[np.isin(now, others)] = own
                    found += [(int(own), int(other)) for other in others]
    return found


def _with_all(members: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """Links that unite the classes of each bucket, from all pairs of its members."""
    blocks = F.ceil(F.col("total") / BLOCK)
    placed = members.select(
        "node", "class", *_BUCKET, F.pmod(F.xxhash64("node"), blocks).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"),
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        columns = [group.column(name).to_numpy() for name in ("class", "block")]
        found = uniting_links(*columns, group.column("shingles").chunk(0), similar)
        return pa.table({"a": [a for a, _ in found], "b": [b for _, b in found]}, pa.schema({"a": pa.int64(), "b": pa.int64()}))

    both = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return placed.join(sets, "node").groupBy(*_BUCKET, *both).applyInArrow(compare, "a long, b long")


def near_duplicate_classes(
    documents: DataFrame, similar: float = SIMILAR, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: id, ``text_key`` (hash of the text) and ``class_id``.

    ``class_id`` is the smallest id among all documents that are linked to this
    one, directly or through others.  Two texts are linked when their sets of
    five-word shingles have a Jaccard similarity of at least ``similar``.  Texts
    without words are linked to equal texts only; null texts to none.
    """
    spark = documents.sparkSession
    key = F.xxhash64(text)
    path = new_run_dir(spark, "sketches")
    documents.select(
        F.col(doc_id).alias("doc_id"), F.when(F.col(text).isNotNull(), key).alias("text_key"),
        text_column(spark, text, lambda: sketch_texts, SKETCH).alias("_s"),
    ).select("doc_id", "text_key", F.monotonically_increasing_id().alias("row"), "_s.*").write.parquet(path)
    sketches = spark.read.parquet(path)
    rows = sketches.select("doc_id", "text_key", F.coalesce("node", "text_key").alias("node"))

    # Most bands are in no other node, so only their hashes go through the first shuffle.
    # One row stands for its node from there on.
    met = F.count("*").over(Window.partitionBy(*_BUCKET))
    members = (
        sketches.groupBy("node").agg(F.min("row").alias("row"), F.first("bands").alias("bands"))
        .select("row", F.posexplode("bands").alias("band", "key")).withColumn("size", met).where("size > 1")
    )
    members = spark_checkpoint(members)
    central = members.groupBy("row").agg(F.sum("size").alias("met"))
    nodes = spark_checkpoint(sketches.drop("doc_id", "text_key").join(central, "row"))
    sets = nodes.select("node", "shingles")
    length = F.size("shingles").alias("length")
    following = F.get("bands", (F.col("band") + 1) % BANDS).alias("next")
    members = members.join(nodes.select("row", "node", "bits", "bands", "met", length), "row").select(
        "node", "bits", *_BUCKET, following, "size", "met", "length", F.col("node").alias("class")
    )
    members = spark_checkpoint(members)

    links = spark_checkpoint(_linked(_with_central(members), sets, similar))
    classes = connected_components(links)
    members = _still_open(members, classes)
    near = spark_checkpoint(_linked(_with_neighbours(members), sets, similar))
    if not near.isEmpty():
        classes = connected_components(classes.toDF("a", "b").union(near))
    # All pairs of the small buckets have been compared.
    members = _still_open(members.where(F.col("size") > NEIGHBOURS + 1), classes)
    if not members.isEmpty():
        classes = connected_components(classes.toDF("a", "b").union(_with_all(members, sets, similar)))
    return _with_classes(rows, classes)


def _with_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    smallest = rows.groupBy("node").agg(F.min("doc_id").alias("_least"))
    named = smallest.join(classes, "node", "left").select("node", "_least", F.coalesce("component", "node").alias("_c"))
    least = named.groupBy("_c").agg(F.min("_least").alias("class_id"))
    by_node = named.join(least, "_c").select("node", "class_id")
    return rows.join(by_node, "node", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def without_near_duplicates(
    documents: DataFrame, similar: float = SIMILAR, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One document of each class, the one with the smallest id, all columns kept.

    Of rows that repeat an id and its text, one stays.
    """
    found = near_duplicate_classes(documents, similar, doc_id, text).where("doc_id <=> class_id")
    # One column as the key, so that the texts are shuffled once for both steps.
    row = F.struct(F.col(doc_id).alias("doc_id"), F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias("text_key"))
    kept = found.select(F.struct("doc_id", "text_key").alias("_row")).distinct()
    matched = documents.select(F.struct("*").alias("_document"), row.alias("_row")).join(kept, "_row", "left_semi")
    return matched.dropDuplicates(["_row"]).select("_document.*")
