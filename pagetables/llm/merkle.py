"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves, sorted within groups.  Every two neighbouring nodes become one by
hashing them together, up to the group's root; the groups' roots are joined alike.

The tree is built in aligned blocks of leaves.  The roots of the blocks are the leaves
of the tree above, which is built in blocks again, so no task sees more than one
block.  The tree is persistent: a row that was found changed makes a new version, which
copies the nodes above that row and shares all others.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.operators.arrow import arrow_schema, ship_package
from pagetables.operators.numbering import number_rows
from pagetables.session import new_run_dir, written

# Levels of a block: it has up to 1,024 leaves.
BLOCK_LEVELS = 10

_STEP = T.StructType().add("left", T.StringType()).add("right", T.StringType())
_CLIMBED = (
    T.StructType().add("tree", T.LongType()).add("at", T.LongType()).add("n", T.LongType())
    .add("changed", T.StringType()).add("path", T.ArrayType(_STEP)).add("top", T.StringType())
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class Block:
    """A tree over one block of leaves.  All versions share the nodes that they did not copy."""

    def __init__(self, leaves: list[str], levels: int):
        self.levels = [leaves]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, at: int) -> list[dict[str, str | None]]:
        """What stands left or right of the nodes above a leaf; a node without a neighbour has neither."""
        steps = []
        for nodes in self.levels[:-1]:
            right = nodes[at + 1] if at % 2 == 0 and at + 1 < len(nodes) else None
            steps.append({"left": nodes[at - 1] if at % 2 else None, "right": right})
            at //= 2
        return steps

    def version(self, path: list[dict[str, str | None]], leaf: str) -> str:
        """The root of the version with another leaf: only the nodes above it are copied."""
        for step in path:
            leaf = digest(step["left"] or "", leaf, step["right"] or "")
        return leaf


def _climb_block(block: pa.Table, levels: int) -> pa.Table:
    rows = block.sort_by("at").to_pylist()
    tree = Block([r["node"] for r in rows], min(levels, (rows[0]["n"] - 1).bit_length()))
    for i, row in enumerate(rows):
        row["path"], row["top"] = tree.path(i), tree.root
        row["changed"] = row["changed"] and tree.version(row["path"], row["changed"])
    return pa.Table.from_pylist(rows, arrow_schema(_CLIMBED))


def climb(nodes: DataFrame, folder: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The way from each node to the root of its tree.

    ``nodes`` has the columns ``tree``, ``at`` (0, 1, ... in the tree), ``n`` (its number of
    nodes), ``node`` (digest) and ``changed`` (another digest for it, or null).  Adds
    ``path`` (the neighbours, from below) and ``top``, the root; ``changed`` becomes the
    root of the version that has the other digest.
    """
    ship_package(nodes.sparkSession)
    block = F.shiftright("at", levels)
    build = lambda rows: _climb_block(rows, levels)
    blocks = written(nodes.groupBy("tree", block).applyInArrow(build, _CLIMBED), f"{folder}/blocks")
    if blocks.where(F.col("n") > 1 << levels).isEmpty():
        return blocks
    first = blocks.where(F.col("at").bitwiseAND(F.lit((1 << levels) - 1)) == 0)
    above = first.select(
        "tree", block.alias("at"), F.ceil(F.col("n") / (1 << levels)).alias("n"), F.col("top").alias("node"),
        F.lit(None).cast("string").alias("changed"),
    )
    higher = climb(above, f"{folder}/above", levels).select("tree", F.col("at").alias("block"), F.col("path").alias("rest"), F.col("top").alias("root"))
    joined = blocks.withColumn("block", block).join(higher, ["tree", "block"])
    return joined.select(
        "tree", "at", "n", fold("changed", "rest").alias("changed"), F.concat("path", "rest").alias("path"), F.col("root").alias("top")
    )


def fold(node: str, path: str) -> Column:
    """The root that follows from a node and its neighbours."""
    empty = F.lit("")
    return F.aggregate(path, F.col(node), lambda below, step: F.sha2(
        F.concat(F.coalesce(step["left"], empty), below, F.coalesce(step["right"], empty)), 256
    ))


def _leaf(values: list[Column]) -> Column:
    """Each value with its length in bytes before it, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def verify_rows(
    table: DataFrame, columns: list[str], found: dict[str, Column] | None = None, key: str = "doc_id", group: str = "lang",
    levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Check rows against the manifest of ``table``, which covers ``columns``.

    ``found`` gives the values that a copy of the table has in some of the columns.
    Per row: the key, ``leaf``, ``subroot`` (of the rows with its ``group``), ``root``,
    ``path`` (the digests that prove it), ``folded_root`` (what the found row leads to)
    and ``verified``.  Leaves are sorted by the key, groups by their value, null first.
    Rows with equal keys are told apart by their digests.  Blocks have so many ``levels``.
    """
    spark = table.sparkSession
    folder = new_run_dir(spark, "manifest")
    was = _leaf([F.col(c) for c in columns])
    differs = F.lit(False)
    for name, value in (found or {}).items():
        differs |= ~F.col(name).eqNullSafe(value)
    now = F.when(differs, _leaf([(found or {}).get(c, F.col(c)) for c in columns]))
    leaves = written(
        table.select(F.col(key).alias("key"), F.col(group).alias("group"), was.alias("node"), now.alias("changed")), f"{folder}/leaves"
    )
    leaves = number_rows(leaves, ["group", "key", "node"], "number", -1)
    groups = leaves.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("n"))
    groups = written(number_rows(groups, ["tree"], "place", -1), f"{folder}/groups")
    same = leaves["group"].eqNullSafe(groups["group"])
    leaves = written(
        leaves.join(groups, same).select("key", "tree", (F.col("number") - F.col("tree")).alias("at"), "n", "node", "changed"),
        f"{folder}/numbered",
    )
    climbed = climb(leaves, f"{folder}/rows", levels)

    subroots = climbed.where("at = 0").select("tree", F.col("top").alias("node"))
    upper = groups.join(subroots, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("place").alias("at"), groups.select(F.count("*")).scalar().alias("n"),
        "node", F.lit(None).cast("string").alias("changed"),
    )
    upper = climb(upper, f"{folder}/upper", levels).select(F.col("at").alias("place"), F.col("path").alias("rest"), F.col("top").alias("root"))
    upper = written(groups.select("tree", "place").join(upper, "place").drop("place"), f"{folder}/roots")

    proven = leaves.drop("n", "changed").join(climbed.drop("n"), ["tree", "at"]).join(upper, "tree")
    steps = F.transform(F.concat("path", "rest"), lambda s: F.coalesce(s["left"], s["right"]))
    folded = F.coalesce(fold("changed", "rest"), "root")
    return proven.select(
        F.col("key").alias(key), F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.filter(steps, lambda s: s.isNotNull()).alias("path"), folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )
