"""The manifest against a tree that is built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pagetables.llm import merkle


def plain_tree(nodes):
    """The levels of a tree, from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def neighbours(levels, at):
    for nodes in levels[:-1]:
        yield from nodes[at ^ 1 : (at ^ 1) + 1]
        at //= 2


def leaf(row):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row).encode()).hexdigest()


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_equals_plain_tree(spark, levels):
    langs = [None, "a", *["b"] * 2, *["z"] * 21, *["ü"] * 3]
    rows = [(i * 7 % 101, lang, None if i == 3 else f"text é {i}", i) for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, node long")
    changed = F.when(F.col("node") % 4 == 1, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = {r.doc_id: r for r in merkle.verify_rows(table, ["doc_id", "lang", "text"], {"text": changed}, levels=levels).collect()}

    groups = {lang: plain_tree([leaf(r[:3]) for r in sorted(rows) if r[1] == lang]) for lang in dict.fromkeys(langs)}
    top = plain_tree([g[-1][0] for g in groups.values()])
    assert len(found) == len(rows)
    for row in rows:
        own, tree = found[row[0]], groups[row[1]]
        at = tree[0].index(leaf(row[:3]))
        assert (own.leaf, own.subroot, own.root) == (tree[0][at], tree[-1][0], top[-1][0])
        assert own.path == [*neighbours(tree, at), *neighbours(top, list(groups).index(row[1]))]
        same = row[3] % 4 != 1 or row[2] is None
        assert own.verified == same and (own.folded_root == own.root) == same


def test_one_row_and_none(documents):
    one = merkle.verify_rows(documents(["x"]), ["doc_id", "text"]).first()
    assert one.leaf == one.subroot == one.root == leaf((0, "x")) and one.path == [] and one.verified
    assert merkle.verify_rows(documents([]), ["doc_id"]).count() == 0
    twice = merkle.verify_rows(documents(["x", "y", "x"], [4, 4, 4]), ["doc_id", "text"]).collect()
    assert len(twice) == 3 and all(r.verified for r in twice)
