"""Exact similarity join of sets: all pairs with a Jaccard similarity of at least a threshold.

Elements are sorted by how many sets hold them, rarest first.  Two similar sets share
one of their first few elements in that order, so only sets that meet there are compared,
and only if their sizes and the places where they meet allow enough common elements.

A large family of nearly equal sets meets in many elements.  Each set is first compared
with one set of every family it meets, which joins most of the family in a number of
comparisons that grows with its size.  Only sets that are still apart are compared after
that.  Each comparison belongs to one element and one pair, so Spark can split those of a
frequent element over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.operators.components import connected_components
from pagetables.session import new_run_dir, written


def _prefixes(sets: DataFrame, similar: float) -> DataFrame:
    """The first elements of each set, rarest first, with their places and the set's size."""
    each = sets.select("set_id", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    held = each.groupBy("element").agg(F.count("*").alias("holders"))
    ranked = each.join(held, "element").groupBy("set_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("holders", "element"))).alias("ranked")
    )
    length = F.col("size") - F.ceil(F.col("size") * similar - 1e-9).cast("int") + 1
    return ranked.select("set_id", "size", F.posexplode(F.slice("ranked", F.lit(1), length)).alias("place", "_e")).select(
        "set_id", "size", "place", "_e.element"
    )


def _can_be_similar(similar: float) -> Column:
    """Whether two sets that meet at these places can still share enough elements."""
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return rest >= similar / (1 + similar) * (F.col("a.size") + F.col("b.size")) - 1e-9


def _linked(pairs: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """The pairs that are similar enough."""
    left, right = sets.toDF("a", "_left"), sets.toDF("b", "_right")
    both = F.size(F.array_intersect("_left", "_right"))
    either = F.size("_left") + F.size("_right") - both
    return pairs.distinct().join(left, "a").join(right, "b").where(both >= similar * either - 1e-9).select("a", "b")


def similar_groups(sets: DataFrame, similar: float = 0.8) -> DataFrame:
    """``node`` and ``component`` for every set that is similar to another one.

    ``sets`` has the columns ``set_id`` (unique) and ``elements`` (distinct values of one
    array).  Sets are in one component, named by its smallest id, when they are similar
    or a chain of similar sets connects them.  Empty sets are similar to none.
    """
    folder = new_run_dir(sets.sparkSession, "similar-sets")
    sets = written(sets.select("set_id", "elements"), f"{folder}/sets")
    prefixes = written(_prefixes(sets, similar), f"{folder}/prefixes")

    family = prefixes.groupBy("element").agg(F.min_by(F.struct("set_id", "size", "place"), "set_id").alias("b"))
    near = prefixes.select("element", F.struct("set_id", "size", "place").alias("a")).join(family, "element")
    near = near.where("a.set_id <> b.set_id").where(_can_be_similar(similar))
    first = written(_linked(near.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")), sets, similar), f"{folder}/first")
    joined = connected_components(first)

    named = prefixes.join(joined, prefixes["set_id"] == joined["node"], "left").withColumn("own", F.coalesce("component", "set_id"))
    side = named.select("element", F.struct("set_id", "size", "place", "own").alias("side"))
    apart = (
        side.withColumnRenamed("side", "a").join(side.withColumnRenamed("side", "b"), "element")
        .where("a.set_id < b.set_id and a.own <> b.own").where(_can_be_similar(similar))
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    )
    return connected_components(first.union(_linked(apart, sets, similar)))
