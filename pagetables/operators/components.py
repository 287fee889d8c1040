"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.session import spark_checkpoint


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes that have links.

    Alternates two steps that replace links by links to a smaller node: each
    node ties its larger neighbours to its smallest one, then its smaller
    neighbours and itself.  In the end every node is tied to its component's
    smallest only.  The number of rounds grows with the logarithm of the longest path.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    edges = spark_checkpoint(edges)
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smaller = F.count_if(F.col("other") < F.col("node"))
        smallest = spark_checkpoint(both.groupBy("node").agg(
            F.least(F.min("other"), F.col("node")).alias("least"),
            ((smaller > 0) & (F.count("*") > 1)).alias("unsettled"),
        ))
        if smallest.where("unsettled").isEmpty():
            return smallest.select("node", F.col("least").alias("component"))
        large = (
            both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).where("high <> low").distinct()
        )
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = spark_checkpoint(small.union(smallest).where("high <> low").distinct())
