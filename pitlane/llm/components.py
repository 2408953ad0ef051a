"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every node of ``edges`` (a, b): rows (node, component).

    Each round hangs every node under its smallest neighbour and keeps only the edges
    between different parents, so at least half the nodes with edges go per round.  Nodes
    without an edge to another node are not returned.
    """
    left = staged(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .filter("a < b").distinct(), "edges")
    labels = None
    while not left.isEmpty():
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = staged(both.groupBy(F.col("a").alias("node")).agg(
            F.least("node", F.min("b")).alias("parent")), "parents")
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component"))
        else:
            labels = staged(labels.join(
                parents.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")), "labels")
        up_a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        up_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        left = staged(left.join(up_a, "a").join(up_b, "b").filter("pa <> pb").select(
            F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "edges")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
