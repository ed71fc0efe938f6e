"""Connected components of a link table, by repeated joins.

Every node points to the smallest neighbour it knows of; pointers are then
followed two steps at a time. Links inside a found component drop out, so the
tables shrink with every pass, and a chain of any length takes few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node that can be reached.
    Links from a node to itself, repeated links and both directions are fine.
    """
    edges = links.select("a", "b").where("a <> b").distinct().checkpoint()
    both = edges.union(edges.select("b", "a"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")) \
        .select("node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        # Follow pointers until each node names the root of its tree.
        while True:
            up = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
            followed = labels.join(up, "component").select("node", F.col("root").alias("component"),
                                                           (F.col("root") != F.col("component")).alias("moved"))
            followed = followed.checkpoint()
            moved = followed.where("moved").limit(1).count()
            labels = followed.select("node", "component")
            if not moved:
                break
        # Links between different trees hang the higher root under the lowest root it is linked to.
        left = labels.select(F.col("node").alias("a"), F.col("component").alias("x"))
        right = labels.select(F.col("node").alias("b"), F.col("component").alias("y"))
        between = edges.join(left, "a").join(right, "b").where("x <> y").select("a", "b", "x", "y").checkpoint()
        if not between.limit(1).count():
            return labels
        edges = between.select("a", "b")
        lower = between.select(F.greatest("x", "y").alias("component"), F.least("x", "y").alias("low")) \
            .groupBy("component").agg(F.min("low").alias("low"))
        labels = labels.join(lower, "component", "left") \
            .select("node", F.coalesce("low", "component").alias("component")).checkpoint()
