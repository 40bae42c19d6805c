"""Connected components of a graph given as edges, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflux.llm.common import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    # Hot nodes have one row in ``smallest``; their edges can be split over tasks.
    linked = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.col("low").alias("b"))
    return linked.unionByName(own).where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) of every node with an edge.

    ``edges`` has the integer columns ``a`` and ``b``.  Every round links nodes
    to the smallest neighbour, so distances to the root shrink by half or more; it ends
    when each node has one edge, to its root.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while True:
        # All are stars around their smallest node once no node has two edges down or one down and one up.
        down = now.groupBy("a").agg(F.count("*").alias("n"))
        chained = now.join(down.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        if not chained and not down.where("n > 1").limit(1).count():
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        now = stored(_to_smallest(now), "components")
