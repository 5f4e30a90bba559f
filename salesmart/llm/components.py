"""Connected components of large graphs by alternating star operations.

Edges are rewired until every component is a star around its smallest node. A large star links
each node's larger neighbours to its smallest neighbour; a small star links the smaller ones.
Both keep components intact, and they need few rounds even for long chains. A node with very
many neighbours never has to meet them in one task: only its smallest neighbour is looked up,
by an aggregation that combines early and a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    both = edges.select("a", "b")
    if larger:
        both = both.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # For a small star, "a" is the larger end, so that its neighbours "b" are all smaller.
    least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
    hub = F.least("of", "low")
    linked = both.join(least, F.col("a") == F.col("of"))
    moved = linked.where(F.col("b") > F.col("of")) if larger else linked
    rewired = moved.select(F.col("b").alias("a"), hub.alias("b"))
    if not larger:
        rewired = rewired.union(least.select(F.col("of").alias("a"), F.col("low").alias("b")))
    return rewired.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node reachable) for each linked node.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and loops do not matter. Nodes
    without an edge to another node are not returned.
    """
    stars = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "component-edges",
    )
    while True:
        stars = stored(_star(_star(stars, larger=True), larger=False), "component-edges")
        # Every component is a star once no node is linked both ways or to two hubs.
        hubs = stars.select(F.col("b").alias("hub")).distinct()
        nested = stars.join(hubs, F.col("a") == F.col("hub"), "left_semi").limit(1).count()
        if not nested and stars.count() == stars.select("a").distinct().count():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
