"""Connected components of a graph held as a table of edges.

Every node moves its links towards the smallest node it knows, first those to
larger nodes and then those to smaller ones, until each component is a star
around its smallest node.  That takes about the logarithm of the longest path
in rounds, and a round moves each edge a fixed number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.session import cut_lineage


def with_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the ``smallest`` of each ``node`` and its ``other`` nodes.

    The links are shuffled once, for the minimum and for the join that follows it.
    """
    placed = links.repartition("node")
    smallest = placed.groupBy("node").agg(F.min("other").alias("least"))
    return placed.join(smallest, "node").select("node", "other", F.least("node", "least").alias("smallest"))


def is_star(edges: DataFrame) -> bool:
    """Whether every node points to one other, which points to none."""
    roles = edges.select("node", F.lit(1).alias("points"), F.lit(0).alias("is_pointed_at")).union(
        edges.select("other", F.lit(0), F.lit(1))
    )
    by_node = roles.groupBy("node").agg(F.sum("points").alias("points"), F.max("is_pointed_at").alias("is_pointed_at"))
    return by_node.where("points > 1 OR (points = 1 AND is_pointed_at = 1)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    ``edges`` has columns ``node`` and ``other`` of one sortable type, in either
    direction; edges with a null and loops are passed over.  Without edges the
    result is empty.
    """
    larger_first = edges.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    star = cut_lineage(larger_first.distinct())
    while not is_star(star):
        both = star.union(star.select(F.col("other").alias("node"), F.col("node").alias("other")))
        up = with_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        # Each node and those it points to now point to the smallest of them.
        ends = F.explode(F.array("node", "other"))
        down = with_smallest(up).select(ends.alias("node"), F.col("smallest").alias("other"))
        star = cut_lineage(down.where("node != other").distinct())
    smallest = star.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return star.select("node", F.col("other").alias("component")).union(smallest)
