"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    ``links`` has pairs of integer nodes, ``a`` and ``b``; rows with a null or
    with equal ends are ignored, so lone nodes are not returned. Each round
    ties all neighbours of a node to the smallest of them, first the larger
    neighbours, then the smaller ones, which at least halves long chains. The
    rounds end when every link leads straight to a component's smallest node.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _tied(both, F.col("b") > F.col("a"))
        edges = stored(_tied(edges, F.lit(True)))
        # A finished forest is made of stars: no node has both a smaller and a larger neighbour.
        if edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty() and edges.count() == edges.select("a").distinct().count():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _tied(edges: DataFrame, moved: F.Column) -> DataFrame:
    """Each node's neighbours that ``moved`` picks, tied to the smallest among
    the node and its neighbours; the node itself is tied to it too."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    # Another key than the grouping's lets Spark shuffle for the join itself, and so split nodes with very many neighbours.
    key = F.bitwise_not("a").alias("key")
    tied = edges.where(moved).select(key, F.col("b").alias("node")).join(least.select(key, "least"), "key").select(F.col("node").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return tied.union(own).where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
