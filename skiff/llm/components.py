"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.llm.store import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour, or to itself.

    The smallest neighbour comes from an aggregate that combines map-side, and a hub's
    edges are joined with it rather than gathered.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges have ``u > v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node``, ``root``: the smallest node that each node of ``edges`` (u, v) can reach.

    Rounds of large-star and small-star steps move edges towards the smallest members and
    never add any. They end when every node has one edge, which leads to a node without
    one: a forest of stars.
    Nodes without an edge are not returned. Nulls and loops are ignored.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        parents = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
        unsettled = (
            parents.where("n > 1").select("u")
            .union(edges.select(F.col("v").alias("u")).join(parents.select("u"), "u", "left_semi"))
        )
        if unsettled.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
