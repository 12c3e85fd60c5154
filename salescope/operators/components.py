"""Connected components of an undirected graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.workspace import stored


def _directed(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node reachable.

    Each step points a node's larger neighbours, then its smaller ones, at the smallest
    neighbour, until every component is a star; long chains take a logarithmic number of
    steps. Only edges are shuffled, so a large component needs no memory of its own.
    Loops, repeated edges and an empty table are allowed; a node with loops only has no row.
    """
    now, before = stored(_directed(edges).distinct(), "components"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(28,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        # large star: every larger neighbour of a node joins the node's smallest neighbour
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "components")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # small star: a node's smaller neighbours and itself join the smallest of them
        large = stored(_directed(large).distinct(), "components")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "components")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
        now = stored(_directed(small).distinct(), "components")
