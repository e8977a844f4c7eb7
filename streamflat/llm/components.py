"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamflat.llm.tables import keep


def _point_to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node, those larger than it or the others, to the
    least node among it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))
    near = both.where("b > a" if larger else "b < a").join(least, "a")
    moved = near.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(near.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the least node it is connected to, for all nodes of
    the edges `a`, `b` but the least of each component itself.

    Alternates between linking larger and smaller neighbours to the least node
    near them, which takes about as many rounds as the logarithm of the longest
    path, until every node links to its component alone.
    """
    edges = keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = keep(_point_to_least(_point_to_least(edges, True), False), "edges")
