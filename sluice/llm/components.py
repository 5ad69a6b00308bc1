"""Connected components of an undirected graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to its smallest neighbour: the larger ones, or the smaller ones and itself."""
    both = edges.union(edges.select("b", "a")).where("a <> b")
    if not larger:
        both = both.where("b < a")
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = both.join(lowest, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(
        lowest.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of an edge but the roots.

    ``edges`` has two columns of one type. Alternating larger and smaller stars halve the
    longest path in each turn, so a few turns settle even long chains; only edges are moved.
    """
    edges = stored(edges.toDF("a", "b"), "edges")
    before = None
    while True:
        edges = stored(_stars(_stars(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
