"""Connected components of a large graph, with every step a join or an aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.session import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest of a and all its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the edges (a, b); the component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node around it, until the edges form stars. The number of
    rounds grows with the logarithm of the graph, and no step gathers the
    neighbours of a node.
    """
    edges = materialize(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large)
        edges = materialize(small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b"))).filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops.select("node", F.col("node").alias("component")))
