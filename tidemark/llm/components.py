"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage_table


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them: the larger ones, or the smaller ones and the node."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = near.join(least, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of the edges (a, b), where root is the smallest node it is connected to.

    Alternating star contractions; the number of rounds grows with the logarithm of the longest path, and each round is
    written to the shared checkpoint folder.
    """
    edges, before = stage_table(edges.select("a", "b").where("a != b").distinct(), "edges"), None
    while True:
        edges = stage_table(_stars(_stars(edges, larger=True), larger=False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        roots.select("node", F.col("node").alias("root")))
