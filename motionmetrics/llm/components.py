"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stage_table


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it (edges have ``low`` < ``high``)."""
    both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(
        edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
    smallest = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("root"))
    return both.where("other > node").join(smallest, "node").select(
        F.col("root").alias("low"), F.col("other").alias("high")).where("low < high").distinct()


def _below_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").select(F.col("root").alias("low"), F.col("low").alias("high")).where("low < high")
    return moved.union(smallest.select(F.col("root").alias("low"), "high")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a`` and ``b``, no nulls); root is its component's smallest node.

    Each pass shortens all paths and ends with stars around the smallest
    nodes, after a number of passes that grows with the logarithm of the
    longest path. Passes are stored, so a lost executor repeats at most one.
    """
    current = stage_table(edges.where("a <> b").select(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(), "links")
    state = None
    while True:
        summary = current.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high")), F.sum(F.hash("low", "high").cast("long")))
        before, state = state, tuple(summary.first())
        if state == before or not state[0]:
            break
        current = stage_table(_below_smallest(_towards_smallest(current)), "links")
    return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
