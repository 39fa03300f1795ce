"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    edges: columns a, b (long), each link once in either direction.
    Returns node, component; nodes without links have no row. Alternates two
    steps until nothing changes: hang a node's larger neighbours on its
    smallest one, then its smaller ones. The number of edges never grows, and
    every grouping keeps one minimum a node, so a node with very many links
    needs no task of its own.
    """
    now = stored(_pairs(edges.filter("a <> b")), "edges")
    before = None
    while True:
        large = _hang(now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b"))), F.col("b") > F.col("a"))
        now = stored(_pairs(_hang(large, F.lit(True), keep_center=True)), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def _pairs(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _hang(edges: DataFrame, moved, keep_center: bool = False) -> DataFrame:
    """Link each neighbour b of a (where moved holds) to a's smallest neighbour or a itself."""
    # Stored first, so that the join deals its rows anew and can split a node with very many links.
    low = stored(edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "lowest")
    hung = edges.join(low, "a").filter(moved).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(low.select("a", F.col("m").alias("b"))) if keep_center else hung
