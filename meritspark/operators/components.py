"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage


def _to_smallest(edges: DataFrame, node: str, other: str, moved: Column) -> DataFrame:
    """Link what `moved` selects around each node to the node's smallest neighbour or itself.

    The smallest neighbours are stored first, so that joining them can split a node that
    holds a large share of all edges."""
    smallest = stage(edges.groupBy(F.col(node).alias("_node"))
                     .agg(F.least(F.min(other), F.col("_node")).alias("_least")), "smallest-neighbours")
    linked = edges.filter(moved).join(smallest, F.col(node) == F.col("_node"))
    return linked.select(F.col(other).alias("_a"), F.col("_least").alias("_b"))


def component_roots(edges: DataFrame) -> DataFrame:
    """From undirected edges (`a`, `b`), a row (`node`, `root`) for each node that is linked to
    another, except the smallest of its component, which is the others' root.

    Each round hangs larger neighbours, then smaller ones, on the smallest known node. It ends
    when a round changes nothing, after about the logarithm of the longest path."""
    current, before = stage(edges.select("a", "b").filter("a <> b").distinct(), "edges"), None
    while True:
        count, digest = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(
            F.greatest("a", "b"), F.least("a", "b")))).first()
        if (count, digest) == before:
            return current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        before = count, digest
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, "a", "b", F.col("b") > F.col("a")).select(
            F.greatest("_a", "_b").alias("a"), F.least("_a", "_b").alias("b")).distinct()
        large = stage(large, "large-stars")
        small = _to_smallest(large, "a", "b", F.lit(True)).unionByName(
            large.groupBy("a").agg(F.min("b").alias("_b")).withColumnRenamed("a", "_a"))
        current = stage(small.filter("_a <> _b").select(
            F.greatest("_a", "_b").alias("a"), F.least("_a", "_b").alias("b")).distinct(), "edges")
