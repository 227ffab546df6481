"""Connected components of a graph given as a table of edges, by alternating star contraction.

Each pass hangs every node's larger neighbours, then its smaller ones, on the smallest neighbour
known.  The graph turns into one star per component in a number of passes that grows with the
logarithm of its size.  Only joins and minimum aggregates are used, every pass is written to the
shared checkpoint folder, and only two sums per pass reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlytics.sources.workspace import cut_lineage


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """One row per node with an edge: ``node`` and ``root``, the smallest node of its component.

    Edges have no direction.  Loops and edges with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    stars = cut_lineage(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    )
    state = _state(stars)
    while True:
        stars = cut_lineage(_hang_smaller(_hang_larger(stars)))
        before, state = state, _state(stars)
        if state == before:
            roots = stars.select(F.col("root").alias("node"), "root").distinct()
            return stars.union(roots)


def _state(stars: DataFrame) -> tuple:
    """Row count and order-free checksum: two passes with equal edges have reached the fixed point."""
    mixed = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % 1_000_003)).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("at", "to")
    least = both.groupBy("at").agg(F.least("at", F.min("to")).alias("least"))
    return both.join(least, "at").where("to > at").select(F.col("to").alias("node"), F.col("least").alias("root")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    hung = edges.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return hung.union(least.toDF("node", "root")).distinct()
