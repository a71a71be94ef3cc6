"""Connected components of links, found by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that links reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each halves
    the height of the trees, so rounds grow with the logarithm of the longest
    chain. A node's smallest neighbour is pre-aggregated, so a node with very
    many links is no single task's work. Each round is written to the shared
    checkpoint folder. Null ids and loops are passed over.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, both.where("b > a"))
        edges = materialize(_to_smallest(large, large).distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()


def _to_smallest(known: DataFrame, handed: DataFrame) -> DataFrame:
    """Links of ``handed`` (a to b) moved to the smallest of a and its neighbours in ``known``."""
    smallest = known.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = handed.join(smallest, F.col("a") == F.col("node")).select("b", "low")
    own = smallest.select(F.col("node").alias("b"), "low")
    joined = moved.unionByName(own).where("b != low")
    return joined.select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
