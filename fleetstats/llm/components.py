"""Connected components of a graph given by its edges, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.llm.tables import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """For every node ``a``, the least of itself and its partners ``b``."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns ``a`` and ``b``; direction, order, repeats and
    loops do not matter. Returns ``node`` and ``root``. Each step links the
    partners of a node to their least member, first the larger partners and
    then the smaller ones, until only stars are left; a chain of n nodes takes
    about log n steps. Steps are joins on the node, which adaptive execution
    splits where a node has very many partners, and each one ends in a
    checkpoint in the shared folder.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    state = None
    while True:
        both = _both_ways(edges)
        larger = (both.join(_least_neighbour(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _least_neighbour(larger)
        smaller = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(least).where("a <> b").distinct())
        edges = saved(smaller)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                        ).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
