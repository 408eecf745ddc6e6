"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of `links` (a, b): root is the least node it can reach.

    Alternates two steps until nothing changes, each of which hangs nodes under
    smaller ones: the larger neighbours of a node go under the least node of its
    neighbourhood, then its smaller neighbours do. The number of rounds grows with the
    logarithm of the longest path. No neighbourhood is gathered into one row or task:
    minima are combined before the shuffle, and joins on a much-linked node can be
    split by adaptive execution. Rounds are cut by checkpoints, which survive lost
    executors. Nodes without links, links to oneself and nulls give no row.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _hang(both, both.where("v > u"))
        edges = _hang(edges, edges)
        edges = edges.checkpoint()
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _hang(near: DataFrame, moved: DataFrame) -> DataFrame:
    """Put each v of `moved` (u, v), and u itself, under the least node next to u in `near`."""
    least = near.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m")).checkpoint()
    down = moved.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return down.unionByName(least.withColumnRenamed("m", "v")).where("u <> v").distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a digest of them that doesn't depend on their order."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"),
                           F.expr("sum(cast(xxhash64(v, u) as decimal(38, 0)))")).first())
