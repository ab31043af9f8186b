"""Connected components of a link table, as repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest of all rows, to see when nothing changes."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.where("b > a")
        .join(lowest, "a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; needs ``a > b``."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (
        edges.join(lowest, "a")
        .where("b > low")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(lowest.select("a", F.col("low").alias("b")))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type, in any direction; null ends and
    self-links are ignored.  Returns ``node, root`` for every node that has a link
    (the root itself excepted).  Every step groups with partial aggregation and joins
    to one row per node, so a node with very many links is never gathered whole; the
    number of steps grows with the logarithm of the longest path.  Each step is
    checkpointed to shared storage.
    """
    first, second = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = cut_lineage(edges.where(first.isNotNull() & second.isNotNull() & (first != second)).distinct())
    before = _state(edges)
    while before[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
