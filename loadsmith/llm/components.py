"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has two columns of one orderable type.  Returns ``node`` and
    ``component`` for nodes that have an edge to another node.  Alternating
    star contractions (large star, small star) shrink the graph to one star
    per component in a logarithmic number of rounds; each round is two joins
    and writes its edges to the shared folder.
    """
    a, b = (F.col(c) for c in edges.columns)
    pairs = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    pairs = materialize(pairs, "edges")
    seen = _fingerprint(pairs)
    while seen[0]:
        pairs = materialize(_small_star(_large_star(pairs)), "edges")
        now = _fingerprint(pairs)
        if now == seen:
            break
        seen = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = pairs.union(pairs.select("v", "u"))
    low = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low"))
    moved = pairs.join(low, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v"))).distinct()
