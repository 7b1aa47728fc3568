"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemill.sources.tables import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    Alternates two steps until the links no longer change.  In the first, every node points its
    larger neighbours at the smallest node it knows; in the second, its smaller ones.  Both keep
    what is connected connected, so the links end as one star round the smallest node of each
    component, after a number of rounds that grows with the logarithm of the longest chain.
    A node's links are only ever reduced to a minimum and joined, never gathered.  Links with a
    null end or from a node to itself are ignored; such nodes appear only if linked elsewhere.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    stars = links.filter(F.col(left) != F.col(right)).select(high.alias("node"), low.alias("root")).distinct()
    stars, before = stored(stars, "stars"), None
    while (state := _state(stars)) != before:
        before = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("node", "m").alias("m"))
        outer = both.join(lowest, "node").filter("root > node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        outer = outer.distinct()
        lowest = outer.groupBy("node").agg(F.min("root").alias("m"))
        inner = outer.join(lowest, "node").filter("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        stars = stored(inner.unionByName(lowest.select("node", F.col("m").alias("root"))).distinct(), "stars")
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return stars.select("node", F.col("root").alias("component")).unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links."""
    mixed = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(mixed % 1_000_003)).first())
