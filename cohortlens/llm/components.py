"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component
    is the smallest node that can be reached.

    Alternating star contraction: first every node hands its larger neighbours
    to its smallest neighbour, then its smaller neighbours and itself.  Each
    round at least keeps the number of links, and after a logarithmic number
    of rounds every node hangs directly from its component's smallest node.
    Each round is written out, so a lost executor repeats one round at most.
    Repeated links and links from a node to itself are allowed; an empty table
    gives an empty result.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a <> b").distinct(), "links")
    before, after = None, _state(links)
    while before != after:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
        large = (both.filter("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("hub").alias("b"))
                 .unionByName(smallest.filter("hub < a").select("a", F.col("hub").alias("b"))).distinct())
        hubs = large.groupBy("a").agg(F.min("b").alias("hub"))
        small = (large.join(hubs, "a").filter("b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
                 .unionByName(hubs.select("a", F.col("hub").alias("b"))).distinct())
        links = materialize(small, "links")
        before, after = after, _state(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
