"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.common import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for
    every node of ``links`` that is linked to a smaller one.

    Each round hangs the larger neighbours of a node, then its smaller ones, on
    the smallest of them. The links become stars after a number of rounds that
    grows with the logarithm of the longest path. Every round is written to the
    shared folder; a node with many links is a join key that Spark can split.
    """
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct()
    links, before = saved(links, "links"), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()) != before:
        before = now
        ways = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = saved(ways.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("to")), "links")
        links = saved(ways.join(least, "hi").where("lo > hi")
                      .select(F.col("lo").alias("hi"), F.col("to").alias("lo")).distinct(), "links")
        least = saved(links.groupBy("hi").agg(F.min("lo").alias("to")), "links")
        links = (links.join(least, "hi").where("lo <> to").select(F.col("lo").alias("hi"), F.col("to").alias("lo"))
                 .unionByName(least.select("hi", F.col("to").alias("lo"))).distinct())
        links = saved(links, "links")
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
