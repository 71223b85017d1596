"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type. Each round
    links the larger neighbours of every node to its smallest neighbour, then
    all others too (Kiveris et al., "Connected components in MapReduce and
    beyond", 2014), until every node points to the smallest of its component.
    No node's neighbours ever meet in one row. Rounds are checkpointed.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = (larger.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
                 .select("link.a", "link.b").where("a != b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
