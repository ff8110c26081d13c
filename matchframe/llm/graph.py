"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns a, b).

    ``component`` is the smallest node reachable. Each round points larger
    neighbours at a node's smallest neighbour, then does the same among the
    smaller ones, until only links to the smallest node are left; the number
    of rounds grows with the logarithm of the longest path. Nodes are never
    gathered: a node with many links is an aggregate and a join, which
    adaptive execution splits. Links from a node to itself and null ends are
    ignored. Every round is checkpointed, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        down = (both.join(least, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        pairs = (down.join(least, "a").where("b <> low").select(F.col("b").alias("a"), "low")
                 .union(least).toDF("a", "b").distinct().checkpoint())
        state = pairs.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
