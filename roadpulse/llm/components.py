"""Connected components of an undirected graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges`` (``a``, ``b``); a component is its least node.

    Each round links every node to the least of its neighbours, first among
    the larger ones, then among the smaller ones, until nothing changes; the
    number of rounds grows with the logarithm of the longest path. Groups are
    reduced by aggregates and joins, never gathered. Loops and repeated edges
    are allowed; no edges give no rows.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    nodes = links
    digest = F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = large.unionAll(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        small = stars.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = saved(small.unionAll(least.select("a", F.col("m").alias("b"))).where("a > b").distinct(), "components")
        if after.agg(*digest).first() == links.agg(*digest).first():
            break
        links = after
    roots = nodes.select(F.col("b").alias("node")).union(nodes.select("a")).distinct()
    return roots.join(after.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
