"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgate.llm.common import cut


def _lowest(links: DataFrame) -> DataFrame:
    """Each link ``a, b`` with ``low``, the smallest of ``a`` and its partners."""
    lows = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("partner"))
    return links.join(lows, F.col("a") == F.col("of")).select("a", "b", F.least("a", "partner").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; only linked
    nodes are returned, and an empty table gives an empty one.  Alternating star
    steps pull every node towards the smallest of its neighbourhood, so the
    number of passes grows with the logarithm of the component's size.  A hub is
    only ever one side of a join on its key, which Spark can split.
    """
    stars = cut(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(large)
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        new = cut(small.where("a != b").distinct())
        # Done when every node has one partner and no partner has one itself.
        shape = new.agg(F.count(F.lit(1)), F.countDistinct("a")).first()
        if shape[0] == shape[1] and new.join(new.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            lows = new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(lows)
        stars = new
