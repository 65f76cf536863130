"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``group``, the smallest node it is linked to over any number of links.

    ``links`` has columns ``a`` and ``b``; every node occurs in it, alone as a link to itself.
    In each pass a node takes the smallest group among its neighbours, and then the group of
    that group, so chains shorten by half or more.  ``keep`` writes a table and reads it back.
    """
    both = keep(links.union(links.select("b", "a")).distinct())
    groups = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")))
    while True:
        near = both.join(groups, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
        lower = groups.join(near, F.col("node") == F.col("a")).select("node", "group", F.least("group", "near").alias("lower"))
        # A group's own node may have found a smaller one, for itself or through a member.
        moved = lower.groupBy(F.col("group").alias("of")).agg(F.min("lower").alias("led"))
        led = lower.join(moved, F.col("group") == F.col("of")).select("node", F.col("group").alias("before"), F.least("lower", "led").alias("group"))
        new = keep(led)
        if new.where(F.col("before") != F.col("group")).isEmpty():
            return new.select("node", "group")
        groups = new.drop("before")
