"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipwarden.sources.tables import land


def _stars(links: DataFrame) -> DataFrame:
    """Tie every node to the smallest of its neighbours and itself.

    The smallest neighbour comes from a partially aggregated group and a join,
    which adaptive execution can split, so a node with many links holds up no task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``.  Alternates large and small stars,
    which keeps the number of links and halves distances, until every node is
    tied to its component's smallest one.
    """
    links = land(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        # larger neighbours move to the smallest neighbour ...
        large = _stars(links).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # ... then a node and its smaller neighbours do
        low = large.where("a <> b").distinct()
        least = low.groupBy("a").agg(F.min("b").alias("least"))
        moved = low.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = land(moved.unionByName(least.select("a", F.col("least").alias("b"))).where(
            "a <> b").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
