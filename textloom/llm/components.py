"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.staging import staged


def _to_smallest(pairs: DataFrame, near: DataFrame) -> DataFrame:
    """Link each ``v`` of ``pairs`` (u, v) to the smallest node next to ``u``."""
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # Written out first, so that a node with very many links meets its single
    # row in a join whose partitions Spark can split.
    linked = pairs.join(staged(least, "components"), "u")
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``edges`` (a, b) reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Distances shrink by a constant factor per turn, and a turn only counts and
    compares on the cluster.  Edges with a null end or equal ends add nothing.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = staged(links, "components"), None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before or after[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = staged(_to_smallest(both.where("v > u"), both), "components")
        down = larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        with_self = down.unionAll(down.select("u", F.col("u").alias("v")).distinct())
        links = staged(_to_smallest(with_self, down), "components")
