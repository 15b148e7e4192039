"""Connected components of an edge table, and joins against id lists of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.session import cut_lineage

# Id lists up to this many rows are sent to every executor (about 30 MB); longer ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def join_ids(rows: DataFrame, ids: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to a narrow, stored table ``ids``, without moving ``rows`` where ``ids`` is proven small."""
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return rows.join(ids, on, how)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the columns ``a`` and ``b``: one row ``(node, component)`` for each node of an edge.

    ``component`` is the smallest node reachable.  Each round hangs the
    neighbours of every node below the smallest one ("large star", then "small
    star"), so the number of rounds grows with the logarithm of the longest
    path.  Neighbours are never gathered: a node with very many of them only
    takes part in a minimum and a join.
    """
    up = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    up = cut_lineage(up.distinct())
    while True:
        both = up.unionByName(up.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        up = cut_lineage(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        roles = up.select(F.col("u").alias("n"), F.lit(1).alias("below")).unionByName(up.select(F.col("v").alias("n"), F.lit(0).alias("below")))
        shape = roles.groupBy("n").agg(F.sum("below").alias("k"), F.min("below").alias("low"))
        if shape.where("k > 1 or (k = 1 and low = 0)").isEmpty():
            break
    return up.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        up.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
