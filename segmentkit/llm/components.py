"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest of them (the node itself included).

    The small star does so for neighbours below the node, the large star for those above.
    """
    directed = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = directed.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = directed.join(lowest, "a")
    if small:
        joined = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    else:
        joined = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of the edges ``a, b``; the component is its smallest id.

    Nodes without an edge to another node are absent. Alternates large and small
    stars until nothing changes, which takes few rounds however long a chain is.
    Every round is checkpointed, so a lost executor costs one round.
    """
    pairs = edges.where("a is not null and b is not null and a <> b")
    current = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        current = _star(_star(current, small=False), small=True).checkpoint()
        # The edges form a star around each component's smallest id when their number and hash no longer change.
        now = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
