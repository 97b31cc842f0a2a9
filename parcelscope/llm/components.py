"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``: the smallest id that it reaches.

    Each step hangs every larger neighbour of a node on the node's smallest
    neighbour, then does the same among smaller neighbours, so that paths
    shorten by about half. Only pairs of ids move, and a node with very many
    links is reduced to one minimum before the shuffle.
    """
    # Edges are distinct, so their number and the XOR of their hashes tell whether a step changed them, without a shuffle.
    state = lambda table: table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = work.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    now = state(edges)
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(down, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct()
        )
        after = work.keep(small)
        work.drop(edges)
        edges, before, now = after, now, state(after)
        if now == before:
            break
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.toDF("id", "component").union(roots.select("id", F.col("id").alias("component")))
