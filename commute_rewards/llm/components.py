"""Connected components of links between rows, without bringing links or groups to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    links: columns a and b of one orderable type; direction, repeats and links to oneself don't matter, links with a
    null are ignored. Returns node and component, for each node of a link to another. Rounds of two steps pull every
    neighbour to the smallest one known, until nothing moves; rounds grow with the logarithm of the longest chain.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = _settled(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(least, "a").where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        pulled = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        before = state
        edges, state = _settled(least.withColumnRenamed("least", "b").union(pulled).distinct())
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """The edges on disk, with their number and a checksum."""
    edges = edges.transform(stored)
    row = edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    return edges, (row[0], row[1])
