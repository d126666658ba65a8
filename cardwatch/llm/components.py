"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import durable


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b), where component is
    the smallest node that can be reached.

    Alternates two steps until nothing changes. The large step links the larger
    neighbours of each node to its smallest neighbour, the small step does so
    with the smaller ones. Links become stars in a number of turns that grows
    with the logarithm of the graph. Each turn is kept in the shared folder.
    """
    edges = durable(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u != v").distinct())
    before = signature(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = durable(small.union(least.select("u", F.col("m").alias("v"))).distinct())
        after = signature(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def signature(edges: DataFrame) -> tuple:
    """Changes when the set of edges does."""
    mixed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(mixed % 1_000_003)).first())
