"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.session import keep


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest node it knows. Each step
    is a grouped minimum and a join, so a node with very many links is
    pre-aggregated and its join partition can be split. The number of rounds
    grows with the logarithm of the longest path.
    """
    edges = keep(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low")).where("node != low").distinct(),
        "components",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = edges.select(F.col("low").alias("node"), F.col("node").alias("high")).join(least, "node").select(
            F.col("high").alias("node"), F.col("least").alias("low")
        )
        outward = keep(larger.unionByName(least.select("node", F.col("least").alias("low"))).where("node != low").distinct(), "components")
        least = outward.groupBy("node").agg(F.min("low").alias("least"))
        inward = (
            outward.join(least, "node")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
            .unionByName(least.select("node", F.col("least").alias("low")))
        )
        edges = keep(inward.where("node != low").distinct(), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return keep(edges.select("node", F.col("low").alias("component")).unionByName(roots), "components")
