"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (x, y); a component is named
    after its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Trees become
    stars in about log(nodes) rounds. Smallest neighbours are summed up before
    the shuffle, so a node that a third of the others link to is no burden.
    """
    edges = cut_lineage(links.filter("x <> y").select(
        F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct())
    before = None
    while True:
        # The table's identity: its size and an order-free sum over its rows.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = (both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                  .filter("u <> v").distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        edges = cut_lineage(
            larger.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(least.select("u", F.col("least").alias("v"))).filter("u <> v").distinct())
