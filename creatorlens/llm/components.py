"""Connected components of a link table, by alternating large-star and small-star steps.

Each step rewires links towards the smallest known neighbour with one grouped
minimum and one join, so a node with very many links is reduced before the
shuffle and no component is ever gathered in one place. Every pass is written
to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.session import materialize


def _star(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node among it and its neighbours."""
    sides = links if smaller_only else links.unionByName(
        links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = sides.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
    joined = sides.join(least, "node")
    if not smaller_only:
        return joined.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return joined.select(F.explode(F.array(
        F.struct(F.col("low").alias("node"), F.col("least").alias("low")),
        F.struct("node", F.col("least").alias("low")))).alias("link")).select("link.*").where("node <> low").distinct()


def _finished(links: DataFrame) -> bool:
    """Whether each node has one link and none is both an end and a centre."""
    ends = links.select("node", F.lit(1).alias("ends"), F.lit(0).alias("centre"))
    centres = links.select(F.col("low").alias("node"), F.lit(0).alias("ends"), F.lit(1).alias("centre"))
    return ends.unionByName(centres).groupBy("node").agg(F.sum("ends").alias("ends"), F.max("centre").alias("centre")).where(
        "ends + centre > 1").isEmpty()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link to another; component is the smallest node reachable.

    Null ends and links of a node to itself are left out. The smallest nodes
    themselves have no row.
    """
    current = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    while not _finished(current):
        current = materialize(_star(_star(current, smaller_only=False), smaller_only=True), "links")
    return current.select("node", F.col("low").alias("component"))
