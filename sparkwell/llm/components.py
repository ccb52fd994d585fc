"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); the component is its least node.

    Every node is repeatedly linked to the least node that it has seen (alternating
    over its larger and its smaller neighbours), which turns each component into a
    star in few steps. A node's neighbours are only ever aggregated and joined, never
    gathered. Each step is a checkpoint in the shared folder, so lost executors cost
    one step at most. Null or equal ends are ignored; an empty table gives no rows.
    """
    star = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
            .where("u <> v").distinct().checkpoint())
    before = None
    while True:
        both = star.union(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Larger neighbours move to the least neighbour.
        star = (star.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u")
                .select(F.col("w").alias("u"), F.col("m").alias("v")).distinct())
        # Smaller neighbours, and the node itself, move to the least of them.
        least = star.groupBy("u").agg(F.min("v").alias("m"))
        star = (star.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .union(least).where("u <> v").distinct().checkpoint())
        state = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = star.groupBy("u").agg(F.min("v").alias("component"))
    return (roots.withColumnRenamed("u", "node")
            .union(roots.select("component", "component").distinct()))
