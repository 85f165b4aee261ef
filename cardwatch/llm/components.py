"""Connected components of an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.sources.tables import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its smallest neighbour, then its smaller ones.  Edges only turn
    towards smaller nodes, so a chain shortens by a constant factor each time and
    there are never more edges than at the start.
    """
    edges = work.save(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        wide = (both.where("b > a").join(low, "a").where("b <> low")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = (wide.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        before, edges = _print(edges), work.save(near)
        if _print(edges) == before:
            break
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return work.save(roots.union(roots.select(F.col("root").alias("node"), "root").distinct()))


def _print(edges: DataFrame) -> tuple:
    """Equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
