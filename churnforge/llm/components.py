"""Connected components of a large graph by alternating star operations, each a join and an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.staging import staged


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (long columns ``a`` and ``b``); the component is its smallest node.

    Each round links the larger neighbours of every node, then its smaller ones, to the smallest it knows, until each
    component is a star. Rounds are written to ``folder`` (shared storage), which also cuts the lineage.
    """
    stars, step = staged(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), f"{folder}/0"), 0
    while True:
        several = stars.groupBy("b").agg(F.count("*").alias("n")).where("n > 1").select("b")
        nested = several.union(stars.select(F.col("a").alias("b")).distinct().join(stars.select("b"), "b", "left_semi"))
        if nested.isEmpty():
            break
        both = stars.union(stars.select("b", "a"))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(centre, "a").where("b > a").select(F.col("m").alias("a"), "b").distinct()
        lowest = larger.groupBy("b").agg(F.min("a").alias("m"))
        smaller = larger.join(lowest, "b").select(F.col("m").alias("a"), F.when(F.col("a") == F.col("m"), F.col("b")).otherwise(F.col("a")).alias("b"))
        step += 1
        stars = staged(smaller.union(lowest.select(F.col("m").alias("a"), "b")).distinct(), f"{folder}/{step}")
    return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
