"""Connected components of a graph held in a DataFrame.

Edges are rewritten until each points from a node to the smallest node of its
component: every node hands its larger neighbours, then its smaller ones, to the smallest
node it knows.  Each step is two joins and an aggregate, so no
node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.shared import Staging


def _rehang(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours and itself to the smallest node it knows."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = edges.join(least, "a")
    moved = joined.where("b > a") if larger else joined
    links = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        links = links.unionByName(least.select("a", F.col("least").alias("b")))
    links = links.where("a != b")
    return links if larger else links.distinct()


def connected_components(edges: DataFrame, staging: Staging, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (a, b) of long ids."""
    current, before, step = staging.write(f"{name}-0", edges.where("a != b").distinct()), None, 0
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before, step = mark, step + 1
        current = staging.write(f"{name}-{step}", _rehang(_rehang(current, larger=True), larger=False))
        staging.drop(f"{name}-{step - 1}")
    links = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return links.unionByName(links.select(F.col("component").alias("node"), "component").distinct())
