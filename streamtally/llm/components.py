"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.work import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows."""
    near = _both_ways(edges) if larger else edges
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    kept = near.where("v > u") if larger else near
    hooked = kept.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:  # the node itself moves along with its neighbours
        hooked = hooked.unionAll(least.select("u", F.col("m").alias("v")))
    return hooked.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of edges (u, v), both long; root is the smallest node it can reach.

    Alternates between hooking larger and smaller neighbours, which ends in one star
    per component after a number of passes that grows with the logarithm of its size.
    A node with many neighbours is only ever aggregated or joined, never gathered.
    Nodes whose only edges lead to themselves, and null ends, are left out.
    """
    edges = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .where("u <> v and u is not null and v is not null").distinct(), "edges")
    seen = None
    while True:
        edges = stored(_hook(_hook(edges, larger=True), larger=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = now
