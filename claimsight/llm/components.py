"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.scratch import Save


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    if larger:
        ends = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = ends.groupBy("high").agg(F.min("low").alias("least"))
        around = around.select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
        moved = edges.join(around, edges.low == around.node).select("high", F.col("least").alias("low"))
    else:
        around = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        moved = edges.join(around, edges.high == around.node).select(
            F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            around.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.filter("high <> low").distinct()


def connected_components(edges: DataFrame, save: Save) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge.

    ``edges`` has two long columns; direction, repeats and loops don't matter. Alternating
    large and small stars shrink every component to a star around its smallest node in a
    number of steps that grows with the logarithm of its size. ``save`` keeps each step as a
    table, so a lost executor repeats one step at most.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = save(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .filter("high <> low").distinct(), "links")
    summary = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast(
        "decimal(38,0)"))).first()
    before, now = None, summary(links)
    while now != before:
        links = save(_star(_star(links, larger=True), larger=False), "links")
        before, now = now, summary(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
