"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lofspark.llm.tables import saved


def connected(links: DataFrame) -> DataFrame:
    """Every id that occurs in ``links`` (``a``, ``b``: long), with the smallest id of its group as ``component``.

    Each round hooks ids to their smallest neighbour, first upwards, then
    downwards, until every group is a star around its smallest id. The rounds grow
    with the logarithm of a group's width, not with its size, and are saved one by
    one. Links of an id with itself and null ids count for nothing.
    """
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    before, edges = None, saved(edges, "links")
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        ends = edges.union(edges.select("b", "a")).toDF("id", "near")
        lowest = ends.groupBy("id").agg(F.min("near").alias("low"))
        up = edges.join(lowest, edges["a"] == lowest["id"]).select(F.least("a", "low").alias("a"), "b").distinct()
        hooks = up.groupBy("b").agg(F.min("a").alias("low"))
        down = up.join(hooks, "b").where("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        edges = saved(hooks.select(F.col("low").alias("a"), "b").union(down).distinct(), "links")
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(edges.select("a", "a").distinct())
