"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.store import materialize


def _point_to_least(links: DataFrame) -> DataFrame:
    """For each node, tie its neighbours in `b` to the least of them and itself; links are (a, b)."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    return _point_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    tied = _point_to_least(down)
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(tied.select("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its least node.

    Links are rewired in rounds until every node points at the least node of its
    component. The number of rounds grows with the logarithm of the longest
    chain. No node's neighbours are ever gathered in one row or task, and each
    round starts from a written table. Self-links and repeated links are harmless; nodes without a
    link to another node don't appear.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        starred = _large_star(links).where("a <> b").distinct()
        links = materialize(_small_star(starred).where("a <> b").distinct())
