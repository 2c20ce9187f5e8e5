"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagroll.session import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Every link (u, v) with the least neighbour of u, or u if that is less.
    The minimum is pre-aggregated; the join lets adaptive execution split a
    node with very many links."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").withColumn("m", F.least("u", "m"))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns `id` and `component` (the least id that links reach) for every
    node of `links` that has a link to another node.

    Alternating large-star and small-star steps hang every node under its least
    neighbour until nothing changes, which takes a number of rounds that grows
    with the logarithm of the graph. Links to itself or to null are ignored.
    """
    links = stored(links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v"))
                   .where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "id").union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        links = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _least_neighbour(links.distinct())
        links = stored(small.select("v", "m").union(small.select("u", "m")).toDF("u", "v")
                       .where("u <> v").distinct(), "links")
