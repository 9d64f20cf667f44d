"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.tables import stored


def _to_least(links: DataFrame, least: DataFrame, keep) -> DataFrame:
    return (links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that has a link in (a, b); component is the smallest id reachable.

    Alternates two steps until nothing changes: hang each id's larger
    neighbours on its smallest one, then its smaller neighbours. Links only
    ever shrink towards stars around the smallest ids, in about log(n) turns.
    A much linked id is reduced by partial aggregation before any join.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))
        large = _to_least(both, least, "b > a")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _to_least(large, least, "true").union(least.select("a", F.col("least").alias("b"))).distinct()
        links = stored(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen = now
