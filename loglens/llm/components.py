"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``; long) with the smallest node it reaches.

    Alternates the two star operations: first every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Each round is
    a few aggregations and joins, and chains of any length shrink by a
    constant factor, so a few rounds are enough. Returns ``node`` and
    ``component``; nodes without an edge to another are left out.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = stored(oriented(edges), "links")
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = oriented(both.join(least, "a").where("b > a OR b = low").select(
            F.when(F.col("b") > F.col("a"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = stored(oriented(small.select("e.*")), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
