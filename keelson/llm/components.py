"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources import new_table_path, write_table


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node of ``a``-``b`` edges.

    Every round links each node's neighbours to the smallest of them, first the larger ones
    and then the smaller ones, until all nodes of a component hang on its smallest node. The
    number of rounds grows with the logarithm of the graph's size, and no round has more edges
    than the one before it. Each round is a written table, so lost executors cost one round.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, new_table_path(spark, "component_edges"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, after = None, state(now)
    while before != after:
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
        now = stored(small)
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
