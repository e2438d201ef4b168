"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node with a link.

    ``links`` has two columns of one type.  Alternates the large-star and
    small-star steps (Kiveris et al., 2014) until nothing changes: each node
    hands its neighbours the smallest node it knows, so the number of steps
    grows with the logarithm of the longest path.  A step takes minima with
    partial aggregation and joins, which Spark splits where a node has many
    links, and ends in a reliable checkpoint.  Null ends and links from a node
    to itself are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = small.union(least).distinct().checkpoint()
    roots = links.groupBy("high").agg(F.min("low").alias("root")).withColumnRenamed("high", "node")
    return roots.union(links.select("low", "low").distinct())
