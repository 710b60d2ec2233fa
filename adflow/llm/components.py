"""Connected components of very many links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adflow.session import new_path, write_table


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    links: ``a`` and ``b`` (long). Nulls and links of a node with itself count as no link, repeats
    do no harm. Each round points every node's larger neighbours, then its smaller ones, at the
    smallest node it knows; rounds end when only stars are left, after about the logarithm of the
    longest path. Each round is stored, so a lost executor costs one round at most. No node needs
    all its links in one task: minima are partly built before the shuffle, and adaptive execution
    splits a node's links where they are joined with its minimum.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.where("a is not null and b is not null and u <> v").distinct()
    folder, seen, step = new_path(spark, "components"), None, 0
    while True:
        edges = write_table(edges, f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen, step = now, step + 1
        both = edges.union(edges.select("v", "u")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("u"), F.col("low").alias("v"))
        larger = write_table(larger.distinct(), f"{folder}/{step}-larger")
        least = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(least, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = smaller.union(least.select("u", F.col("low").alias("v"))).distinct()
