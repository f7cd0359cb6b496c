"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node, label``: every linked node and the smallest node that it is connected to.

    ``links`` has columns ``a, b``. Each step hangs the larger neighbours of every node on the smallest node
    around it (large star), then the smaller ones (small star), until only stars are left: a number of steps that
    grows with the logarithm of the component size. Steps are stored in ``folder``, and a node's neighbours are only ever aggregated.
    """
    spark = links.sparkSession
    ordered = lambda e: e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def store(e: DataFrame, name: str) -> DataFrame:
        e.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, step = store(ordered(links), "links-0"), 0
    seen = state(edges)
    while seen[0]:
        step += 1
        both = edges.union(edges.select("b", "a"))
        least = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), f"least-{step}")
        large = store(ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))), f"large-{step}")
        least = store(large.groupBy("a").agg(F.min("b").alias("m")), f"small-{step}")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = store(ordered(small), f"links-{step}")
        now = state(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(edges.select("b", "b").distinct())
