"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node of its component) for every linked node.

    ``links`` has the columns a and b of one orderable type; direction, repeats and links of a
    node to itself do not matter, and links with a null are ignored.  In each round every
    node joins the neighbour that ranks first in an order drawn for the round, and joined
    nodes become one.  A constant share of the nodes disappears each time, chains included,
    so the rounds grow with the logarithm of the longest chain.  They go on until no link
    between different groups is left.  Each round is written to ``folder``, a new shared
    one, which bounds the plan and survives lost executors.
    """
    spark = links.sparkSession
    links.where("a is not null and b is not null").select("a", "b").write.parquet(f"{folder}/links-0")
    edges = spark.read.parquet(f"{folder}/links-0")
    ends = edges.select(F.col("a").alias("node")).union(edges.select("b"))
    groups = ends.distinct().select("node", F.col("node").alias("group"))
    edges = edges.where("a != b")
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.union(edges.select("b", "a"))
        rank = F.struct(F.xxhash64(F.lit(step), "b").alias("rank"), F.col("b").alias("id"))
        own = F.struct(F.xxhash64(F.lit(step), "a").alias("rank"), F.col("a").alias("id"))
        joined = both.groupBy("a").agg(F.min(rank).alias("first")).select(
            F.col("a").alias("old"), F.least("first", own)["id"].alias("new")
        )
        joined.write.parquet(f"{folder}/joined-{step}")
        joined = spark.read.parquet(f"{folder}/joined-{step}")
        moved = (
            edges.join(joined.withColumnRenamed("old", "a"), "a").select(F.col("new").alias("a"), "b")
            .join(joined.withColumnRenamed("old", "b"), "b").select("a", F.col("new").alias("b"))
        )
        moved.where("a != b").distinct().write.parquet(f"{folder}/links-{step}")
        edges = spark.read.parquet(f"{folder}/links-{step}")
        groups = groups.join(joined, F.col("group") == F.col("old"), "left").select(
            "node", F.coalesce("new", "group").alias("group")
        )
        groups.write.parquet(f"{folder}/groups-{step}")
        groups = spark.read.parquet(f"{folder}/groups-{step}")
    smallest = groups.groupBy("group").agg(F.min("node").alias("component"))
    return groups.join(smallest, "group").select("node", "component")
