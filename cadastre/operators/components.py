"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _edge(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = edges.select(F.inline(F.array(_edge("a", "b"), _edge("b", "a"))))
    least = F.least(F.min("b").over(Window.partitionBy("a")), "a")
    return both.select("a", "b", least.alias("least")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = down.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("least"))
    return down.select(F.inline(F.array(_edge("b", "least"), _edge("a", "least")))).where("a != b")


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the component's smallest node.

    Each round is written under `folder`, which every executor must reach, and read back, so
    a lost executor costs one round at most. Repeated links and links to oneself are harmless.
    """
    spark = links.sparkSession
    edges, seen, number = links.select("a", "b").where("a != b").distinct(), None, 0
    while True:
        edges.write.parquet(f"{folder}/{number}")
        edges = spark.read.parquet(f"{folder}/{number}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen, number = state, number + 1
        edges = _small_star(_large_star(edges)).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
