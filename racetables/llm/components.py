"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); a component is named by its smallest node.

    Each round hangs a node's larger neighbours, then the node and its smaller neighbours, under
    the smallest of them, until only stars are left; that takes rounds in the logarithm of the
    longest path.  Every round is stored in ``folder``.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), f"{folder}/links-0")
    step = 0
    while not edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        edges = stored(hung.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"{folder}/links-{step}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
