"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tops(parents: DataFrame) -> DataFrame:
    """(node, up) with every node's chain of smaller neighbours followed to its end."""
    while True:
        above = parents.select(F.col("node").alias("mid"), F.col("up").alias("top"))
        followed = parents.join(above, F.col("up") == F.col("mid")).select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")).checkpoint()
        parents = followed.select("node", "up")
        if followed.where("moved").isEmpty():
            return parents


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Every round joins each node with its smallest neighbour and goes on with
    the edges that are left between the groups, which shrink fast.
    """
    names, left = None, edges.select("a", "b").distinct().checkpoint()
    while True:
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = tops(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("up")).checkpoint())
        if names is None:
            names = parents.withColumnRenamed("up", "component")
        else:
            names = names.join(parents, F.col("component") == parents["node"], "left").select(names["node"], F.coalesce("up", "component").alias("component")).checkpoint()
        one, other = (parents.select(F.col("node").alias(end), F.col("up").alias(f"{end}_up")) for end in "ab")
        left = left.join(one, "a").join(other, "b").where("a_up != b_up").select(F.col("a_up").alias("a"), F.col("b_up").alias("b")).distinct().checkpoint()
        if left.isEmpty():
            return names
