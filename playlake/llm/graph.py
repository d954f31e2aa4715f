"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _towards_minimum(edges: DataFrame, keep: Column) -> DataFrame:
    """Hang every neighbour ``v`` of ``u`` (where ``keep``) on the smallest node around ``u``.

    The minima are checkpointed so that both sides of the join are shuffled by it, which lets
    Spark split a node with very many neighbours.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    joined = edges.join(lowest, "u").withColumn("m", F.least("u", "m")).where(keep)
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v"))


def _state(edges: DataFrame) -> tuple:
    """Order-independent digest of an edge table."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links(u, v)``; a component is its smallest node.

    Alternates two steps until nothing changes: larger neighbours of each node move to the
    smallest node around it, then smaller ones do. Both keep the components and end with every
    node hanging on its smallest one, in a number of passes that grows with the logarithm of the
    graph's size. Links from a node to itself are allowed.
    """
    edges = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = edges.distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_minimum(both, F.col("v") > F.col("u")).distinct()
        large = large.checkpoint()
        small = _towards_minimum(large, F.col("v") != F.col("m"))
        lowest = large.groupBy("u").agg(F.min("v").alias("v"))
        edges = small.unionByName(lowest).distinct().checkpoint()
        now = _state(edges)
        if now == before:
            break
        before = now
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
