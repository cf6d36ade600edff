"""Connected components of a graph given as a table of edges, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.session import settle


def _settled(stars: DataFrame) -> bool:
    """True if every component is a star: each node has one smaller neighbour, or only larger ones."""
    ends = stars.select(F.explode(F.expr("array(struct(high AS node, 1 AS up), struct(low AS node, 0 AS up))")).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least")).where(
        "ups > 1 OR ups = 1 AND least = 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of the edges (a, b); ``component`` is the smallest id reachable.

    Each round first ties a node's larger neighbours and then its smaller ones to the
    smallest of its neighbourhood, until every component is a star around that node.
    The number of edges never grows, and the number of rounds follows the logarithm
    of the longest path; edges that form such stars already take none. Nodes without
    an edge to another node are left out unless an edge from the node to itself names them.
    """
    given = settle(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where(
        "high IS NOT NULL AND low IS NOT NULL").distinct())
    stars = given.where("high > low")
    while not _settled(stars):
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        large = both.where("low > high").join(around, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        large = large.distinct()
        below = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(below, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = settle(small.unionByName(below.withColumnRenamed("least", "low")).distinct())
    alone = given.where("high = low").select(F.col("high").alias("id"), F.col("high").alias("component"))
    centres = stars.select(F.col("low").alias("id"), F.col("low").alias("component"))
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        centres).unionByName(alone).groupBy("id").agg(F.min("component").alias("component"))
