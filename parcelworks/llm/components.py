"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.scratch import Scratch


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other, which hangs on none."""
    hung = edges.unionByName(edges.select(F.col("b").alias("a"), "b")).groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    return hung.where("low != high").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of the links ``a``, ``b`` but the components themselves.

    Alternates two steps until only stars are left: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each link
    stays one small row, so a node with many neighbours is never gathered.
    ``links`` is read several times, so it should be a stored table.
    """
    scratch, written = Scratch(links.sparkSession, "components"), None
    edges = links.select("a", "b").where("a != b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_least(both), F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.least("node", "low").alias("b"))
        # Where a node's neighbour is the smallest one, the node itself is handed to it.
        small = large.join(_least(large), F.col("a") == F.col("node")).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = scratch.write(small.distinct(), "stars")
        if written is not None:
            scratch.drop(written)
        if _all_stars(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        written = edges
