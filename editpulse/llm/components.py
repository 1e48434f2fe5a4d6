"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(a, b) links to (node, component) for every node that has a link; a component's name is its least node.

    Each pass hangs the larger neighbours of a node on its least neighbour, then the
    smaller ones, so long chains fold up in a logarithmic number of passes.  A node with
    very many links costs a join that Spark can split, not one large group.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(small, "a").select("b", "m").where("b <> m").union(small.select("a", "m")).distinct()
                       .toDF("a", "b"), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
