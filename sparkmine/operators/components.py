"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.plans.output import write_table


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller")), F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"))))
    known = edges.select(ends).groupBy("node").agg(F.sum("smaller").alias("smaller"), F.count("*").alias("n"))
    return known.where("smaller > 0 and n > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns a, b: long) to the smallest node it is connected with.

    Alternates two contractions until only stars around their smallest node are left: every
    node hands its larger neighbours, then its smaller ones, to the smallest neighbour it
    knows. This ends after a number of steps that grows with the logarithm of the longest
    path. Each step is written as a table, so a lost executor costs one step. Returns
    (node, component).
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = write_table(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "components")
        if _are_stars(edges):
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
