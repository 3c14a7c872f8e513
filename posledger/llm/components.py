"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posledger.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``links`` (columns ``a``, ``b``,
    long): the component is named after its smallest node.

    Two steps alternate until nothing changes. The large star links every larger neighbour
    of a node to the smallest node around it; the small star does the same with the smaller
    ones. Trees become stars in a number of rounds that grows with the logarithm of their
    size, and no step gathers the links of one node: a node's smallest neighbour is an
    aggregate, and the join that hands it out can be split where a node has many links.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _digest(edges: DataFrame) -> tuple:
    # decimal: the sum of many 64-bit hashes does not fit a long
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node ``a`` to the smaller node ``b``."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()
