"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repetition and
    loops do not matter, and links with NULL are ignored. Returns ``node`` and
    ``component`` for all nodes but the smallest of each component.

    Each round hangs neighbours onto their smallest common neighbour, first for
    the larger ones and then for the smaller ones, until only stars are left.
    That takes a number of rounds logarithmic in the size of a component, and
    the links never become more than they were.
    """
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.union(lowest).distinct())
        # Stars: no node has two links, and no centre hangs on another node.
        roles = edges.select("u", F.lit(1).alias("n")).union(edges.select("v", F.lit(0)).distinct())
        if roles.groupBy("u").agg(F.count("n").alias("c"), F.sum("n").alias("n")).where("n > 0 and c > 1").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
