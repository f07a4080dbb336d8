"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.sources.tables import shared_copy


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); ``component`` is the smallest id that can be reached.

    Alternates two steps: every node hands its smallest neighbour to its larger neighbours, then to its smaller ones.
    It ends when every node is linked to the smallest of its component and to nothing else. The number of rounds
    grows with the logarithm of the longest path. Each step is a shared table, and a node's neighbours are never
    gathered in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = shared_copy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select("b", "m")
        edges = shared_copy(smaller.union(least).toDF("a", "b").distinct())
        roles = edges.select(F.col("a").alias("id"), F.lit(1).alias("linked")).union(edges.select("b", F.lit(0)).distinct())
        if not roles.groupBy("id").agg(F.sum("linked").alias("n"), F.count("*").alias("all")).where("n > 0 and all > 1").limit(1).count():
            return edges.toDF("id", "component").union(edges.select("b", "b").distinct())
