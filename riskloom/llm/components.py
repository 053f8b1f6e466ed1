"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.tables import ensure_checkpoint_dir


def _pointed(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (a) can reach (b); links has the node columns a and b.

    Every round points all neighbours of a node to the smallest among them, first the larger ones,
    then the others, and takes few rounds even for long chains. Only links are shuffled, minima are
    taken before the shuffle, and each round is checkpointed. Smallest nodes have no row of their own.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges, before = _pointed(links).checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = _pointed(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("root").alias("b"))
        edges = _pointed(small).checkpoint()
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
