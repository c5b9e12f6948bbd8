"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """The smallest id reachable from each linked id but itself: columns node and root.

    ``links`` has columns a and b. Alternates two steps until nothing changes:
    every node links its larger neighbours to its smallest one, then its smaller
    neighbours and itself to the smallest. The number of links never grows and
    long chains shrink by half or more in a turn. A node's smallest neighbour is
    an aggregate with partial results in each task, so a node with very many
    neighbours makes no large group.
    """
    edges = work.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links_0")
    turn, before = 0, None
    while True:
        turn += 1
        both = edges.select("a", "b").union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = work.keep(large, f"large_{turn}")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = work.keep(small.select("e.a", "e.b").where("a <> b").distinct(), f"links_{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        work.drop(f"large_{turn}")
        work.drop(f"links_{turn - 1}")
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
