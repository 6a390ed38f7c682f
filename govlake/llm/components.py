"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from govlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (``a long, b long``): the smallest id that it can reach.

    Alternates two steps until nothing changes. First every node's larger
    neighbours are linked to its smallest neighbour, then every node and its
    smaller neighbours to the smallest of them. Each step is one aggregate
    and one join, and links never grow in number; the rounds needed grow with
    the logarithm of the longest path. Links in either direction, repeated
    links and links to oneself are fine; nulls are ignored.
    """
    # Every step reads its links several times, so what finds them runs once, here.
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        now = Observation()
        links = stored(links.distinct().observe(now, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("sum")), "links")
        if now.get == before:
            break
        before = now.get
    tops = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(tops)
