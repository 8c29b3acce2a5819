"""Connected components of a link table, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.llm import storage


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest id that each node of ``links`` (a, b) reaches: node, root.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then every node links itself and its
    smaller neighbours to the smallest of them. Both keep the components and
    shorten paths, so a few passes do. Each pass is written under ``folder``.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = storage.keep(both.where("a > b").distinct(), f"{folder}/edges-0")
    turn = 0
    while True:
        turn += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select("a", F.col("low").alias("b")).union(
            joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        found = storage.keep(small.distinct(), f"{folder}/edges-{turn}")
        stars = found.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").limit(1)
        chained = found.join(found.select(F.col("a").alias("b")).distinct(), "b").limit(1)
        edges = found
        if stars.union(chained.select("a", F.lit(1))).isEmpty():
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
