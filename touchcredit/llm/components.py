"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import durable


def _pairs(df: DataFrame) -> DataFrame:
    return df.filter("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every node of ``links`` (a, b).

    Large-star and small-star steps alternate until nothing changes: each hangs
    the neighbours of a node on the smallest of them, so long chains halve and
    hubs only ever pass one minimum on. Every step is a join and an aggregation
    that combines before it shuffles. No links give no rows.
    """
    links = durable(_pairs(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (links.select(F.col("u").alias("id"), F.col("v").alias("component"))
                    .union(links.select("v", "v")).groupBy("id").agg(F.min("component").alias("component")))
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = _pairs(both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = durable(_pairs(small.union(least.select("u", "m"))))
