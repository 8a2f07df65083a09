"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import store


def _lowest(links: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) with ``low``, the smallest of ``a`` and its neighbours.

    The minimum is aggregated before it is joined back, so that a node with very many
    links is not gathered in one task.
    """
    lows = links.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    return links.join(lows, "a")


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for each linked node.

    ``links`` has two long columns. Each round first ties all larger neighbours of a node
    to its smallest neighbour, then the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain. Links are stored after each
    round. Null ends and links of a node to itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    links = store(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return (links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))
                                 .distinct()))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a > b").distinct())
        small = _lowest(large)
        links = store(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(small.select("a", F.col("low").alias("b")))
                      .where("a > b").distinct(), "links")
