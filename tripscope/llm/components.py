"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.session import ensure_checkpoint_dir


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every node that has a link, ``node`` and the smallest node it can reach, ``root``.

    Alternating star rounds: each hooks a node's larger, then its smaller neighbours to its smallest one, until
    every component is a star. A round is a few aggregates and joins over the links and is checkpointed;
    the number of rounds grows with the logarithm of a component's size. Links to null or to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = ends.where("high > low").distinct().checkpoint()
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("next")).select(F.col("node").alias("low"), F.least("node", "next").alias("root"))
        edges = edges.join(least, "low").select("high", F.col("root").alias("low")).distinct().checkpoint()
        least = edges.groupBy("high").agg(F.min("low").alias("root"))
        hooked = edges.join(least, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = hooked.union(least.toDF("high", "low")).distinct().checkpoint()
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 31))).first())
