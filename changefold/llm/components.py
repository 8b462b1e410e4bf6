"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each linked node except the smallest of its component.

    ``links`` has two columns of one orderable type.  ``component`` is the
    smallest node that can be reached.  Each pass first ties the larger
    neighbours of every node to its smallest neighbour, then does so for the
    smaller ones; passes end when the links no longer change, after a number
    that grows with the logarithm of the longest path.
    """
    a, b = links.columns
    current = stored(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(),
        "components",
    )
    before = _state(current)
    while True:
        current = stored(_tie_smaller(_tie_larger(current)), "components")
        after = _state(current)
        if after == before:
            return current
        before = after


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("component", "node")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.join(lowest, "node").filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("component")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("component").alias("low"))
    others = links.join(lowest, "node").filter("component != low").select(F.col("component").alias("node"), F.col("low").alias("component"))
    return others.union(lowest).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
