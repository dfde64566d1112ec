"""Connected components of a graph whose links lie in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsupply.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a smaller one in its component.

    ``links`` holds node pairs ``(a, b)``; a component goes by its smallest
    node. Every round links all neighbours of a node, and the node itself, to
    the smallest of them. That keeps components connected and shortens their
    paths until only stars around smallest nodes are left, which no further
    round changes. A node with very many links costs one partial minimum for
    each task and a join that adaptive execution splits.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    state = None
    while state != (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        moved = both.join(low, "a").select("low", "b").unionByName(low.select("low", F.col("a").alias("b")))
        links = saved(moved.where("low < b").distinct().select(F.col("low").alias("a"), "b"), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
