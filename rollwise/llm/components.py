"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``links`` (a, b)
    reaches.

    Every round links the neighbours of a node to its smallest neighbour, first
    the larger ones, then the smaller ones, which shortens all paths until each
    component is a star around its smallest node.  Each round is written to the
    shared folder.  Nothing is gathered by node, so one node may have any number
    of links.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    pairs, before = materialise(pairs, "links"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        pairs = materialise(inner.distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
