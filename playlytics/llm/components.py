"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component (its smallest node) of every node in ``links`` (a, b), both integers.

    Alternates two steps until no link changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node it knows. Components shrink to stars in
    about the logarithm of their size in rounds. Minima are combined before the shuffle and
    joined back from stored tables, so a node with very many links is split across tasks.
    Repeated links and links of a node to itself are allowed; nodes without links to another
    node don't appear; no links give an empty table.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a > b").distinct()
    links = materialize(links, "component-links")
    before = None
    while True:
        # Larger neighbours: both directions, each node with the least of its neighbourhood.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        linked = both.join(materialize(least, "component-minima"), "a").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        linked = materialize(linked.where("a > b").distinct(), "component-links")
        # Smaller neighbours: each node and those below it get the least of them.
        least = materialize(linked.groupBy("a").agg(F.min("b").alias("least")), "component-minima")
        below = linked.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(below.unionByName(least.select("a", F.col("least").alias("b"))).distinct(),
                            "component-links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    # Every component is now a star: its nodes link to the smallest, which has no link itself.
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
