"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.sinks import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), where root is the component's smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are tied to
    its smallest neighbour, then its smaller ones are.  Each pass shortens all paths, so the
    passes grow with the logarithm of the longest one.  Edges are never multiplied, and each
    pass is checkpointed.
    """
    def tie(links: DataFrame, larger: bool) -> DataFrame:
        """Replace node-neighbour links by neighbour-minimum links."""
        lowest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = links.join(lowest, "a")
        if larger:
            tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                lowest.select("a", F.col("m").alias("b")))
        return tied.where("a > b").distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(tie(tie(both, larger=True), larger=False))
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
