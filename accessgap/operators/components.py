"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessgap.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for nodes with links.

    ``links`` has columns ``a`` and ``b``.  Each round ties all larger neighbours of a
    node to its smallest one, and then all smaller ones, until every node hangs on the
    smallest of its component.  The rounds grow with the logarithm of the graph, also for
    long chains.  Neighbours are never gathered in one row.
    """
    stars = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            return stars.select("node", F.col("near").alias("component")).unionByName(stars.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        lowest = larger.groupBy("node").agg(F.min("near").alias("low"))
        ends = F.explode(F.array("node", "near")).alias("node")
        stars = cut_lineage(larger.join(lowest, "node").select(ends, F.col("low").alias("near")).where("node <> near").distinct())
