"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessgap.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.a", "l.b")


def _lowest_near(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node within two links of each.

    Both steps are aggregates that join back to the links, so a node with very
    many links is never gathered in one place.
    """
    sides = _both_ways(links)
    one = sides.groupBy(F.col("a").alias("near")).agg(F.min("b").alias("low")).select("near", F.least("near", "low").alias("low"))
    return (
        sides.join(one, F.col("b") == F.col("near"))
        .groupBy(F.col("a").alias("node"))
        .agg(F.min("low").alias("low"))
        .select("node", F.least("node", "low").alias("component"))
    )


def _moved(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links between different components, as links of the components."""
    for side in ("a", "b"):
        own = labels.select(F.col("node").alias("_node"), F.col("component").alias("_to"))
        links = links.join(own, F.col(side) == F.col("_node"), "left").withColumn(side, F.coalesce("_to", side)).drop("_node", "_to")
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes with links.

    ``links`` has two long columns ``a`` and ``b``, keys that are scattered like
    hashes.  Nodes take the smallest node nearby as their component; the
    components and the links left between them form a graph of less than half
    the nodes, which is solved in turn.  (Running numbers along a chain would
    shrink it by a few nodes each time only.)
    """
    labels = stored(_lowest_near(links), "components")
    return merge_components(labels, links)


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links; nodes that ``labels`` lacks are their own."""
    between = stored(_moved(links, labels), "links")
    if between.isEmpty():
        return labels
    joined = connected_components(between).select(F.col("node").alias("from"), F.col("component").alias("to"))
    known = labels.join(joined, F.col("component") == F.col("from"), "left").select("node", F.coalesce("to", "component").alias("component"))
    new = joined.join(labels, F.col("from") == F.col("node"), "left_anti").select(F.col("from").alias("node"), F.col("to").alias("component"))
    return stored(known.unionByName(new), "components")
