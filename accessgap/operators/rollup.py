"""Hierarchy roll-up: root, zone and stop-name nodes with weighted scores.

One ``rollup`` aggregate produces all three levels; the partial aggregate
runs map-side, so a zone holding a third of all stops is combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _common(c: str) -> Column:
    """The node's shared value when every row holds the same non-NULL value, else NULL."""
    return F.when(
        (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)
    )


def hierarchy_rollup(
    df: DataFrame,
    *,
    parent: str = "zone_name",
    child: str = "stop_name",
    value: str = "total_passengers",
    score: str = "robust_score",
    shared: tuple[str, ...] = ("distance_km", "total_population"),
) -> DataFrame:
    """Nodes of root (level 0), ``parent`` (level 1) and (``parent``, ``child``) (level 2).

    Per node: ``n_stops`` rows, ``demand`` = sum of ``value``, ``score`` =
    sum(value * score) / demand (NULL when demand is 0), and each ``shared``
    column's common value when all rows of the node agree, else NULL.  Names
    are compared exactly, so same-named children of one parent form one node.
    """
    demand = F.sum(value)
    weighted = F.sum(F.col(value).cast("double") * F.col(score))
    agg = df.rollup(parent, child).agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n_stops"),
        demand.alias("demand"),
        weighted.alias("_w"),
        *[_common(c).alias(c) for c in shared],
    )
    level = (
        F.when(F.col("_g") == 0, F.lit(2)).when(F.col("_g") == 1, F.lit(1)).otherwise(F.lit(0))
    )
    return agg.select(
        level.cast("int").alias("level"),
        F.col(parent),
        F.col(child),
        F.col("n_stops").cast("long").alias("n_stops"),
        F.col("demand").cast("long").alias("demand"),
        F.when(F.col("demand") != 0, F.col("_w") / F.col("demand")).alias("score"),
        *[F.col(c) for c in shared],
    )
