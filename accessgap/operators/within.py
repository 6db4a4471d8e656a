"""Joins and groups of points by distance: pairs in a radius, linked areas, covering sites.

All three work on square cells of about the radius, so the work grows with the points
that really are near each other, not with all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessgap.functions.geo import KM_PER_DEG_LAT, KM_PER_DEG_LON, grid_cell, planar_km, valid_point
from accessgap.operators.components import connected_components
from accessgap.operators.nearest import nearest_neighbours

# Cells are this much wider or narrower than the exact figure, for rounding.
_MARGIN = 1e-6


def _cells(side_km: float) -> dict[str, Column]:
    return {"_cx": grid_cell("lon", KM_PER_DEG_LON, side_km), "_cy": grid_cell("lat", KM_PER_DEG_LAT, side_km)}


def _offsets(reach: int, half: bool = False) -> Column:
    """Cell steps up to ``reach`` in each direction; ``half`` leaves out the step to the
    cell itself and one of each two opposite steps."""
    steps = [(x, y) for x in range(-reach, reach + 1) for y in range(-reach, reach + 1)]
    return F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in steps if not half or (y, x) > (0, 0)]))


def pairs_within(points: DataFrame, targets: DataFrame, radius_km: float, *, point_id: str, target_id: str) -> DataFrame:
    """Every point with each target at most ``radius_km`` away, and ``distance_km``.

    Both inputs have ``lon`` and ``lat``; rows without usable coordinates are left out.
    The targets are copied to the cells around their own, so they should be the
    smaller side.
    """
    if not radius_km > 0:
        raise ValueError("radius_km must be greater than 0")
    cells = _cells(radius_km * (1 + _MARGIN))
    left = points.where(valid_point("lon", "lat")).select(F.col(point_id).alias("_pid"), F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), *[c.alias(n) for n, c in cells.items()])
    right = (
        targets.where(valid_point("lon", "lat"))
        .select(F.col(target_id).alias("_tid"), "lon", "lat", *[c.alias(n) for n, c in cells.items()])
        .select("_tid", "lon", "lat", "_cx", "_cy", _offsets(1).alias("_step"))
        .withColumns({"_cx": F.col("_cx") + F.col("_step.x"), "_cy": F.col("_cy") + F.col("_step.y")})
    )
    met = left.join(right, ["_cx", "_cy"]).withColumn("distance_km", planar_km("_lon", "_lat", "lon", "lat"))
    return met.where(F.col("distance_km") <= radius_km).select(F.col("_pid").alias(point_id), F.col("_tid").alias(target_id), "distance_km")


def linked_areas(points: DataFrame, link_km: float, *, point_id: str) -> DataFrame:
    """``point_id`` and ``area_id``: the smallest id that can be reached by steps of at most ``link_km``.

    Cells are so small that all points in one are linked, and count as one node however
    many points they hold.  Two cells near each other are linked if their sample points
    are, and otherwise by the nearest pair between them.
    """
    if not link_km > 0:
        raise ValueError("link_km must be greater than 0")
    cells = _cells(link_km * 0.5**0.5 * (1 - _MARGIN))
    placed = points.where(valid_point("lon", "lat")).select(F.col(point_id).alias("_pid"), "lon", "lat", *[c.alias(n) for n, c in cells.items()])
    nodes = placed.groupBy("_cx", "_cy").agg(F.min("_pid").alias("node"), F.min(F.struct("lon", "lat")).alias("sample")).persist()
    near = nodes.select("*", _offsets(2, half=True).alias("_step")).select(
        F.col("node").alias("a"), F.col("sample").alias("from"), (F.col("_cx") + F.col("_step.x")).alias("_cx"), (F.col("_cy") + F.col("_step.y")).alias("_cy")
    )
    between = planar_km("from.lon", "from.lat", "sample.lon", "sample.lat")
    pairs = near.join(nodes, ["_cx", "_cy"]).select("a", F.col("node").alias("b"), (between <= link_km).alias("linked")).persist()

    spots = placed.join(nodes, ["_cx", "_cy"]).select("node", "_pid", "lon", "lat")
    open_pairs = pairs.where(~F.col("linked")).select("a", "b")
    closest = nearest_neighbours(
        open_pairs.join(spots, F.col("a") == F.col("node")),
        open_pairs.join(spots.withColumnRenamed("_pid", "_other"), F.col("b") == F.col("node")),
        point_id="_pid",
        target_id="_other",
        by=("a", "b"),
    )
    links = pairs.where("linked").select("a", "b").unionByName(closest.where(F.col("distance_km") <= link_km).select("a", "b").distinct())
    areas = connected_components(links)
    return spots.join(areas, "node", "left").select(F.col("_pid").alias(point_id), F.coalesce("component", "node").alias("area_id"))


def covering_sites(points: DataFrame, radius_km: float, sites: int, *, point_id: str, weight: str, served: Callable[[Column], Column]) -> DataFrame:
    """Up to ``sites`` points, each serving the most ``weight`` that no earlier one serves.

    ``served`` turns a distance into whether a point is served; it must not hold beyond
    ``radius_km``.  Ties go to the smaller id, a NULL weight counts 0, and the search ends
    when no point adds more than 0.  Returns site_no, ``point_id``, served_points and
    served_weight.

    Points at one spot are taken together.  What a site would add is worked out once for
    all; after each choice only sites within two radii of a chosen one are counted again.
    """
    spots = (
        points.where(valid_point("lon", "lat"))
        .groupBy("lon", "lat")
        .agg(F.min(point_id).alias("spot"), F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col(weight), F.lit(0))).alias("w"))
        .persist()
    )
    covers = pairs_within(spots, spots.withColumnRenamed("spot", "other"), radius_km, point_id="spot", target_id="other").where(served(F.col("distance_km")))
    there = spots.select(F.col("spot").alias("other"), F.col("lon").alias("o_lon"), F.col("lat").alias("o_lat"), "n", "w")
    covers = covers.select("spot", "other").join(spots.select("spot", "lon", "lat"), "spot").join(there, "other").persist()

    def gains(rows: DataFrame) -> DataFrame:
        return rows.groupBy("spot", "lon", "lat").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))

    def any_site(chosen: list, condition: Callable) -> Column:
        return reduce(lambda a, b: a | b, [condition(F.lit(s["lon"]), F.lit(s["lat"])) for s in chosen], F.lit(False))

    first_gains, chosen = gains(covers).persist(), []
    while len(chosen) < sites:
        changed = any_site(chosen, lambda lon, lat: planar_km("lon", "lat", lon, lat) <= 2 * radius_km * (1 + _MARGIN))
        taken = any_site(chosen, lambda lon, lat: served(planar_km("o_lon", "o_lat", lon, lat)))
        now = first_gains.where(~changed).unionByName(gains(covers.where(changed & ~taken))) if chosen else first_gains
        best = now.where("w > 0").orderBy(F.desc("w"), "spot").first()
        if best is None:
            break
        chosen.append(best)
    rows = [(i, s["spot"], s["n"], s["w"]) for i, s in enumerate(chosen, 1)]
    id_type = points.schema[point_id].dataType.simpleString()
    return points.sparkSession.createDataFrame(rows, f"site_no int, {point_id} {id_type}, served_points long, served_weight long")
