"""Exact nearest-neighbour joins on a planar metric, without all-pairs work.

Targets are grouped into square cells, cells into cells four times as wide, and
so on up to a level with few cells.  Every cell carries the bounding box of its
targets and an array of what lies in it.  Each point then walks down that tree
twice:

* first along the one cell per level that promises the closest target, which
  gives the distance to some real target;
* then into every cell whose box lies no farther away than that, down to the
  targets.  A cell that is left out cannot hold the nearest one.

The work per point depends on how many boxes lie about as near as the nearest
target, not on how far that target is, so points in an area without targets cost
about as much as others.  Points so far away that distances round to the same
value tie with every target, and are compared with all of them.

Coordinates are de-duplicated on both sides first, so one that many rows share
(a third of a table stacked on 0/0, say) is solved once.

Up to a few thousand targets need no tree: they are packed into one row of blocks,
each with its bounding box, and every point meets that row in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessgap.functions.geo import KM_PER_DEG_LAT, KM_PER_DEG_LON, planar_km, valid_point

# Boxes are kept up to this relative margin beyond the distance found, which
# covers the rounding of scaled coordinates against the distance formula.
_SAFETY = 1e-9
# Width in km of the smallest cells; each level's cells are four times as wide.
_FINEST_KM = 1 / 16
_LEVELS = 10
# Targets per cell at most, where the finest cells allow it, and cells to start from.
_CELL_TARGETS = 32
_TOP_CELLS = 64
# Up to so many targets are packed into one row.
_PACKED_TARGETS = 4096
# Rows that one task of an all-pairs join makes, about.
_PAIRS_PER_TASK = 20_000_000
# Cell numbers stop here; boxes hold real coordinates, so outliers stay exact.
_MAX_CELL = 1e12
# Scaled coordinates stop here, so that their differences are finite.
_MAX_KM = 1e306


def _bounded(value: Column, limit: float) -> Column:
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))


def _scaled(degrees: str, km_per_deg: float) -> Column:
    return _bounded(F.col(degrees) * F.lit(km_per_deg), _MAX_KM)


def _parent(cell: str | Column, levels: int = 1) -> Column:
    return F.shiftright(cell, 2 * levels)


def _tree_levels(targets: DataFrame, by: list[str]) -> tuple[int, int]:
    """The levels of the lowest and highest cells to use."""
    cells = targets.groupBy(*by, "_cx", "_cy").agg(F.count(F.lit(1)).alias("_n"))
    per_level = cells.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("level"), _parent("_cx", i).alias("x"), _parent("_cy", i).alias("y"))
                    for i in range(_LEVELS)
                ]
            )
        ).alias("cell"),
        "_n",
        *by,
    )
    rows = (
        per_level.groupBy(*by, "cell")
        .agg(F.sum("_n").alias("_n"))
        .groupBy(*by, "cell.level")
        .agg(F.count(F.lit(1)).alias("cells"), F.max("_n").alias("fullest"))
        .groupBy("level")
        .agg(F.max("cells").alias("cells"), F.max("fullest").alias("fullest"))
        .collect()
    )
    lowest = max((r["level"] for r in rows if r["fullest"] <= _CELL_TARGETS), default=0)
    highest = min(
        (r["level"] for r in rows if r["cells"] <= _TOP_CELLS and r["level"] >= lowest),
        default=_LEVELS - 1,
    )
    return lowest, highest


def _boxes(cells: DataFrame, by: list[str]) -> DataFrame:
    """The cells one level up, each with the boxes of the cells in it."""
    return cells.groupBy(*by, _parent("_cx").alias("_px"), _parent("_cy").alias("_py")).agg(
        F.collect_list(_box()).alias("_inside"),
        F.min("_x0").alias("_x0"),
        F.max("_x1").alias("_x1"),
        F.min("_y0").alias("_y0"),
        F.max("_y1").alias("_y1"),
    ).withColumnsRenamed({"_px": "_cx", "_py": "_cy"})


def _box() -> Column:
    return F.struct("_cx", "_cy", "_x0", "_x1", "_y0", "_y1")


def _least_km(box: Column) -> Column:
    """No target in the box is nearer than this."""
    dx = F.greatest(box["_x0"] - F.col("_x"), F.col("_x") - box["_x1"], F.lit(0.0))
    dy = F.greatest(box["_y0"] - F.col("_y"), F.col("_y") - box["_y1"], F.lit(0.0))
    return F.sqrt(dx * dx + dy * dy)


def _most_km(box: Column) -> Column:
    """No target in the box is farther than this."""
    dx = F.greatest(F.abs(F.col("_x") - box["_x0"]), F.abs(F.col("_x") - box["_x1"]))
    dy = F.greatest(F.abs(F.col("_y") - box["_y0"]), F.abs(F.col("_y") - box["_y1"]))
    return F.sqrt(dx * dx + dy * dy)


def _packed(spots: DataFrame, by: list[str], fullest: int) -> DataFrame:
    """All targets in one row (one per group), as blocks of near ones with their boxes.

    Equal shares by longitude are each cut into equal shares by latitude, which suits
    any spread of the targets.
    """
    cuts = max(1, round(fullest**0.25))
    strips = spots.withColumn("_strip", F.ntile(cuts).over(Window.partitionBy(*by).orderBy("_tx", "_ty")))
    blocks = strips.withColumn("_block", F.ntile(cuts).over(Window.partitionBy(*by, "_strip").orderBy("_ty", "_tx")))
    edges = [F.min("_tx").alias("_x0"), F.max("_tx").alias("_x1"), F.min("_ty").alias("_y0"), F.max("_ty").alias("_y1")]
    inside = F.collect_list(F.struct("_tlon", "_tlat", "_t")).alias("_inside")
    boxes = blocks.groupBy(*by, "_strip", "_block").agg(inside, *edges)
    top = boxes.groupBy(*by).agg(F.collect_list(F.struct("_x0", "_x1", "_y0", "_y1", "_inside")).alias("_top"))
    return top.where(F.size("_top") > 0)


def _once(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, not for every element that the body visits."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def nearest_neighbours(
    points: DataFrame,
    targets: DataFrame,
    *,
    point_id: str,
    target_id: str,
    carry: tuple[str, ...] = (),
    point_lon: str = "lon",
    point_lat: str = "lat",
    target_lon: str = "lon",
    target_lat: str = "lat",
    distance_col: str = "distance_km",
    km_per_deg_lat: float = KM_PER_DEG_LAT,
    km_per_deg_lon: float = KM_PER_DEG_LON,
    targets_valid: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """For each point, the nearest target (ties: smaller ``target_id``).

    ``by`` names columns of both inputs; a point then only meets targets with equal
    values there, and the columns come first in the result.  A point may stand in
    several such groups.

    Returns ``point_id``, ``target_id``, the ``carry`` columns of that target
    (of types that can be ordered) and ``distance_col``; one row per point with
    usable coordinates.  Points and targets with a NULL, NaN or infinite
    coordinate are left out, and no targets give no rows.

    ``targets_valid`` skips the target coordinate check for targets known to be
    finite, such as reprojected points, whose long expressions the check would
    otherwise repeat.
    """
    groups = [f"_g_{i}" for i in range(len(by))]
    pts = points.where(valid_point(point_lon, point_lat)).select(
        F.col(point_id).alias("_pid"),
        F.col(point_lon).alias("_lon"),
        F.col(point_lat).alias("_lat"),
        *[F.col(c).alias(g) for c, g in zip(by, groups)],
    )
    checked = targets if targets_valid else targets.where(valid_point(target_lon, target_lat))
    carried = [f"_c_{i}" for i in range(len(carry))]
    size = F.lit(_FINEST_KM)
    # One target per coordinate: of several, the smallest id wins every tie.
    spots = (
        checked.select(
            F.col(target_lon).alias("_tlon"),
            F.col(target_lat).alias("_tlat"),
            F.struct(
                F.col(target_id).alias("_tid"), *[F.col(c).alias(n) for c, n in zip(carry, carried)]
            ).alias("_t"),
            *[F.col(c).alias(g) for c, g in zip(by, groups)],
        )
        .groupBy(*groups, "_tlon", "_tlat")
        .agg(F.min("_t").alias("_t"))
        .withColumn("_tx", _scaled("_tlon", km_per_deg_lon))
        .withColumn("_ty", _scaled("_tlat", km_per_deg_lat))
        .withColumn("_cx", F.floor(_bounded(F.col("_tx") / size, _MAX_CELL)).cast("long"))
        .withColumn("_cy", F.floor(_bounded(F.col("_ty") / size, _MAX_CELL)).cast("long"))
        .persist()
    )

    def distance(target: Column) -> Column:
        return planar_km(
            F.col("_lon"), F.col("_lat"), target["_tlon"], target["_tlat"], km_per_deg_lat, km_per_deg_lon
        )

    def best(inside: str | Column) -> Column:
        return F.array_min(F.transform(inside, lambda t: F.struct(distance(t).alias("_d"), t["_t"].alias("_t"))))

    def result(found: DataFrame) -> DataFrame:
        return found.select(
            *[F.col(g).alias(c) for c, g in zip(by, groups)],
            F.col("_pid").alias(point_id),
            F.col("_best._t._tid").alias(target_id),
            *[F.col(f"_best._t.{n}").alias(c) for c, n in zip(carry, carried)],
            F.col("_best._d").alias(distance_col),
        )

    # The work per row is much more than its size suggests, so adaptive execution, which
    # goes by size, would leave it to too few cores.
    cores = points.sparkSession.sparkContext.defaultParallelism
    fullest = spots.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    if fullest <= _PACKED_TARGETS:
        top = _packed(spots, groups, fullest)
        scaled = (
            pts.repartition(cores)
            .withColumn("_x", _scaled("_lon", km_per_deg_lon))
            .withColumn("_y", _scaled("_lat", km_per_deg_lat))
        )
        met = scaled.join(top, groups) if groups else scaled.crossJoin(F.broadcast(top))
        near = _once(
            F.array_min(F.transform("_top", _most_km)) * F.lit(1 + _SAFETY) + F.lit(_SAFETY),
            lambda reach: F.filter("_top", lambda b: _least_km(b) <= reach),
        )
        return result(met.withColumn("_best", best(F.flatten(near["_inside"]))))
    lowest, highest = _tree_levels(spots, groups)

    leaves = (
        spots.withColumn("_cx", _parent("_cx", lowest))
        .withColumn("_cy", _parent("_cy", lowest))
        .groupBy(*groups, "_cx", "_cy")
        .agg(
            F.collect_list(F.struct("_tlon", "_tlat", "_t")).alias("_inside"),
            F.min("_tx").alias("_x0"),
            F.max("_tx").alias("_x1"),
            F.min("_ty").alias("_y0"),
            F.max("_ty").alias("_y1"),
        )
    )
    levels = [leaves]
    for _ in range(lowest, highest):
        levels.append(_boxes(levels[-1], groups))
    # One row (per group) that holds the boxes of the highest level: few, whatever the number of targets.
    root = levels[-1].groupBy(*groups).agg(F.collect_list(_box()).alias("_top"))
    downwards = [level.select(*groups, "_cx", "_cy", "_inside") for level in reversed(levels)]

    def most_promising(boxes: str) -> Column:
        return F.array_min(
            F.transform(boxes, lambda b: F.struct(_most_km(b).alias("km"), b["_cx"].alias("x"), b["_cy"].alias("y")))
        )

    # Each distinct coordinate once.
    here = [*groups, "_lon", "_lat"]
    places = (
        pts.select(*here)
        .repartition(cores, *here)
        .distinct()
        .withColumn("_x", _scaled("_lon", km_per_deg_lon))
        .withColumn("_y", _scaled("_lat", km_per_deg_lat))
    )
    places = places.join(root, groups) if groups else places.crossJoin(F.broadcast(root))
    cell_keys = [*groups, "_cx", "_cy"]

    reached = places
    for depth, level in enumerate(downwards):
        cell = reached.withColumn("_cell", most_promising("_inside" if depth else "_top"))
        reached = cell.select(
            *here, "_x", "_y", "_top", F.col("_cell.x").alias("_cx"), F.col("_cell.y").alias("_cy")
        ).join(level, cell_keys)
    bounded = reached.withColumn("_reach", F.array_min(F.transform("_inside", distance))).drop("_inside")

    # A filter over exploded rows, not inside the array: there, the distance reached
    # would be worked out again for every box.
    kept = [*here, "_x", "_y", "_reach"]
    for depth, level in enumerate(downwards):
        boxes = bounded.select(*kept, F.explode("_inside" if depth else "_top").alias("_b"))
        near_enough = _least_km(F.col("_b")) <= F.col("_reach") * F.lit(1 + _SAFETY) + F.lit(_SAFETY)
        bounded = boxes.where(near_enough).select(*kept, "_b._cx", "_b._cy").join(level, cell_keys)
    found = bounded.select(*here, best("_inside").alias("_best")).groupBy(*here).agg(F.min("_best").alias("_best"))
    return result(pts.join(found.hint("merge"), here))


def all_pairs(
    points: DataFrame,
    targets: DataFrame,
    *,
    point_id: str,
    target_id: str,
    point_lon: str = "lon",
    point_lat: str = "lat",
    target_lon: str = "lon",
    target_lat: str = "lat",
    distance_col: str = "distance_km",
    targets_valid: bool = False,
) -> DataFrame:
    """Every valid point with every valid target and their planar distance.

    The output has points x targets rows by definition; it is an inspection
    tool, while the pipeline itself uses ``nearest_neighbours``.  The points are
    dealt to so many tasks that each makes about ``_PAIRS_PER_TASK`` rows, and each task
    gets all targets once, so what is moved grows with the inputs, not with the pairs.
    """
    pts = points.where(valid_point(point_lon, point_lat)).select(
        F.col(point_id).alias("_pid"), F.col(point_lon).alias("_lon"), F.col(point_lat).alias("_lat")
    )
    checked = targets if targets_valid else targets.where(valid_point(target_lon, target_lat))
    tgt = checked.select(
        F.col(target_id).alias("_tid"), F.col(target_lon).alias("_tlon"), F.col(target_lat).alias("_tlat")
    )
    pts, tgt = pts.persist(), tgt.persist()
    n_points = pts.count()
    tasks = min(n_points, max(points.sparkSession.sparkContext.defaultParallelism, n_points * tgt.count() // _PAIRS_PER_TASK))
    return pts.repartition(max(1, tasks)).crossJoin(F.broadcast(tgt)).select(
        F.col("_pid").alias(point_id),
        F.col("_tid").alias(target_id),
        planar_km("_lon", "_lat", "_tlon", "_tlat").alias(distance_col),
    )
