"""Where rail is missing and where it would help: areas, zones, feeder routes and new stations.

Questions that build on the accessibility table: which stations a stop can reach, where
underserved stops gather, which routes lead from them to rail, which dense zones lie far
from it, and which new stations would serve the most demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessgap.operators.nearest import nearest_neighbours
from accessgap.operators.within import covering_sites, linked_areas, pairs_within
from accessgap.plans import pipeline as pl
from accessgap.sources import tables as tb
from accessgap.sources.csv_io import export_single_csv, read_csv_named
from accessgap.workspace import cut_lineage, job_dir

RADIUS_KM = 1.0
LINK_KM = 0.5
SITES = 10


def is_near(distance_km: Column, radius_km: float = RADIUS_KM) -> Column:
    """Whether a distance, rounded half up to 2 decimals, is below the radius."""
    return F.round(distance_km, 2) < F.lit(float(radius_km))


def _underserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops far from rail, without those whose position was never entered (0, 0)."""
    stops = pl.eligible(pl.access_frame(spark, data_dir))
    return cut_lineage(stops.where("not (lon = 0 and lat = 0)"))


# ---------------------------------------------------------------------------
# Operators.


def stop_areas(stops: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """Each stop's connected area, with the area's number of stops and their demand."""
    placed = stops.select("stop_id", "total_passengers").join(linked_areas(stops, link_km, point_id="stop_id"), "stop_id")
    totals = placed.groupBy("area_id").agg(F.count(F.lit(1)).alias("area_stops"), F.sum("total_passengers").alias("area_passengers"))
    return placed.join(totals, "area_id").select("stop_id", "area_id", "area_stops", "area_passengers")


def station_sites(stops: DataFrame, sites: int = SITES, radius_km: float = RADIUS_KM) -> DataFrame:
    """Stops where a new station would serve the most demand not yet served, in order of choice."""
    chosen = covering_sites(
        stops, radius_km, sites, point_id="stop_id", weight="total_passengers", served=lambda d: is_near(d, radius_km)
    )
    return chosen.join(stops, "stop_id").select(
        "site_no",
        "stop_id",
        "stop_name",
        "zone_name",
        "lon",
        "lat",
        F.col("served_points").alias("served_stops"),
        F.col("served_weight").alias("served_passengers"),
    )


def feeder_links(access: DataFrame, ridership: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """For each stop far from rail, its routes, those that also call near rail, and where to change.

    The closest stop near rail is searched among those of the same route, all routes at once.
    """
    calls = ridership.select(F.col("RTE_ID").alias("route"), F.col("STOPS_ID").alias("stop_id")).distinct()
    places = access.select("stop_id", "lon", "lat", (F.col("distance_km") < radius_km).alias("near"))
    routes = cut_lineage(calls.join(places, "stop_id"))
    changes = nearest_neighbours(
        routes.where("not near"),
        routes.where("near").withColumnRenamed("stop_id", "transfer_stop_id"),
        point_id="stop_id",
        target_id="transfer_stop_id",
        distance_col="transfer_km",
        by=("route",),
    )
    per_stop = routes.where("not near").groupBy("stop_id").agg(F.count(F.lit(1)).alias("routes"))
    best = changes.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("feeder_routes"), F.min(F.struct("transfer_km", "transfer_stop_id")).alias("best")
    )
    return (
        places.where("not near")
        .select("stop_id")
        .join(per_stop, "stop_id", "left")
        .join(best, "stop_id", "left")
        .select(
            "stop_id",
            F.coalesce("routes", F.lit(0)).cast("long").alias("routes"),
            F.coalesce("feeder_routes", F.lit(0)).cast("long").alias("feeder_routes"),
            "best.transfer_stop_id",
            "best.transfer_km",
        )
    )


def zone_summary(report: DataFrame, access: DataFrame) -> DataFrame:
    """The report's zones by the demand of their underserved stops; one row per zone code."""
    stops = report.select("stop_id", "total_passengers", "total_population").join(
        access.select("stop_id", "zone_code", "zone_name"), "stop_id"
    )
    zones = stops.groupBy("zone_code").agg(
        F.min("zone_name").alias("zone_name"),
        F.count(F.lit(1)).alias("underserved_stops"),
        F.sum("total_passengers").alias("total_passengers"),
        F.max("total_population").alias("total_population"),
    )
    # The report has few rows, and so have its zones.
    order = Window.orderBy(F.desc_nulls_last("total_passengers"), "zone_code")
    return zones.select(
        F.row_number().over(order).alias("rank"),
        *zones.columns,
        (F.col("total_population") / F.col("underserved_stops")).alias("population_per_stop"),
    )


def dense_far_zones(zones: DataFrame, population: DataFrame, stations: DataFrame, min_km: float = RADIUS_KM) -> DataFrame:
    """Zones whose point is ``min_km`` or more from rail, by people per square kilometre."""
    rail = nearest_neighbours(
        zones, pl.valid_stations(stations), point_id="zone_code", target_id="station_id", targets_valid=True
    )
    far = rail.select("zone_code", F.round("distance_km", 2).alias("distance_km")).where(F.col("distance_km") >= min_km)
    readings = population.groupBy(F.col("ADSTRD_CODE_SE").alias("zone_code")).agg(
        F.sum("TOT_LVPOP_CO").cast("double").alias("total"), F.count("TOT_LVPOP_CO").alias("n")
    )
    km2 = F.when((F.col("area_m2") > 0) & (F.col("area_m2") < float("inf")), F.col("area_m2") / 1e6)
    people = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    found = (
        zones.select("zone_code", "zone_name", "area_m2")
        .join(far, "zone_code")
        .join(readings, "zone_code")
        .select("zone_code", "zone_name", people.alias("people"), (people / km2).alias("density"), "distance_km")
    )
    order = Window.orderBy(F.desc_nulls_last("density"), "zone_code")  # one row per zone
    return found.select(F.row_number().over(order).alias("rank"), *found.columns)


def with_new_stations(access: DataFrame, sites: DataFrame) -> DataFrame:
    """The accessibility table as it would be with a rail station at each site (``stop_id``, ``lon``, ``lat``)."""
    new = nearest_neighbours(
        access, sites.withColumnRenamed("stop_id", "_site"), point_id="stop_id", target_id="_site", distance_col="_new_km"
    ).select("stop_id", "_new_km")
    nearer = F.least("distance_km", F.round("_new_km", 2))
    return access.join(new, "stop_id", "left").withColumn("distance_km", nearer).select(access.columns)


def report_changes(access: DataFrame, changed: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Each stop of either report with its rank and distance from rail in both accessibility tables."""
    ranks = before.select("stop_id", F.col("rank").alias("rank_before")).join(
        after.select("stop_id", F.col("rank").alias("rank_after")), "stop_id", "full"
    )
    then = changed.select("stop_id", F.col("distance_km").alias("distance_after"))
    return (
        ranks.join(access, "stop_id")
        .join(then, "stop_id")
        .select(
            "stop_id",
            "stop_name",
            "zone_name",
            "total_passengers",
            "rank_before",
            "rank_after",
            F.col("distance_km").alias("distance_before"),
            "distance_after",
        )
    )


# ---------------------------------------------------------------------------
# Queries: functions of (spark, data_dir).


def stations_within_radius(spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM) -> DataFrame:
    """For every stop, all rail stations within the radius, with their distances."""
    stations = pl.valid_stations(tb.read_table(spark, data_dir, tb.RAIL_STATIONS))
    pairs = pairs_within(pl._all_stops_points(spark, data_dir), stations, radius_km, point_id="stop_id", target_id="station_id")
    return pairs.where(is_near(F.col("distance_km"), radius_km))


def underserved_areas(spark: SparkSession, data_dir: str, link_km: float = LINK_KM) -> DataFrame:
    """Underserved stops grouped into areas connected by short steps, across zone borders."""
    return stop_areas(_underserved(spark, data_dir), link_km)


def new_station_sites(spark: SparkSession, data_dir: str, sites: int = SITES) -> DataFrame:
    """Sites for new stations, each bringing rail near the most remaining underserved demand."""
    return station_sites(_underserved(spark, data_dir), sites)


def new_station_impact(spark: SparkSession, data_dir: str, sites: int = SITES) -> DataFrame:
    """Which stops leave, enter or move in the underserved report once the proposed stations stand.

    The report with the new stations is exported as one CSV file in rank order.
    """
    access = cut_lineage(pl.access_frame(spark, data_dir))
    chosen = station_sites(pl.eligible(access).where("not (lon = 0 and lat = 0)"), sites)
    changed = cut_lineage(with_new_stations(access, chosen.select("stop_id", "lon", "lat")))
    path = f"{job_dir(spark, 'new_station_impact', data_dir)}/report"
    export_single_csv(pl.underserved_report(changed), path, ["rank"])
    return report_changes(access, changed, pl.underserved_report(access), read_csv_named(spark, path, pl.REPORT_SCHEMA))


def underserved_feeder_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every underserved stop, the routes to stops near rail and the closest place to change."""
    access = cut_lineage(pl.access_frame(spark, data_dir))
    return feeder_links(access, tb.read_table(spark, data_dir, tb.BUS_RIDERSHIP))


def underserved_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's zones ranked by the demand of their underserved stops."""
    access = cut_lineage(pl.access_frame(spark, data_dir))
    return zone_summary(pl.underserved_report(access), access)


def dense_zones_without_rail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densely peopled zones far from any rail station, by people per square kilometre."""
    return dense_far_zones(
        pl.zone_lonlat_frame(spark, data_dir),
        tb.read_table(spark, data_dir, tb.LIVING_POPULATION),
        tb.read_table(spark, data_dir, tb.RAIL_STATIONS),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views.

_KM = "sqrt(pow((a.lat - b.lat) * 111.0, 2) + pow((a.lon - b.lon) * 88.0, 2))"
_STATIONS = "(SELECT BLDN_ID AS station_id, LOT AS lon, LAT AS lat FROM rail_stations WHERE isfinite(LOT) AND isfinite(LAT))"


def _rounded(km: str) -> str:
    """Half up to 2 decimals, by the shortest decimal form of the number."""
    return f"CAST(round(CAST(CAST({km} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


STATIONS_WITHIN_RADIUS_SQL = f"""
SELECT a.stop_id, b.station_id, {_KM} AS distance_km
FROM ({pl._VALID_STOPS_SQL}) a JOIN {_STATIONS} b ON {_KM} < 1.1
WHERE {_rounded(_KM)} < 1.0
"""

UNDERSERVED_FEEDER_LINKS_SQL = f"""
WITH access AS MATERIALIZED ({pl.ACCESS_TABLE_SQL}),
calls AS (
  SELECT DISTINCT RTE_ID, stop_id, lon, lat, distance_km < 1.0 AS near
  FROM bus_ridership JOIN access ON STOPS_ID = stop_id
),
links AS (
  SELECT a.stop_id, a.RTE_ID, b.stop_id AS other, {_KM} AS km
  FROM calls a JOIN calls b ON a.RTE_ID = b.RTE_ID AND NOT a.near AND b.near
)
SELECT s.stop_id, COALESCE(r.routes, 0) AS routes, COALESCE(f.feeder_routes, 0) AS feeder_routes,
       f.transfer_stop_id, f.transfer_km
FROM access s
LEFT JOIN (SELECT stop_id, count(*) AS routes FROM calls GROUP BY stop_id) r USING (stop_id)
LEFT JOIN (SELECT stop_id, count(DISTINCT RTE_ID) AS feeder_routes,
                  arg_min(other, (km, other)) AS transfer_stop_id, min(km) AS transfer_km
           FROM links GROUP BY stop_id) f USING (stop_id)
WHERE s.distance_km >= 1.0
"""

UNDERSERVED_ZONE_SUMMARY_SQL = f"""
WITH access AS MATERIALIZED ({pl.ACCESS_TABLE_SQL}),
zones AS (
  SELECT a.zone_code, min(a.zone_name) AS zone_name, count(*) AS underserved_stops,
         CAST(sum(r.total_passengers) AS BIGINT) AS total_passengers, max(r.total_population) AS total_population
  FROM ({pl.UNDERSERVED_REPORT_SQL}) r JOIN access a USING (stop_id) GROUP BY a.zone_code
)
SELECT CAST(row_number() OVER (ORDER BY total_passengers DESC NULLS LAST, zone_code) AS INTEGER) AS rank, *,
       total_population / underserved_stops AS population_per_stop
FROM zones
"""

DENSE_ZONES_WITHOUT_RAIL_SQL = f"""
WITH far AS (
  SELECT a.zone_code, any_value(a.zone_name) AS zone_name, any_value(a.area_m2) AS area_m2, {_rounded(f"min({_KM})")} AS distance_km
  FROM ({pl.ZONE_LONLAT_SQL}) a CROSS JOIN {_STATIONS} b GROUP BY a.zone_code
),
people AS (
  SELECT ADSTRD_CODE_SE AS zone_code, CAST(sum(TOT_LVPOP_CO) AS DOUBLE) / nullif(count(TOT_LVPOP_CO), 0) AS people
  FROM living_population GROUP BY ADSTRD_CODE_SE
),
found AS (
  SELECT zone_code, zone_name, people,
         people / CASE WHEN area_m2 > 0 AND isfinite(area_m2) THEN area_m2 / 1e6 END AS density, distance_km
  FROM far JOIN people USING (zone_code) WHERE distance_km >= 1.0
)
SELECT CAST(row_number() OVER (ORDER BY density DESC NULLS LAST, zone_code) AS INTEGER) AS rank, * FROM found
"""
