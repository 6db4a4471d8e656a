"""The underserved report month by month, and the stops that stay in it.

All months are worked out together: totals, nearest zones and ranks are taken per month
in the same steps, instead of running the study once for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessgap.functions.geo import valid_point
from accessgap.functions.numeric import DEFAULT_WEIGHTS, truncate_to_long, weighted_score
from accessgap.operators.nearest import nearest_neighbours
from accessgap.operators.ranking import add_norms_within
from accessgap.operators.totals import distinct_stops, with_row_total
from accessgap.plans import pipeline as pl
from accessgap.sources import tables as tb
from accessgap.workspace import cut_lineage, job_dir


def monthly_access(stops: DataFrame, ridership: DataFrame, zones: DataFrame, population: DataFrame, stations: DataFrame) -> DataFrame:
    """The accessibility table of each month, from that month's ridership and population.

    A stop's zone is the nearest of those with readings in the month.  A month without
    any readings has no rows.
    """
    demand = with_row_total(ridership).groupBy(F.col("USE_YM").alias("month"), F.col("STOPS_ID").alias("stop_id")).agg(
        F.sum("row_total").cast("long").alias("total_passengers")
    )
    placed = distinct_stops(stops).where(valid_point("lon", "lat")).select("stop_id", "stop_name", "lon", "lat")
    rail = pl.nearest_station_of(placed, stations).select("stop_id", F.round("station_distance_km", 2).alias("distance_km"))
    rides = cut_lineage(demand.join(placed.join(rail, "stop_id"), "stop_id"))

    people = population.groupBy(F.substring("STDR_DE_ID", 1, 6).alias("month"), F.col("ADSTRD_CODE_SE").alias("zone_code")).agg(
        F.sum("TOT_LVPOP_CO").cast("decimal(28,4)").alias("total_population")
    )
    points = pl.reproject_zone_table(zones).select("zone_code", F.col("lon").alias("zone_lon"), F.col("lat").alias("zone_lat"))
    names = zones.select(F.col("ADSTRD_CD").alias("zone_code"), F.col("ADSTRD_NM").alias("zone_name"))
    nearest = nearest_neighbours(
        rides,
        people.join(cut_lineage(points), "zone_code").join(names, "zone_code"),
        point_id="stop_id",
        target_id="zone_code",
        carry=("zone_name", "total_population"),
        target_lon="zone_lon",
        target_lat="zone_lat",
        distance_col="zone_distance_km",
        targets_valid=True,
        by=("month",),
    ).withColumn("total_population", truncate_to_long("total_population"))
    return rides.join(nearest, ["month", "stop_id"])


def monthly_reports(access: DataFrame, k: int = pl.TOP_K, weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Each month's ``k`` most underserved stops, ranked among that month's stops alone."""
    norms = {"total_population": "p_norm", "total_passengers": "b_norm", "distance_km": "d_norm"}
    scored = add_norms_within(cut_lineage(pl.eligible(access)), "month", norms).withColumn(
        "robust_score", weighted_score(*norms.values(), weights)
    )
    best = Window.partitionBy("month").orderBy(F.desc("robust_score"), "stop_id")
    # Spark keeps each task's k best before it brings a month together.
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("month", *pl.REPORT_COLUMNS)


def time_in_reports(reports: DataFrame) -> DataFrame:
    """How many monthly reports each stop is in, from when to when, and its best and worst rank."""
    return reports.groupBy("stop_id").agg(
        F.min("stop_name").alias("stop_name"),
        F.count(F.lit(1)).alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
    )


def persistent_underserved_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stops stay underserved through the year; the monthly reports are written as one table."""
    stops, stations, zones, ridership, population = (tb.read_table(spark, data_dir, name) for name in tb.RAW_TABLES)
    path = f"{job_dir(spark, 'persistent_underserved_stops', data_dir)}/monthly_reports"
    monthly_reports(monthly_access(stops, ridership, zones, population, stations)).write.mode("overwrite").parquet(path)
    return time_in_reports(spark.read.parquet(path))
