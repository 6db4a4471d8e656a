"""Fact totals and dimension clean-up: demand per stop, population per zone.

Both totals aggregate before they join, so the join sees one row per key
whatever the skew of the fact table (a hub stop holding a tenth of all
ridership rows is combined map-side by the partial aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessgap.functions.numeric import require_hour_columns, row_total


def with_row_total(ridership: DataFrame, hour_prefix: str = "HR_") -> DataFrame:
    """Add ``row_total``: the sum of the hourly columns, NULL if any is NULL."""
    cols = require_hour_columns(ridership, hour_prefix)
    return ridership.withColumn("row_total", row_total(cols))


def ridership_row_totals(ridership: DataFrame, hour_prefix: str = "HR_") -> DataFrame:
    """Every ridership row with its 48-hour total; repeated rows are kept."""
    cols = require_hour_columns(ridership, hour_prefix)
    return ridership.select(
        "USE_YM", "RTE_ID", "STOPS_ID", "JOB_YMD", row_total(cols).alias("row_total")
    )


def stop_demand_totals(ridership: DataFrame, hour_prefix: str = "HR_", key: str = "STOPS_ID") -> DataFrame:
    """Boardings plus alightings per ridership stop id (``key``) over all routes and months.

    A stop whose every row total is NULL gets a NULL demand (``sum`` skips
    NULLs and gives NULL for an all-NULL group).
    """
    cols = require_hour_columns(ridership, hour_prefix)
    return (
        ridership.select(F.col(key).alias("stop_id"), row_total(cols).alias("row_total"))
        .groupBy("stop_id")
        .agg(F.sum("row_total").cast("long").alias("total_passengers"))
    )


def zone_population_totals(population: DataFrame) -> DataFrame:
    """Exact decimal sum of hourly population per zone code, NULLs skipped."""
    return (
        population.select(F.col("ADSTRD_CODE_SE").alias("zone_code"), "TOT_LVPOP_CO")
        .groupBy("zone_code")
        .agg(F.sum("TOT_LVPOP_CO").cast("decimal(28,4)").alias("total_population"))
    )


def distinct_stops(stops: DataFrame, key: str = "NODE_ID") -> DataFrame:
    """One row per non-NULL ``key``: the stop row with the smallest STOPS_NO.

    Columns: stop_id, stop_no, stop_name, lon, lat, stop_type. Remaining ties
    (same key and STOPS_NO) are broken on the other columns so that the
    choice never depends on row order.
    """
    best = F.min(F.struct("STOPS_NO", "STOPS_NM", "XCRD", "YCRD", "STOPS_TYPE")).alias("s")
    return (
        stops.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("stop_id"))
        .agg(best)
        .select(
            "stop_id",
            F.col("s.STOPS_NO").alias("stop_no"),
            F.col("s.STOPS_NM").alias("stop_name"),
            F.col("s.XCRD").alias("lon"),
            F.col("s.YCRD").alias("lat"),
            F.col("s.STOPS_TYPE").alias("stop_type"),
        )
    )


def stop_demand(
    stops: DataFrame,
    ridership: DataFrame,
    hour_prefix: str = "HR_",
    *,
    stop_key: str = "NODE_ID",
    ridership_key: str = "STOPS_ID",
) -> DataFrame:
    """Each stop with ridership, with its name, position and total demand.

    Inner match on ``stop_key`` = ``ridership_key``: ridership ids without a stop
    and stops without ridership are absent.
    """
    totals = stop_demand_totals(ridership, hour_prefix, ridership_key)
    return distinct_stops(stops, stop_key).join(totals.hint("merge"), "stop_id", "inner").select(
        "stop_id", "stop_no", "stop_name", "lon", "lat", "total_passengers"
    )


def zone_population(zones: DataFrame, population: DataFrame) -> DataFrame:
    """Each zone with population rows, with its raw coordinate text and total.

    Inner match on ADSTRD_CD = ADSTRD_CODE_SE as exact text; codes are never
    trimmed or cast, so leading zeros survive.
    """
    totals = zone_population_totals(population)
    return zones.select(
        F.col("ADSTRD_CD").alias("zone_code"),
        F.col("ADSTRD_NM").alias("zone_name"),
        F.col("XCNTS_VALUE").alias("x_text"),
        F.col("YDNTS_VALUE").alias("y_text"),
        F.col("RELM_AR").alias("area_m2"),
    ).join(totals, "zone_code", "inner")
