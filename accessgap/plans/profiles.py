"""Demand and population profiles: by month, by hour, by station, by age band.

Each profile aggregates the fact table first (partial aggregation map-side,
so a hub stop or a big zone is combined before the shuffle) and only then
reshapes the small per-key result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions.geo import valid_point
from accessgap.functions.numeric import require_hour_columns, row_total
from accessgap.operators.totals import distinct_stops
from accessgap.plans import pipeline as pl
from accessgap.sources import pages as pg
from accessgap.sources import tables as tb

# A ridership row registered more than this many days after its month ended
# counts as late.
LATE_AFTER_DAYS = 30


def monthly_demand(ridership: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per stop id and month: rows, passengers, and the part registered late."""
    cols = require_hour_columns(ridership)
    day = F.lit("yyyyMMdd")
    month_start = F.to_date(F.try_to_timestamp(F.concat(F.col("USE_YM"), F.lit("01")), day))
    month_end = F.last_day(month_start)
    registered = F.to_date(F.try_to_timestamp(F.col("JOB_YMD"), day))
    late = F.datediff(registered, month_end) > F.lit(late_after_days)
    rows = ridership.select(
        F.col("STOPS_ID").alias("stop_id"),
        F.col("USE_YM").alias("month"),
        row_total(cols).alias("row_total"),
        F.coalesce(late, F.lit(False)).alias("late"),
    )
    return rows.groupBy("stop_id", "month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("row_total").cast("long").alias("total_passengers"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("late_rows"),
        F.sum(F.when(F.col("late"), F.col("row_total"))).cast("long").alias("late_passengers"),
    )


def hourly_profile(ridership: DataFrame) -> DataFrame:
    """Per stop id and hour of day: boardings and alightings summed over all rows.

    Each hour column is summed on its own (NULLs skipped), then the 24 hour
    pairs of each stop are unpivoted into rows.
    """
    require_hour_columns(ridership)
    sums = ridership.groupBy(F.col("STOPS_ID").alias("stop_id")).agg(
        *[
            F.sum(f"HR_{h}_GET_{side}_NOPE").alias(f"{side.lower()}_{h}")
            for h in range(24)
            for side in ("ON", "OFF")
        ]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(h).alias("hour"), F.col(f"on_{h}").alias("boardings"), F.col(f"off_{h}").alias("alightings"))
            for h in range(24)
        ]
    )
    return sums.select("stop_id", F.inline(pairs)).select(
        "stop_id",
        F.col("hour").cast("int").alias("hour"),
        F.col("boardings").cast("long").alias("boardings"),
        F.col("alightings").cast("long").alias("alightings"),
    )


def peak_hours(profile: DataFrame) -> DataFrame:
    """Each stop's busiest hour of day (ties: earlier hour) and its share of the day.

    ``profile`` is the hourly profile; an hour's volume is boardings plus
    alightings, NULL counted as 0.  Stops with no volume get a NULL share.
    """
    vol = profile.select(
        "stop_id",
        "hour",
        (F.coalesce("boardings", F.lit(0)) + F.coalesce("alightings", F.lit(0))).alias("volume"),
    )
    per_stop = vol.groupBy("stop_id").agg(
        F.max_by(F.struct("hour", "volume"), F.struct("volume", -F.col("hour"))).alias("_p"),
        F.sum("volume").alias("day_volume"),
    )
    return per_stop.select(
        "stop_id",
        F.col("_p.hour").alias("peak_hour"),
        F.col("_p.volume").cast("long").alias("peak_volume"),
        F.col("day_volume").cast("long").alias("day_volume"),
        F.when(F.col("day_volume") > 0, F.col("_p.volume") / F.col("day_volume")).alias("peak_share"),
    )


def catchment(stop_dem: DataFrame, stops_all: DataFrame, stations: DataFrame) -> DataFrame:
    """Stops grouped by their nearest rail station, with demand and distances."""
    points = stops_all.where(valid_point("lon", "lat")).select("stop_id", "lon", "lat")
    near = pl.nearest_station_of(points, stations)
    names = stations.groupBy(F.col("BLDN_ID").alias("station_id")).agg(
        F.min("BLDN_NM").alias("station_name")
    )
    joined = near.join(stop_dem.select("stop_id", "total_passengers"), "stop_id", "left")
    return (
        joined.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_stops"),
            F.sum("total_passengers").cast("long").alias("total_passengers"),
            F.avg("station_distance_km").alias("mean_km"),
            F.max("station_distance_km").alias("max_km"),
        )
        .join(names, "station_id", "left")
        .select("station_id", "station_name", "n_stops", "total_passengers", "mean_km", "max_km")
    )


def band_profile(population: DataFrame) -> DataFrame:
    """Per zone code, sex and age band: the band's population summed over the year."""
    present = [c for c in pg.POPULATION_BAND_FIELDS if c in population.columns]
    sums = population.groupBy(F.col("ADSTRD_CODE_SE").alias("zone_code")).agg(
        *[F.sum(c).alias(c) for c in present]
    )
    bands = F.array(
        *[
            F.struct(
                F.lit(c.split("_")[0]).alias("sex"),
                F.lit(c.split("_")[1]).alias("age_band"),
                F.col(c).alias("population"),
            )
            for c in present
        ]
    )
    return sums.select("zone_code", F.inline(bands))


# ---------------------------------------------------------------------------
# Queries: functions of (spark, data_dir).


def monthly_stop_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per stop and month, with the rows and passengers registered late."""
    return monthly_demand(tb.read_table(spark, data_dir, tb.BUS_RIDERSHIP))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings and alightings per stop and hour of day over the year."""
    return hourly_profile(tb.read_table(spark, data_dir, tb.BUS_RIDERSHIP))


def peak_hour_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop's busiest hour of day and that hour's share of its daily volume."""
    return peak_hours(hourly_profile(tb.read_table(spark, data_dir, tb.BUS_RIDERSHIP)))


def station_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop assigned to its nearest rail station; per station, stops and demand."""
    stops_all = distinct_stops(tb.read_table(spark, data_dir, tb.BUS_STOPS))
    return catchment(
        pl.stop_demand_frame(spark, data_dir),
        stops_all,
        tb.read_table(spark, data_dir, tb.RAIL_STATIONS),
    )


def zone_population_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per zone by sex and age band, summed over the year."""
    return band_profile(tb.read_table(spark, data_dir, tb.LIVING_POPULATION))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views
# under their own names; tests compare each query with its statement.

_HOUR_SUM = " + ".join(f"HR_{h}_GET_{side}_NOPE" for h in range(24) for side in ("ON", "OFF"))

MONTHLY_STOP_DEMAND_SQL = f"""
WITH r AS (
  SELECT STOPS_ID, USE_YM, {_HOUR_SUM} AS row_total,
         coalesce(date_diff('day',
                            last_day(try_strptime(USE_YM || '01', '%Y%m%d')::DATE),
                            try_strptime(JOB_YMD, '%Y%m%d')::DATE) > {LATE_AFTER_DAYS}, false) AS late
  FROM bus_ridership
)
SELECT STOPS_ID AS stop_id, USE_YM AS month, COUNT(*) AS rows,
       CAST(SUM(row_total) AS BIGINT) AS total_passengers,
       CAST(SUM(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(SUM(CASE WHEN late THEN row_total END) AS BIGINT) AS late_passengers
FROM r GROUP BY STOPS_ID, USE_YM
"""

HOURLY_DEMAND_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT STOPS_ID AS stop_id, {h} AS hour,
       CAST(SUM(HR_{h}_GET_ON_NOPE) AS BIGINT) AS boardings,
       CAST(SUM(HR_{h}_GET_OFF_NOPE) AS BIGINT) AS alightings
FROM bus_ridership GROUP BY STOPS_ID"""
    for h in range(24)
)

PEAK_HOUR_STOPS_SQL = f"""
WITH p AS ({HOURLY_DEMAND_PROFILE_SQL}),
v AS (SELECT stop_id, hour, coalesce(boardings, 0) + coalesce(alightings, 0) AS volume FROM p),
ranked AS (
  SELECT stop_id, hour, volume,
         row_number() OVER (PARTITION BY stop_id ORDER BY volume DESC, hour ASC) AS rn,
         SUM(volume) OVER (PARTITION BY stop_id) AS day_volume
  FROM v
)
SELECT stop_id, CAST(hour AS INTEGER) AS peak_hour, CAST(volume AS BIGINT) AS peak_volume,
       CAST(day_volume AS BIGINT) AS day_volume,
       CASE WHEN day_volume > 0 THEN volume / day_volume END AS peak_share
FROM ranked WHERE rn = 1
"""

ZONE_POPULATION_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT ADSTRD_CODE_SE AS zone_code, '{c.split("_")[0]}' AS sex, '{c.split("_")[1]}' AS age_band,
       SUM({c}) AS population
FROM living_population GROUP BY ADSTRD_CODE_SE"""
    for c in pg.POPULATION_BAND_FIELDS
)

STATION_CATCHMENT_SQL = f"""
WITH s AS (
  SELECT NODE_ID AS stop_id, XCRD AS lon, YCRD AS lat
  FROM (SELECT *, row_number() OVER (PARTITION BY NODE_ID
                   ORDER BY STOPS_NO NULLS FIRST, STOPS_NM NULLS FIRST, XCRD NULLS FIRST,
                            YCRD NULLS FIRST, STOPS_TYPE NULLS FIRST) AS rn
        FROM bus_stops WHERE NODE_ID IS NOT NULL)
  WHERE rn = 1 AND lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)
), st AS (
  SELECT BLDN_ID, LOT, LAT FROM rail_stations
  WHERE LOT IS NOT NULL AND LAT IS NOT NULL AND isfinite(LOT) AND isfinite(LAT)
), near AS (
  SELECT s.stop_id,
         arg_min(st.BLDN_ID, (sqrt(pow((s.lat - st.LAT) * 111.0, 2) + pow((s.lon - st.LOT) * 88.0, 2)), st.BLDN_ID)) AS station_id,
         min(sqrt(pow((s.lat - st.LAT) * 111.0, 2) + pow((s.lon - st.LOT) * 88.0, 2))) AS km
  FROM s CROSS JOIN st GROUP BY s.stop_id
), demand AS (
  SELECT STOPS_ID AS stop_id, SUM({_HOUR_SUM}) AS total FROM bus_ridership GROUP BY STOPS_ID
), names AS (
  SELECT BLDN_ID, min(BLDN_NM) AS station_name FROM rail_stations GROUP BY BLDN_ID
)
SELECT near.station_id, names.station_name, COUNT(*) AS n_stops,
       CAST(SUM(demand.total) AS BIGINT) AS total_passengers,
       AVG(near.km) AS mean_km, MAX(near.km) AS max_km
FROM near LEFT JOIN demand ON near.stop_id = demand.stop_id
LEFT JOIN names ON names.BLDN_ID = near.station_id
GROUP BY near.station_id, names.station_name
"""
