"""How far the tables carry the study: join keys, population readings, and distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions.numeric import require_hour_columns, row_total
from accessgap.operators.ranking import rows_below
from accessgap.plans import pipeline as pl
from accessgap.sources import tables as tb
from accessgap.workspace import cut_lineage

STOP_KEYS = ("NODE_ID", "STOPS_NO")
RIDERSHIP_KEYS = ("STOPS_ID", "STOPS_ARS_NO")
HOURS_OF_2025 = 8760
METRICS = {"distance": "distance_km", "population": "total_population", "passengers": "total_passengers"}


def _by_column(columns: tuple[str, ...], name: str):
    """One row per column: its name as ``name`` and its value."""
    return F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias("value")) for c in columns]))


def key_coverage(
    stops: DataFrame,
    ridership: DataFrame,
    stop_keys: tuple[str, ...] = STOP_KEYS,
    ridership_keys: tuple[str, ...] = RIDERSHIP_KEYS,
) -> DataFrame:
    """For each pair of a stop and a ridership column: matching ids, rows and passengers.

    The ridership is summed per combination of its keys in one scan; all pairs are then
    tested on those sums.  Values match as exact text.
    """
    rides = ridership.select(*ridership_keys, row_total(require_hour_columns(ridership)).alias("total"))
    sums = rides.groupBy(*ridership_keys).agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"))
    per_value = (
        sums.select("n", "total", _by_column(ridership_keys, "ridership_key"))
        .groupBy("ridership_key", "value")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    known = stops.select(_by_column(stop_keys, "stop_key")).distinct()
    matched = per_value.join(known, "value").groupBy("stop_key", "ridership_key").agg(
        F.count(F.lit(1)).alias("matched_ids"), F.sum("n").alias("matched_rows"), F.sum("total").alias("matched_passengers")
    )
    pairs = stops.sparkSession.createDataFrame([(a, b) for a in stop_keys for b in ridership_keys], "stop_key string, ridership_key string")
    return pairs.join(matched, ["stop_key", "ridership_key"], "left").fillna(0)


def reading_coverage(zones: DataFrame, population: DataFrame, hours_of_year: int = HOURS_OF_2025) -> DataFrame:
    """Per zone: the days and hours with a population reading, and their share of the year."""
    readings = (
        population.where("TMZON_PD_SE is not null and TOT_LVPOP_CO is not null")
        .select(F.col("ADSTRD_CODE_SE").alias("zone_code"), F.col("STDR_DE_ID").alias("day"), "TMZON_PD_SE")
        .distinct()
        .groupBy("zone_code", "day")
        .agg(F.count(F.lit(1)).alias("hours"))
        .groupBy("zone_code")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("hours").alias("hours"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    found = zones.select(F.col("ADSTRD_CD").alias("zone_code"), F.col("ADSTRD_NM").alias("zone_name")).join(readings, "zone_code", "left")
    hours = F.coalesce("hours", F.lit(0))
    return found.select(
        "zone_code",
        "zone_name",
        F.coalesce("days", F.lit(0)).alias("days"),
        hours.alias("hours"),
        (hours / F.lit(float(hours_of_year))).alias("coverage"),
        "first_day",
        "last_day",
    )


def equal_count_bins(rows: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """``bins`` ranges of ``column`` with about as many rows each, and their mean demand.

    Equal values share a bin, so one that many of them leave empty is absent.  Only one row
    per value is put in order.
    """
    filled = rows.where(F.col(column).isNotNull())
    values = cut_lineage(
        filled.groupBy(F.col(column).cast("double").alias("value")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("total_passengers").alias("total"), F.count("total_passengers").alias("counted")
        )
    )
    size = values.agg(F.count(F.lit(1)), F.sum("n")).first()
    ranked = rows_below(values, ["value"], "n", "below", n_values=size[0])
    number = F.floor(F.lit(bins) * F.col("below") / F.lit(size[1] or 1)) + 1
    return ranked.groupBy(number.cast("int").alias("bin")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("stops"),
        F.try_divide(F.sum("total").cast("double"), F.sum("counted")).alias("mean_passengers"),
    )


# ---------------------------------------------------------------------------
# Queries: functions of (spark, data_dir).


def stop_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much ridership each pair of stop keys would match."""
    return key_coverage(tb.read_table(spark, data_dir, tb.BUS_STOPS), tb.read_table(spark, data_dir, tb.BUS_RIDERSHIP))


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the year each zone has population readings for."""
    return reading_coverage(tb.read_table(spark, data_dir, tb.ADMIN_ZONES), tb.read_table(spark, data_dir, tb.LIVING_POPULATION))


def marginal_distributions(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Distance, population and demand over all stops, each in equally filled bins."""
    access = cut_lineage(pl.access_frame(spark, data_dir).where("not (lon = 0 and lat = 0)"))
    parts = [equal_count_bins(access, column, bins).select(F.lit(name).alias("metric"), "*") for name, column in METRICS.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views.

STOP_KEY_COVERAGE_SQL = " UNION ALL ".join(
    f"""
SELECT '{stop}' AS stop_key, '{ride}' AS ridership_key, count(DISTINCT {ride}) AS matched_ids, count(*) AS matched_rows,
       CAST(COALESCE(sum({pl._HOUR_SUM}), 0) AS BIGINT) AS matched_passengers
FROM bus_ridership WHERE {ride} IN (SELECT {stop} FROM bus_stops WHERE {stop} IS NOT NULL)"""
    for stop in STOP_KEYS
    for ride in RIDERSHIP_KEYS
)

POPULATION_COVERAGE_SQL = f"""
SELECT ADSTRD_CD AS zone_code, any_value(ADSTRD_NM) AS zone_name, count(DISTINCT STDR_DE_ID) AS days,
       count(DISTINCT STDR_DE_ID || ' ' || TMZON_PD_SE) AS hours,
       count(DISTINCT STDR_DE_ID || ' ' || TMZON_PD_SE) / {HOURS_OF_2025} AS coverage,
       min(STDR_DE_ID) AS first_day, max(STDR_DE_ID) AS last_day
FROM admin_zones LEFT JOIN (
  SELECT * FROM living_population WHERE TMZON_PD_SE IS NOT NULL AND TOT_LVPOP_CO IS NOT NULL
) ON ADSTRD_CD = ADSTRD_CODE_SE
GROUP BY ADSTRD_CD
"""

MARGINAL_DISTRIBUTIONS_SQL = f"""
WITH access AS MATERIALIZED (SELECT * FROM ({pl.ACCESS_TABLE_SQL}) WHERE NOT (lon = 0 AND lat = 0)),
tall AS ({" UNION ALL ".join(f"SELECT '{m}' AS metric, CAST({c} AS DOUBLE) AS value, total_passengers FROM access WHERE {c} IS NOT NULL" for m, c in METRICS.items())}),
binned AS (
  SELECT *, 1 + (10 * (rank() OVER (PARTITION BY metric ORDER BY value) - 1)) // count(*) OVER (PARTITION BY metric) AS bin FROM tall
)
SELECT metric, CAST(bin AS INTEGER) AS bin, min(value) AS low, max(value) AS high, count(*) AS stops, avg(total_passengers) AS mean_passengers
FROM binned GROUP BY metric, bin
"""
