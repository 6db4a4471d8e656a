"""Analyses over the accessibility table and the underserved report.

Scoring of every eligible stop, what-if re-weighting, the dashboard's
listing and export, map points, zone roll-ups, correlations, a demand
regression, approximate scoring for very large stop sets, and a check of
zone assignments against the overall nearest zone.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessgap.functions.geo import is_finite
from accessgap.functions.numeric import (
    DEFAULT_WEIGHTS,
    ZERO_TOTAL_WEIGHT,
    normalize_weights,
    weighted_score,
    weighted_score_columns,
)
from accessgap.operators.nearest import nearest_neighbours
from accessgap.operators.ranking import approx_norms, contenders, ordinal_rank
from accessgap.operators.rollup import hierarchy_rollup
from accessgap.operators.stats import correlation, linear_fit
from accessgap.plans import pipeline as pl
from accessgap.sources.csv_io import export_single_csv, read_csv_named
from accessgap.sources import tables as tb
from accessgap.workspace import job_dir

REPORT_REQUIRED = ("lon", "lat", "total_passengers", "distance_km", "robust_score")

SCORED_COLUMNS = [
    "stop_id",
    "stop_name",
    "zone_name",
    "lon",
    "lat",
    "total_population",
    "distance_km",
    "total_passengers",
    "p_norm",
    "b_norm",
    "d_norm",
    "robust_score",
]

DASHBOARD_SCHEMA = T.StructType(
    [
        *pl.REPORT_SCHEMA.fields,
        T.StructField("dynamic_score", T.DoubleType()),
    ]
)
DASHBOARD_COLUMNS = [f.name for f in DASHBOARD_SCHEMA.fields]


def complete_report_rows(report: DataFrame) -> DataFrame:
    """Report rows that can be drawn: position, demand, distance and score present."""
    cond = None
    for c in REPORT_REQUIRED:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return report.where(cond)


# ---------------------------------------------------------------------------
# Scoring every eligible stop.


def score_eligible(
    access: DataFrame,
    *,
    min_km: float = pl.MIN_KM,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> tuple[DataFrame, int]:
    """Norms and weighted score of every eligible stop, and the number N of them."""
    normed, n = pl.with_norms(pl.eligible(access, min_km))
    return normed.withColumn("robust_score", weighted_score("p_norm", "b_norm", "d_norm", weights)), n


def score_all(
    access: DataFrame,
    *,
    min_km: float = pl.MIN_KM,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Norms, weighted score, overall rank and N for every eligible stop."""
    scored, n = score_eligible(access, min_km=min_km, weights=weights)
    ranked = ordinal_rank(scored, "robust_score", "stop_id", "rank", n_rows=n)
    return ranked.select(
        *SCORED_COLUMNS,
        F.col("rank").cast("long").alias("rank"),
        F.lit(n).cast("long").alias("n_eligible"),
    )


def approx_score_all(
    access: DataFrame,
    *,
    min_km: float = pl.MIN_KM,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Approximate norms (within 0.01) and score for every eligible stop.

    All three norms come from one aggregate pass over the eligible stops
    (quantile sketches) and no shuffle of the stops themselves, which suits
    very large stop sets.
    """
    base = pl.eligible(access, min_km).persist()
    n = base.count()
    norms = {"total_population": "p_norm", "total_passengers": "b_norm", "distance_km": "d_norm"}
    out = approx_norms(base, norms, n)
    return out.withColumn("robust_score", weighted_score("p_norm", "b_norm", "d_norm", weights))


# ---------------------------------------------------------------------------
# Scenarios and the dashboard.


def scenario_shares(scenarios: DataFrame) -> DataFrame:
    """scenario_id and its three weights divided by their total (0.333 each without one).

    A missing, negative, NaN or infinite weight fails the job.
    """
    weights = [F.col(c) for c in ("w_pop", "w_on", "w_dist")]
    usable = F.lit(True)
    for w in weights:
        usable = usable & is_finite(w) & (w >= 0)
    total = weights[0] + weights[1] + weights[2]
    message = F.concat(F.lit("weights must be finite and not negative in scenario "), F.col("scenario_id"))
    return scenarios.select(
        "scenario_id",
        *[
            F.when(~F.coalesce(usable, F.lit(False)), F.raise_error(message).cast("double"))
            .when(total > 0, w / total)
            .otherwise(F.lit(ZERO_TOTAL_WEIGHT))
            .alias(name)
            for w, name in zip(weights, ("w_pop", "w_on", "w_dist"))
        ],
    )


def select_zones(df: DataFrame, zones: Sequence[str] | None) -> DataFrame:
    """Keep rows whose zone_name equals a selected name; an empty selection keeps all."""
    if not zones:
        return df
    return df.where(F.col("zone_name").isin(list(zones)))


def rank_scenarios(
    scored: DataFrame,
    scenarios: DataFrame,
    *,
    k: int = pl.TOP_K,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """The ``k`` best stops under each scenario's weights, with the stops' frozen norms.

    ``scenarios`` holds scenario_id, w_pop, w_on and w_dist (see
    ``scenario_shares``).  Stops are ordered by dynamic_score descending, ties by
    smaller stop_id.

    All scenarios are ranked in one pass.  Scenarios with equal shares have equal
    rankings, so each different weighting is ranked once: sliders with eleven steps
    allow at most 1,331 of them, however many scenarios there are, which is what
    bounds the broadcast.  Every task keeps its own k best per weighting before rows
    are shuffled.
    """
    shares = scenario_shares(scenarios)
    weights = ["w_pop", "w_on", "w_dist"]
    order = Window.partitionBy(*weights).orderBy(F.col("dynamic_score").desc(), F.col("stop_id").asc())
    ranked = (
        select_zones(scored, zones)
        .select("stop_id", "p_norm", "b_norm", "d_norm")
        .crossJoin(F.broadcast(shares.select(*weights).distinct()))
        .select(
            *weights,
            "stop_id",
            weighted_score_columns("p_norm", "b_norm", "d_norm", *weights).alias("dynamic_score"),
        )
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )
    return shares.join(ranked, weights).select("scenario_id", "rank", "stop_id", "dynamic_score")


def dashboard_view(
    report: DataFrame,
    *,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """The report re-scored under user weights (normalised to sum to one).

    Rows missing position, demand, distance or score are dropped; a
    non-empty zone selection keeps matching zones without re-normalising;
    rows are ranked by dynamic_score descending, ties by smaller stop_id.
    """
    w = normalize_weights(*weights)
    rows = select_zones(complete_report_rows(report), zones)
    rows = rows.withColumn("dynamic_score", weighted_score("p_norm", "b_norm", "d_norm", w))
    order = Window.orderBy(F.col("dynamic_score").desc(), F.col("stop_id").asc())
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).select(*DASHBOARD_COLUMNS)


def run_dashboard(
    spark: SparkSession,
    report_path: str,
    out_dir: str,
    *,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Read the exported report, re-score it and export the result with a BOM."""
    report = read_csv_named(spark, report_path, pl.REPORT_SCHEMA)
    view = dashboard_view(report, weights=weights, zones=zones)
    # A folder for each choice, so that one export never replaces another that is still read.
    choice = json.dumps([[float(w) for w in weights], sorted(set(zones or []))])
    path = f"{out_dir}/scenario/{hashlib.sha256(choice.encode()).hexdigest()[:16]}"
    export_single_csv(view, path, ["rank"], bom=True)
    return read_csv_named(spark, path, DASHBOARD_SCHEMA)


def listing(view: DataFrame, n: int = 100) -> DataFrame:
    """The dashboard's six-column listing (plus rank and stop_id), first n rows."""
    return view.where(F.col("rank") <= n).select(
        "rank",
        "stop_id",
        "stop_name",
        "zone_name",
        "distance_km",
        "total_population",
        "total_passengers",
        "dynamic_score",
    )


def map_layer(report: DataFrame) -> DataFrame:
    """Map points: position, label, bubble size from demand, colour from score."""
    return complete_report_rows(report).select(
        "stop_id",
        F.col("stop_name").alias("label"),
        "lon",
        "lat",
        F.col("total_passengers").alias("size"),
        F.col("robust_score").alias("colour"),
        "zone_name",
        "total_population",
        "distance_km",
    )


def zone_name_list(report: DataFrame) -> DataFrame:
    """Distinct non-NULL zone names of the report in code point order, numbered from 1."""
    names = complete_report_rows(report).where(F.col("zone_name").isNotNull()).select("zone_name").distinct()
    return names.select(
        F.row_number().over(Window.orderBy("zone_name")).cast("int").alias("position"), "zone_name"
    )


def zone_concentration(access: DataFrame, report: DataFrame) -> DataFrame:
    """Per assigned zone: its stops, its underserved stops, and how over-represented it is.

    lift = (zone's share of the report's stops) / (zone's share of all
    access stops); above 1 the zone holds more underserved stops than its
    size alone explains.  NULL when the report is empty.
    """
    per_zone = access.groupBy("zone_code").agg(
        F.first("zone_name", ignorenulls=True).alias("zone_name"),
        F.count(F.lit(1)).cast("long").alias("stops"),
    )
    flagged = report.select("stop_id").join(access.select("stop_id", "zone_code"), "stop_id")
    in_report = flagged.groupBy("zone_code").agg(F.count(F.lit(1)).cast("long").alias("underserved"))
    n_all = access.count()
    n_report = flagged.count()
    underserved = F.coalesce("underserved", F.lit(0))
    lift = (
        (underserved / F.lit(float(n_report))) / (F.col("stops") / F.lit(float(n_all)))
        if n_report > 0
        else F.lit(None).cast("double")
    )
    return per_zone.join(in_report, "zone_code", "left").select(
        "zone_code",
        "zone_name",
        "stops",
        underserved.cast("long").alias("underserved"),
        (underserved / F.col("stops")).alias("underserved_share"),
        lift.alias("lift"),
    )


def far_assignments(access: DataFrame, zones_all: DataFrame) -> DataFrame:
    """Stops whose assigned populated zone is not the overall nearest zone point."""
    nearest = nearest_neighbours(
        access.select("stop_id", "lon", "lat"),
        zones_all.select("zone_code", "lon", "lat"),
        point_id="stop_id",
        target_id="zone_code",
        distance_col="nearest_km",
        targets_valid=True,
    ).withColumnRenamed("zone_code", "nearest_zone_code")
    return (
        access.select(
            "stop_id",
            F.col("zone_code").alias("assigned_zone_code"),
            F.col("zone_distance_km").alias("assigned_km"),
        )
        .join(nearest.hint("merge"), "stop_id")
        .where(F.col("assigned_zone_code") != F.col("nearest_zone_code"))
        .select("stop_id", "assigned_zone_code", "assigned_km", "nearest_zone_code", "nearest_km")
    )


# ---------------------------------------------------------------------------
# Queries: functions of (spark, data_dir).


def eligible_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rows whose rounded station distance is at least one kilometre."""
    return pl.eligible(pl.access_frame(spark, data_dir))


def scored_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible stop with its three norms, weighted score and overall rank."""
    return score_all(pl.access_frame(spark, data_dir))


def approx_scored_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate norms and score of every eligible stop, for very large stop sets."""
    return approx_score_all(pl.access_frame(spark, data_dir)).select(
        "stop_id", "p_norm", "b_norm", "d_norm", "robust_score"
    )


def approx_underserved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-100 report ranked on approximate norms."""
    scored = approx_score_all(pl.access_frame(spark, data_dir))
    return pl.top_report(scored)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's map layer."""
    return map_layer(pl.report_frame(spark, data_dir))


def distance_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over the top-100 report: does demand move with distance from rail?"""
    return correlation(complete_report_rows(pl.report_frame(spark, data_dir)), "distance_km", "total_passengers")


def population_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over the top-100 report: does demand move with zone population?"""
    return correlation(
        complete_report_rows(pl.report_frame(spark, data_dir)), "total_population", "total_passengers"
    )


def access_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over every stop: demand against distance from rail and against population."""
    access = pl.access_frame(spark, data_dir).persist()
    dist = correlation(access, "distance_km", "total_passengers").select(
        F.lit("distance").alias("question"), "*"
    )
    pop = correlation(access, "total_population", "total_passengers").select(
        F.lit("population").alias("question"), "*"
    )
    return dist.unionByName(pop)


def demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of demand on zone population and distance, eligible stops."""
    fit = linear_fit(
        pl.eligible(pl.access_frame(spark, data_dir)), "total_passengers", "total_population", "distance_km"
    )
    return fit.select(
        "n",
        "intercept",
        F.col("coef_1").alias("coef_population"),
        F.col("coef_2").alias("coef_distance"),
        "r2",
    )


def zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct zone names of the report, sorted, for choosing a zone selection."""
    return zone_name_list(pl.report_frame(spark, data_dir))


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report rolled up root -> zone -> stop name with demand and weighted score."""
    return hierarchy_rollup(complete_report_rows(pl.report_frame(spark, data_dir)))


def zone_rollup_all_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible stop rolled up root -> zone -> stop name."""
    scored, _ = score_eligible(pl.access_frame(spark, data_dir))
    return hierarchy_rollup(scored.where(F.col("total_passengers").isNotNull()))


def underserved_zone_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the most underserved stops concentrate in certain zones? Per zone, with a lift."""
    access = pl.access_frame(spark, data_dir).persist()
    return zone_concentration(access, pl.underserved_report(access))


def far_zone_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops assigned to a populated zone that is not the nearest zone point overall."""
    return far_assignments(pl.access_frame(spark, data_dir).persist(), pl.reproject_zones(spark, data_dir))


def dashboard_scenario_job(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Re-score the exported report under user weights and export the result."""
    out = job_dir(spark, "dashboard_scenario_job", data_dir)
    pl.run_all_stages(spark, data_dir, out)
    return run_dashboard(spark, f"{out}/report", out, weights=weights, zones=zones)


def scenario_ranking(
    spark: SparkSession, data_dir: str, k: int = pl.TOP_K, zones: Sequence[str] | None = None
) -> DataFrame:
    """The ``k`` best of all eligible stops under each of the planners' weightings.

    Only stops that can be among the ``k`` best at all are scored under every weighting.
    """
    scored, _ = score_eligible(pl.access_frame(spark, data_dir))
    stops = select_zones(scored, zones).select("stop_id", "p_norm", "b_norm", "d_norm")
    stops = contenders(stops, ["p_norm", "b_norm", "d_norm"], k)
    return rank_scenarios(stops, tb.read_table(spark, data_dir, tb.SCENARIO_WEIGHTS), k=k)


def report_scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stops of the underserved report in their order under each of the planners' weightings."""
    report = complete_report_rows(pl.report_frame(spark, data_dir))
    return rank_scenarios(report, tb.read_table(spark, data_dir, tb.SCENARIO_WEIGHTS))


def zone_listing(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboard's listing of the re-weighted report, best first, at most 100 rows."""
    return listing(dashboard_scenario_job(spark, data_dir, weights, zones))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views
# under their own names; tests compare each query with its statement.

_COMPLETE_REPORT_SQL = f"""
SELECT * FROM ({pl.UNDERSERVED_REPORT_SQL})
WHERE lon IS NOT NULL AND lat IS NOT NULL AND total_passengers IS NOT NULL
  AND distance_km IS NOT NULL AND robust_score IS NOT NULL
"""

MAP_POINTS_SQL = f"""
SELECT stop_id, stop_name AS label, lon, lat, total_passengers AS size, robust_score AS colour,
       zone_name, total_population, distance_km
FROM ({_COMPLETE_REPORT_SQL})
"""

ZONE_NAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY zone_name) AS INTEGER) AS position, zone_name
FROM (SELECT DISTINCT zone_name FROM ({_COMPLETE_REPORT_SQL}) WHERE zone_name IS NOT NULL)
"""

ZONE_ROLLUP_SQL = f"""
SELECT CAST(CASE GROUPING(zone_name, stop_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       zone_name, stop_name,
       COUNT(*) AS n_stops,
       CAST(SUM(total_passengers) AS BIGINT) AS demand,
       CASE WHEN SUM(total_passengers) <> 0
            THEN SUM(CAST(total_passengers AS DOUBLE) * robust_score) / SUM(total_passengers) END AS score,
       CASE WHEN COUNT(distance_km) = COUNT(*) AND MIN(distance_km) = MAX(distance_km)
            THEN MIN(distance_km) END AS distance_km,
       CASE WHEN COUNT(total_population) = COUNT(*) AND MIN(total_population) = MAX(total_population)
            THEN MIN(total_population) END AS total_population
FROM ({_COMPLETE_REPORT_SQL})
GROUP BY ROLLUP (zone_name, stop_name)
"""

FAR_ZONE_ASSIGNMENTS_SQL = f"""
WITH a AS ({pl.ACCESS_TABLE_SQL}),
p AS (
  SELECT a.stop_id, a.zone_code AS assigned_zone_code, a.zone_distance_km AS assigned_km, z.zone_code,
         sqrt(pow((a.lat - z.lat) * 111.0, 2) + pow((a.lon - z.lon) * 88.0, 2)) AS d
  FROM a CROSS JOIN ({pl.REPROJECT_ZONES_SQL}) z
),
n AS (
  SELECT stop_id, any_value(assigned_zone_code) AS assigned_zone_code, any_value(assigned_km) AS assigned_km,
         arg_min(zone_code, (d, zone_code)) AS nearest_zone_code, min(d) AS nearest_km
  FROM p GROUP BY stop_id
)
SELECT stop_id, assigned_zone_code, assigned_km, nearest_zone_code, nearest_km
FROM n WHERE assigned_zone_code <> nearest_zone_code
"""

ZONE_ROLLUP_ALL_STOPS_SQL = ZONE_ROLLUP_SQL.replace(
    f"FROM ({_COMPLETE_REPORT_SQL})",
    f"FROM ({pl.SCORED_STOPS_SQL}) WHERE total_passengers IS NOT NULL",
)

DASHBOARD_SCENARIO_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dynamic_score DESC, stop_id ASC) AS INTEGER) AS rank,
       stop_id, stop_name, zone_name, lon, lat, total_population, distance_km, total_passengers,
       p_norm, b_norm, d_norm, robust_score, dynamic_score
FROM (
  SELECT *, CAST(0.3 AS DOUBLE) * p_norm + CAST(0.4 AS DOUBLE) * b_norm + CAST(0.3 AS DOUBLE) * d_norm
            AS dynamic_score
  FROM ({_COMPLETE_REPORT_SQL})
)
"""

ZONE_LISTING_SQL = f"""
SELECT rank, stop_id, stop_name, zone_name, distance_km, total_population, total_passengers, dynamic_score
FROM ({DASHBOARD_SCENARIO_SQL}) WHERE rank <= 100
"""


def _correlation_sql(source: str, x: str, y: str) -> str:
    return f"""
WITH p AS (SELECT CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM ({source})
           WHERE {x} IS NOT NULL AND {y} IS NOT NULL),
r AS (SELECT x, y,
             rank() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
      FROM p)
SELECT COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson,
       CASE WHEN COUNT(*) >= 2 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
            THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
FROM r
"""


DISTANCE_DEMAND_CORRELATION_SQL = _correlation_sql(_COMPLETE_REPORT_SQL, "distance_km", "total_passengers")
POPULATION_DEMAND_CORRELATION_SQL = _correlation_sql(_COMPLETE_REPORT_SQL, "total_population", "total_passengers")
ACCESS_CORRELATIONS_SQL = (
    f"SELECT 'distance' AS question, * FROM ({_correlation_sql(pl.ACCESS_TABLE_SQL, 'distance_km', 'total_passengers')})"
    "\nUNION ALL\n"
    f"SELECT 'population' AS question, * FROM ({_correlation_sql(pl.ACCESS_TABLE_SQL, 'total_population', 'total_passengers')})"
)

UNDERSERVED_ZONE_CONCENTRATION_SQL = f"""
WITH a AS ({pl.ACCESS_TABLE_SQL}),
r AS (SELECT stop_id FROM ({pl.UNDERSERVED_REPORT_SQL})),
z AS (SELECT zone_code, first(zone_name) FILTER (WHERE zone_name IS NOT NULL) AS zone_name, COUNT(*) AS stops
      FROM a GROUP BY zone_code),
u AS (SELECT a.zone_code, COUNT(*) AS underserved FROM a JOIN r ON a.stop_id = r.stop_id GROUP BY a.zone_code),
t AS (SELECT (SELECT COUNT(*) FROM a) AS n_all, (SELECT COUNT(*) FROM a JOIN r ON a.stop_id = r.stop_id) AS n_rep)
SELECT z.zone_code, z.zone_name, z.stops, CAST(coalesce(u.underserved, 0) AS BIGINT) AS underserved,
       coalesce(u.underserved, 0) / z.stops AS underserved_share,
       CASE WHEN t.n_rep > 0
            THEN (coalesce(u.underserved, 0) / t.n_rep) / (z.stops / t.n_all) END AS lift
FROM z LEFT JOIN u ON z.zone_code = u.zone_code CROSS JOIN t
"""

DEMAND_REGRESSION_SQL = f"""
WITH e AS (
  SELECT CAST(total_passengers AS DOUBLE) AS y, CAST(total_population AS DOUBLE) AS a,
         CAST(distance_km AS DOUBLE) AS b
  FROM ({pl.ELIGIBLE_STOPS_SQL})
  WHERE total_passengers IS NOT NULL AND total_population IS NOT NULL AND distance_km IS NOT NULL
),
m AS (
  SELECT COUNT(*) AS n, avg(y) AS my, avg(a) AS ma, avg(b) AS mb,
         covar_pop(a, a) AS vaa, covar_pop(b, b) AS vbb, covar_pop(a, b) AS vab,
         covar_pop(a, y) AS vay, covar_pop(b, y) AS vby, covar_pop(y, y) AS vyy
  FROM e
),
s AS (
  SELECT *, vaa * vbb - vab * vab AS det,
         n >= 3 AND vaa * vbb > 0 AND vaa * vbb - vab * vab > 1e-12 * (vaa * vbb) AS ok
  FROM m
),
c AS (
  SELECT *, CASE WHEN ok THEN (vbb * vay - vab * vby) / det END AS b1,
            CASE WHEN ok THEN (vaa * vby - vab * vay) / det END AS b2
  FROM s
)
SELECT n, CASE WHEN ok THEN my - b1 * ma - b2 * mb END AS intercept,
       b1 AS coef_population, b2 AS coef_distance,
       CASE WHEN ok AND vyy > 0 THEN 1.0 - (vyy - (b1 * vay + b2 * vby)) / vyy END AS r2
FROM c
"""


def _scenario_sql(source: str) -> str:
    return f"""
WITH t AS (SELECT *, w_pop + w_on + w_dist AS total FROM scenario_weights),
w AS (
  SELECT scenario_id,
         CASE WHEN total > 0 THEN w_pop / total ELSE CAST(0.333 AS DOUBLE) END AS w_pop,
         CASE WHEN total > 0 THEN w_on / total ELSE CAST(0.333 AS DOUBLE) END AS w_on,
         CASE WHEN total > 0 THEN w_dist / total ELSE CAST(0.333 AS DOUBLE) END AS w_dist
  FROM t
),
d AS (
  SELECT w.scenario_id, s.stop_id,
         w.w_pop * s.p_norm + w.w_on * s.b_norm + w.w_dist * s.d_norm AS dynamic_score
  FROM ({source}) s CROSS JOIN w
)
SELECT scenario_id,
       CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY dynamic_score DESC, stop_id) AS INTEGER) AS rank,
       stop_id, dynamic_score
FROM d QUALIFY rank <= 100
"""


SCENARIO_RANKING_SQL = _scenario_sql(pl.SCORED_STOPS_SQL)
REPORT_SCENARIO_SWEEP_SQL = _scenario_sql(_COMPLETE_REPORT_SQL)
