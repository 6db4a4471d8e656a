"""The study's batch pipeline: demand, population, reprojection, access, report.

Each stage has a builder (DataFrames in, DataFrame out, nothing written) and
a job that writes the stage's output and reads it back, so later stages and
restarts start from the written table instead of a long lineage.

Stage outputs (CSV parts with a header, replaced whole on every run):

* ``stop_demand``    stop_id, stop_no, stop_name, lon, lat, total_passengers
* ``zone_population`` zone_code, zone_name, x_text, y_text, area_m2, total_population
* ``zone_lonlat``    zone_code, zone_name, x, y, area_m2, total_population, lon, lat
* ``access``         stop_id, stop_name, zone_code, zone_name, lon, lat,
  total_population, zone_distance_km, distance_km, total_passengers
* ``report``         the top-k underserved stops, one CSV file in rank order
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessgap.functions.geo import add_grid_lonlat, valid_point
from accessgap.functions.numeric import (
    DEFAULT_WEIGHTS,
    lenient_double,
    truncate_to_long,
    weighted_score,
)
from accessgap.operators.nearest import nearest_neighbours
from accessgap.operators.ranking import add_norms
from accessgap.operators.totals import distinct_stops, stop_demand, zone_population
from accessgap.sources import tables as tb
from accessgap.sources.csv_io import (
    export_single_csv,
    read_csv_named,
    read_csv_typed,
    write_csv_parts,
)
from accessgap.workspace import job_dir, run_stage

MIN_KM = 1.0
TOP_K = 100

STOP_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_no", T.StringType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("total_passengers", T.LongType()),
    ]
)
ZONE_POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("zone_code", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("x_text", T.StringType()),
        T.StructField("y_text", T.StringType()),
        T.StructField("area_m2", T.DoubleType()),
        T.StructField("total_population", T.DecimalType(28, 4)),
    ]
)
ZONE_LONLAT_SCHEMA = T.StructType(
    [
        T.StructField("zone_code", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("area_m2", T.DoubleType()),
        T.StructField("total_population", T.DecimalType(28, 4)),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)
ACCESS_SCHEMA = T.StructType(
    [
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("zone_code", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("total_population", T.LongType()),
        T.StructField("zone_distance_km", T.DoubleType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("total_passengers", T.LongType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("total_population", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("total_passengers", T.LongType()),
        T.StructField("p_norm", T.DoubleType()),
        T.StructField("b_norm", T.DoubleType()),
        T.StructField("d_norm", T.DoubleType()),
        T.StructField("robust_score", T.DoubleType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]


# ---------------------------------------------------------------------------
# Builders: DataFrames in, DataFrame out.


def parse_zone_points(zones: DataFrame, x_text: str, y_text: str) -> DataFrame:
    """Parse easting/northing text (white space ignored) and keep usable points.

    Adds ``x`` and ``y``; empty, unparsable, NULL or non-finite text gives
    NULL and such zones are dropped.
    """
    parsed = zones.withColumn("x", lenient_double(x_text)).withColumn("y", lenient_double(y_text))
    return parsed.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def add_lonlat(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Append ``lon`` and ``lat`` reprojected from the metre grid."""
    return add_grid_lonlat(df, x, y)


def reproject_zone_table(zones: DataFrame) -> DataFrame:
    """Every raw zone row with a parseable point: zone_code, x, y, lon, lat."""
    parsed = parse_zone_points(zones, "XCNTS_VALUE", "YDNTS_VALUE")
    return add_lonlat(parsed.select(F.col("ADSTRD_CD").alias("zone_code"), "x", "y"))


def zone_lonlat(zone_pop: DataFrame) -> DataFrame:
    """Zone population rows with usable points, reprojected to lon/lat.

    Finite metre coordinates always give finite degrees, so the result needs
    no further coordinate check.
    """
    parsed = parse_zone_points(zone_pop, "x_text", "y_text")
    return add_lonlat(
        parsed.select("zone_code", "zone_name", "x", "y", "area_m2", "total_population")
    )


def valid_stations(stations: DataFrame) -> DataFrame:
    """Station rows with usable LAT/LOT: station_id, lon, lat."""
    return stations.where(valid_point("LOT", "LAT")).select(
        F.col("BLDN_ID").alias("station_id"), F.col("LOT").alias("lon"), F.col("LAT").alias("lat")
    )


def nearest_zone_of(points: DataFrame, zones_ll: DataFrame) -> DataFrame:
    """stop_id, zone_code, zone_name, zone_population, zone_distance_km."""
    nz = nearest_neighbours(
        points,
        zones_ll.select("zone_code", "zone_name", "total_population", "lon", "lat"),
        point_id="stop_id",
        target_id="zone_code",
        carry=("zone_name", "total_population"),
        distance_col="zone_distance_km",
        targets_valid=True,
    )
    return nz.withColumnRenamed("total_population", "zone_population")


def nearest_station_of(points: DataFrame, stations: DataFrame) -> DataFrame:
    """stop_id, station_id, station_distance_km."""
    return nearest_neighbours(
        points,
        valid_stations(stations),
        point_id="stop_id",
        target_id="station_id",
        distance_col="station_distance_km",
    )


def access_table(stop_dem: DataFrame, zones_ll: DataFrame, stations: DataFrame) -> DataFrame:
    """Each stop of the demand table with its nearest populated zone and station distance.

    Population is truncated toward zero to bigint; the station distance is
    rounded half up to 2 decimals; the zone distance stays unrounded.
    """
    # Both nearest-neighbour searches and the final join read the same stops.
    points = stop_dem.where(valid_point("lon", "lat")).persist()
    nz = nearest_zone_of(points.select("stop_id", "lon", "lat"), zones_ll)
    ns = nearest_station_of(points.select("stop_id", "lon", "lat"), stations)
    # Tables with a row per stop meet by a shuffle; a broadcast would pass them through the driver.
    return (
        points.join(nz.hint("merge"), "stop_id")
        .join(ns.select("stop_id", "station_distance_km").hint("merge"), "stop_id")
        .select(
            "stop_id",
            "stop_name",
            "zone_code",
            "zone_name",
            "lon",
            "lat",
            truncate_to_long("zone_population").alias("total_population"),
            "zone_distance_km",
            F.round("station_distance_km", 2).alias("distance_km"),
            "total_passengers",
        )
    )


def eligible(access: DataFrame, min_km: float = MIN_KM) -> DataFrame:
    """Access rows whose station distance, rounded to 2 decimals, is at least ``min_km``."""
    return access.where(F.round("distance_km", 2) >= F.lit(float(min_km)))


def with_norms(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add p_norm, b_norm and d_norm (exact percent ranks) over ``rows``; returns N too."""
    base = rows.persist()
    n = base.count()
    norms = {"total_population": "p_norm", "total_passengers": "b_norm", "distance_km": "d_norm"}
    return add_norms(base, norms, n), n


def top_report(
    scored: DataFrame, k: int = TOP_K, weights: tuple[float, float, float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """The k stops with the highest score (ties: smaller stop_id), ranked 1..k."""
    top = scored.orderBy(F.col("robust_score").desc(), F.col("stop_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("robust_score").desc(), F.col("stop_id").asc())),
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), *REPORT_COLUMNS[1:])


def underserved_report(
    access: DataFrame,
    *,
    min_km: float = MIN_KM,
    k: int = TOP_K,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Filter, normalise, score and keep the top k, in that order."""
    normed, _ = with_norms(eligible(access, min_km))
    scored = normed.withColumn("robust_score", weighted_score("p_norm", "b_norm", "d_norm", weights))
    return top_report(scored, k)


# ---------------------------------------------------------------------------
# Jobs: each writes its stage output and returns it read back.


def run_stop_demand(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    stops = tb.read_table(spark, data_dir, tb.BUS_STOPS)
    ridership = tb.read_table(spark, data_dir, tb.BUS_RIDERSHIP)
    path = f"{out_dir}/stop_demand"
    write_csv_parts(stop_demand(stops, ridership), path, ["stop_id"])
    return read_csv_typed(spark, path, STOP_DEMAND_SCHEMA)


def run_zone_population(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    zones = tb.read_table(spark, data_dir, tb.ADMIN_ZONES)
    population = tb.read_table(spark, data_dir, tb.LIVING_POPULATION)
    path = f"{out_dir}/zone_population"
    write_csv_parts(zone_population(zones, population), path, ["zone_code"])
    return read_csv_typed(spark, path, ZONE_POPULATION_SCHEMA)


def run_zone_lonlat(spark: SparkSession, zone_pop_path: str, out_dir: str) -> DataFrame:
    zone_pop = read_csv_typed(spark, zone_pop_path, ZONE_POPULATION_SCHEMA)
    path = f"{out_dir}/zone_lonlat"
    write_csv_parts(zone_lonlat(zone_pop), path, ["zone_code"])
    return read_csv_typed(spark, path, ZONE_LONLAT_SCHEMA)


def run_access(
    spark: SparkSession, data_dir: str, stop_demand_path: str, zone_lonlat_path: str, out_dir: str
) -> DataFrame:
    stop_dem = read_csv_typed(spark, stop_demand_path, STOP_DEMAND_SCHEMA)
    zones_ll = read_csv_typed(spark, zone_lonlat_path, ZONE_LONLAT_SCHEMA)
    stations = tb.read_table(spark, data_dir, tb.RAIL_STATIONS)
    path = f"{out_dir}/access"
    write_csv_parts(access_table(stop_dem, zones_ll, stations), path, ["stop_id"])
    return read_csv_typed(spark, path, ACCESS_SCHEMA)


def run_report(
    spark: SparkSession,
    access_path: str,
    out_dir: str,
    *,
    min_km: float = MIN_KM,
    k: int = TOP_K,
) -> DataFrame:
    access = read_csv_typed(spark, access_path, ACCESS_SCHEMA)
    path = f"{out_dir}/report"
    export_single_csv(underserved_report(access, min_km=min_km, k=k), path, ["rank"])
    return read_csv_named(spark, path, REPORT_SCHEMA)


def pipeline_stages(spark: SparkSession, data_dir: str, out_dir: str) -> list[tuple]:
    """The stages in order: (output folder, input paths, write function)."""

    def raw(name: str) -> str:
        return tb.table_path(data_dir, name)

    return [
        (
            f"{out_dir}/stop_demand",
            [raw(tb.BUS_STOPS), raw(tb.BUS_RIDERSHIP)],
            lambda: run_stop_demand(spark, data_dir, out_dir),
        ),
        (
            f"{out_dir}/zone_population",
            [raw(tb.ADMIN_ZONES), raw(tb.LIVING_POPULATION)],
            lambda: run_zone_population(spark, data_dir, out_dir),
        ),
        (
            f"{out_dir}/zone_lonlat",
            [f"{out_dir}/zone_population"],
            lambda: run_zone_lonlat(spark, f"{out_dir}/zone_population", out_dir),
        ),
        (
            f"{out_dir}/access",
            [f"{out_dir}/stop_demand", f"{out_dir}/zone_lonlat", raw(tb.RAIL_STATIONS)],
            lambda: run_access(spark, data_dir, f"{out_dir}/stop_demand", f"{out_dir}/zone_lonlat", out_dir),
        ),
        (
            f"{out_dir}/report",
            [f"{out_dir}/access"],
            lambda: run_report(spark, f"{out_dir}/access", out_dir),
        ),
    ]


def run_all_stages(spark: SparkSession, data_dir: str, out_dir: str, *, resume: bool = True) -> DataFrame:
    """All stages in order, each from the previous stage's written output.

    The first failing stage stops the run.  Every output is written whole,
    and after a successful write the stage records a signature of its input
    files; started again after a stop, the run skips each stage whose output
    is complete for unchanged inputs and re-runs the rest, ending with the
    outputs of an uninterrupted run.
    """
    for folder, inputs, write in pipeline_stages(spark, data_dir, out_dir):
        run_stage(spark, folder, inputs, write, resume=resume)
    return read_csv_named(spark, f"{out_dir}/report", REPORT_SCHEMA)


# ---------------------------------------------------------------------------
# Queries: functions of (spark, data_dir).


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tb.read_table(spark, data_dir, name)


def stop_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each stop's demand, attach name and position; write and return the table."""
    return run_stop_demand(spark, data_dir, job_dir(spark, "stop_demand_job", data_dir))


def zone_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each zone's population over the year, attach the zone record; write it."""
    return run_zone_population(spark, data_dir, job_dir(spark, "zone_population_job", data_dir))


def zone_lonlat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and reproject the zone population table's points; write the result."""
    out = job_dir(spark, "zone_lonlat_job", data_dir)
    run_zone_population(spark, data_dir, out)
    return run_zone_lonlat(spark, f"{out}/zone_population", out)


def access_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest populated zone and nearest station distance per stop; write the table."""
    out = job_dir(spark, "access_table_job", data_dir)
    run_stop_demand(spark, data_dir, out)
    run_zone_population(spark, data_dir, out)
    run_zone_lonlat(spark, f"{out}/zone_population", out)
    return run_access(spark, data_dir, f"{out}/stop_demand", f"{out}/zone_lonlat", out)


def underserved_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stops at least 1 km from rail and export the 100 most underserved."""
    return run_all_stages(spark, data_dir, job_dir(spark, "underserved_report_job", data_dir))


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the raw tables to the exported top-100 report."""
    return run_all_stages(spark, data_dir, job_dir(spark, "full_run", data_dir))


# In-memory stage results for analyses that do not need the files.


def stop_demand_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_demand(_raw(spark, data_dir, tb.BUS_STOPS), _raw(spark, data_dir, tb.BUS_RIDERSHIP))


def zone_population_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_population(
        _raw(spark, data_dir, tb.ADMIN_ZONES), _raw(spark, data_dir, tb.LIVING_POPULATION)
    )


def zone_lonlat_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_lonlat(zone_population_frame(spark, data_dir))


def access_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_table(
        stop_demand_frame(spark, data_dir),
        zone_lonlat_frame(spark, data_dir),
        _raw(spark, data_dir, tb.RAIL_STATIONS),
    )


def report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return underserved_report(access_frame(spark, data_dir))


def reproject_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone with a parseable point, converted to longitude and latitude."""
    return reproject_zone_table(_raw(spark, data_dir, tb.ADMIN_ZONES))


def _all_stops_points(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = distinct_stops(_raw(spark, data_dir, tb.BUS_STOPS))
    return stops.where(valid_point("lon", "lat")).select("stop_id", "lon", "lat")


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop's nearest populated zone, its population and distance, however far."""
    nz = nearest_zone_of(_all_stops_points(spark, data_dir), zone_lonlat_frame(spark, data_dir))
    return nz.select("stop_id", "zone_code", "zone_name", "zone_population", "zone_distance_km")


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop's closest rail station and its planar distance."""
    return nearest_station_of(
        _all_stops_points(spark, data_dir), _raw(spark, data_dir, tb.RAIL_STATIONS)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views
# under their own names; tests compare each query with its statement.

_HOUR_SUM = " + ".join(f"HR_{h}_GET_{side}_NOPE" for h in range(24) for side in ("ON", "OFF"))

STOP_DEMAND_SQL = f"""
WITH s AS (
  SELECT NODE_ID AS stop_id, STOPS_NO AS stop_no, STOPS_NM AS stop_name, XCRD AS lon, YCRD AS lat
  FROM (SELECT *, row_number() OVER (PARTITION BY NODE_ID
                   ORDER BY STOPS_NO NULLS FIRST, STOPS_NM NULLS FIRST, XCRD NULLS FIRST,
                            YCRD NULLS FIRST, STOPS_TYPE NULLS FIRST) AS rn
        FROM bus_stops WHERE NODE_ID IS NOT NULL)
  WHERE rn = 1
), d AS (
  SELECT STOPS_ID AS stop_id, CAST(SUM({_HOUR_SUM}) AS BIGINT) AS total_passengers
  FROM bus_ridership GROUP BY STOPS_ID
)
SELECT s.stop_id, s.stop_no, s.stop_name, s.lon, s.lat, d.total_passengers
FROM s JOIN d ON s.stop_id = d.stop_id
"""

ZONE_POPULATION_SQL = """
SELECT z.ADSTRD_CD AS zone_code, z.ADSTRD_NM AS zone_name, z.XCNTS_VALUE AS x_text,
       z.YDNTS_VALUE AS y_text, z.RELM_AR AS area_m2, p.total_population
FROM admin_zones z
JOIN (SELECT ADSTRD_CODE_SE, CAST(SUM(TOT_LVPOP_CO) AS DECIMAL(28, 4)) AS total_population
      FROM living_population GROUP BY ADSTRD_CODE_SE) p
  ON z.ADSTRD_CD = p.ADSTRD_CODE_SE
"""


def _lonlat_sql(x: str, y: str) -> tuple[str, str]:
    """The zone grid's inverse series as DuckDB expressions (same parameters as the jobs)."""
    from accessgap.functions.geo import KOREA_CENTRAL_GRID as g

    radius, arc, beta, delta = g._coefficients()
    k_a = g.scale * radius
    xi = f"(({y} - {g.false_northing_m!r} + {g.scale * arc!r}) / {k_a!r})"
    eta = f"(({x} - {g.false_easting_m!r}) / {k_a!r})"
    xi_p = xi + "".join(f" - {b!r} * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})" for j, b in enumerate(beta, 1))
    eta_p = eta + "".join(f" - {b!r} * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})" for j, b in enumerate(beta, 1))
    chi = f"asin(sin({xi_p}) / cosh({eta_p}))"
    lat = f"degrees({chi}" + "".join(f" + {d!r} * sin({2 * j} * {chi})" for j, d in enumerate(delta, 1)) + ")"
    lon = f"({g.origin_lon_deg!r} + degrees(atan2(sinh({eta_p}), cos({xi_p}))))"
    return lon, lat


def _access_sql() -> str:
    lon, lat = _lonlat_sql("z.x", "z.y")
    dist = "sqrt(pow((s.lat - {b}.lat) * 111.0, 2) + pow((s.lon - {b}.lon) * 88.0, 2))"
    return f"""
WITH s AS ({STOP_DEMAND_SQL}),
sv AS (SELECT * FROM s WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
zp AS ({ZONE_POPULATION_SQL}),
zparsed AS (
  SELECT zone_code, zone_name, total_population,
         TRY_CAST(regexp_replace(x_text, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS x,
         TRY_CAST(regexp_replace(y_text, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS y
  FROM zp
),
z AS (SELECT * FROM zparsed WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)),
zl AS (SELECT zone_code, zone_name, total_population, {lon} AS lon, {lat} AS lat FROM z),
st AS (SELECT LOT AS lon, LAT AS lat FROM rail_stations
       WHERE LOT IS NOT NULL AND LAT IS NOT NULL AND isfinite(LOT) AND isfinite(LAT)),
nz AS (
  SELECT s.stop_id,
         arg_min(zl.zone_code, ({dist.format(b="zl")}, zl.zone_code)) AS zone_code,
         min({dist.format(b="zl")}) AS zone_distance_km
  FROM sv s CROSS JOIN zl GROUP BY s.stop_id
),
ns AS (
  SELECT s.stop_id, min({dist.format(b="st")}) AS km
  FROM sv s CROSS JOIN st GROUP BY s.stop_id
)
SELECT sv.stop_id, sv.stop_name, nz.zone_code, zl.zone_name, sv.lon, sv.lat,
       CAST(trunc(zl.total_population) AS BIGINT) AS total_population,
       nz.zone_distance_km,
       CAST(round(CAST(CAST(ns.km AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS distance_km,
       sv.total_passengers
FROM sv JOIN nz ON sv.stop_id = nz.stop_id
JOIN zl ON zl.zone_code = nz.zone_code
JOIN ns ON sv.stop_id = ns.stop_id
"""


ACCESS_TABLE_SQL = _access_sql()

ELIGIBLE_STOPS_SQL = f"SELECT * FROM ({ACCESS_TABLE_SQL}) WHERE distance_km >= 1.0"

SCORED_STOPS_SQL = f"""
WITH e AS ({ELIGIBLE_STOPS_SQL}),
n AS (
  SELECT *,
         percent_rank() OVER (ORDER BY total_population ASC NULLS FIRST) AS p_norm,
         percent_rank() OVER (ORDER BY total_passengers ASC NULLS FIRST) AS b_norm,
         percent_rank() OVER (ORDER BY distance_km ASC NULLS FIRST) AS d_norm
  FROM e
),
sc AS (SELECT *, CAST(0.3 AS DOUBLE) * p_norm + CAST(0.4 AS DOUBLE) * b_norm + CAST(0.3 AS DOUBLE) * d_norm AS robust_score FROM n)
SELECT stop_id, stop_name, zone_name, lon, lat, total_population, distance_km, total_passengers,
       p_norm, b_norm, d_norm, robust_score,
       CAST(row_number() OVER (ORDER BY robust_score DESC, stop_id ASC) AS BIGINT) AS rank,
       CAST(COUNT(*) OVER () AS BIGINT) AS n_eligible
FROM sc
"""

UNDERSERVED_REPORT_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, stop_id, stop_name, zone_name, lon, lat, total_population,
       distance_km, total_passengers, p_norm, b_norm, d_norm, robust_score
FROM ({SCORED_STOPS_SQL})
WHERE rank <= {TOP_K}
"""


def _parsed_zone_sql(source: str, code: str, x_text: str, y_text: str, extra: str) -> str:
    lon, lat = _lonlat_sql("x", "y")
    return f"""
SELECT {code} AS zone_code, {extra} x, y, {lon} AS lon, {lat} AS lat
FROM (
  SELECT *, TRY_CAST(regexp_replace({x_text}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS x,
            TRY_CAST(regexp_replace({y_text}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS y
  FROM {source}
)
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
"""


REPROJECT_ZONES_SQL = _parsed_zone_sql("admin_zones", "ADSTRD_CD", "XCNTS_VALUE", "YDNTS_VALUE", "")

ZONE_LONLAT_SQL = f"""
SELECT zone_code, zone_name, x, y, area_m2, total_population, lon, lat
FROM ({_parsed_zone_sql(f"({ZONE_POPULATION_SQL})", "zone_code", "x_text", "y_text", "zone_name, area_m2, total_population,")})
"""

_VALID_STOPS_SQL = """
SELECT NODE_ID AS stop_id, XCRD AS lon, YCRD AS lat
FROM (SELECT *, row_number() OVER (PARTITION BY NODE_ID
                 ORDER BY STOPS_NO NULLS FIRST, STOPS_NM NULLS FIRST, XCRD NULLS FIRST,
                          YCRD NULLS FIRST, STOPS_TYPE NULLS FIRST) AS rn
      FROM bus_stops WHERE NODE_ID IS NOT NULL)
WHERE rn = 1 AND XCRD IS NOT NULL AND YCRD IS NOT NULL AND isfinite(XCRD) AND isfinite(YCRD)
"""

STOP_ZONE_PAIRS_SQL = f"""
SELECT s.stop_id, z.zone_code,
       sqrt(pow((s.lat - z.lat) * 111.0, 2) + pow((s.lon - z.lon) * 88.0, 2)) AS distance_km
FROM ({_VALID_STOPS_SQL}) s CROSS JOIN ({ZONE_LONLAT_SQL}) z
"""

NEAREST_ZONE_SQL = f"""
WITH p AS (
  SELECT s.stop_id, z.zone_code, z.zone_name, z.total_population,
         sqrt(pow((s.lat - z.lat) * 111.0, 2) + pow((s.lon - z.lon) * 88.0, 2)) AS d
  FROM ({_VALID_STOPS_SQL}) s CROSS JOIN ({ZONE_LONLAT_SQL}) z
)
SELECT stop_id, arg_min(zone_code, (d, zone_code)) AS zone_code,
       arg_min(zone_name, (d, zone_code)) AS zone_name,
       arg_min(total_population, (d, zone_code)) AS zone_population,
       min(d) AS zone_distance_km
FROM p GROUP BY stop_id
"""
