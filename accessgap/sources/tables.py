"""The raw input tables of the study, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUS_STOPS = "bus_stops"
RAIL_STATIONS = "rail_stations"
ADMIN_ZONES = "admin_zones"
BUS_RIDERSHIP = "bus_ridership"
LIVING_POPULATION = "living_population"
API_PAGES = "api_pages"
SCENARIO_WEIGHTS = "scenario_weights"

RAW_TABLES = (BUS_STOPS, RAIL_STATIONS, ADMIN_ZONES, BUS_RIDERSHIP, LIVING_POPULATION)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; Parquet carries its schema, so nothing is inferred."""
    return spark.read.parquet(table_path(data_dir, name))
