"""Jobs that land crawled API pages as typed tables and audit the crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accessgap.sources import pages as pg
from accessgap.sources import tables as tb
from accessgap.workspace import job_dir


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.API_PAGES)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a landed table as Parquet, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _land(spark: SparkSession, data_dir: str, job: str, service: str, typed) -> DataFrame:
    records = pg.land_records(_pages(spark, data_dir), [service])
    return _write_table(typed(records), f"{job_dir(spark, job, data_dir)}/landed")


def land_stop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop records of the crawl as a typed stop table."""
    return _land(spark, data_dir, "land_stop_pages", pg.STOPS_SERVICE, pg.typed_stops)


def land_station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rail station records of the crawl as a typed station table."""
    return _land(spark, data_dir, "land_station_pages", pg.STATIONS_SERVICE, pg.typed_stations)


def land_zone_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administrative zone records of the crawl as a typed zone table."""
    return _land(spark, data_dir, "land_zone_pages", pg.ZONES_SERVICE, pg.typed_zones)


def land_ridership_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stop ridership records of the crawl, month by month, as a typed table."""
    return _land(spark, data_dir, "land_ridership_pages", pg.RIDERSHIP_SERVICE, pg.typed_ridership)


def land_population_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hourly zone population records of the crawl as a typed table."""
    return _land(spark, data_dir, "land_population_pages", pg.POPULATION_SERVICE, pg.typed_population)


def land_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all five services in one generic table united by field name."""
    records = pg.land_records(_pages(spark, data_dir), list(pg.PAGE_RULES))
    return _write_table(records, f"{job_dir(spark, 'land_all_pages', data_dir)}/landed")


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and period: fetches, failures, repeats, records landed, proper end."""
    return pg.fetch_audit(_pages(spark, data_dir))


def crawl_followup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests still owed by the crawl: failed starts and data that has not ended."""
    return pg.followup_requests(_pages(spark, data_dir))
