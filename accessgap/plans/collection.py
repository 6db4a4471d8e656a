"""From the open-data API to the report: crawl, keep the pages, land them, run the study.

A crawl adds its responses to a page table as one more folder.  The landing rules take
the latest successful fetch of each page, so a second crawl replaces records instead of
doubling them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.plans import pipeline as pl
from accessgap.sources import pages as pg
from accessgap.sources import tables as tb
from accessgap.sources.crawl import Fetch, crawl
from accessgap.workspace import cut_lineage, job_dir, run_stage


def crawl_to_table(
    spark: SparkSession,
    year: int,
    fetch: Fetch,
    pages_path: str,
    *,
    retries: int = 2,
    pause_s: float = 0.1,
    at_once: int = 16,
) -> DataFrame:
    """Crawl all services for ``year``, add the responses to the page table, report the requests.

    Returns one row per request: service, period, start_idx, end_idx, attempts and the
    records received.  Each request is sent once per crawl, as the responses are stored
    before anything else reads them.  Raises ``PageFetchError`` when a request never
    succeeded; the responses are kept all the same.
    """
    folder = f"{pages_path}/crawl={uuid.uuid4().hex}"
    crawl(spark, year, fetch, retries=retries, pause_s=pause_s, at_once=at_once).write.parquet(folder)
    responses = spark.read.parquet(folder)
    requests = pg.page_metadata(responses).groupBy("service", "period", "start_idx").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), F.max("ok").alias("ok"), F.max(F.when(F.col("ok"), F.col("n_rows"))).alias("records")
    )
    failed = requests.where(~F.col("ok")).select("service", "period", "start_idx").first()
    if failed:
        raise pg.PageFetchError(f"no attempt succeeded: {failed['service']}/{failed['period'] or '-'}@{failed['start_idx']}")
    return requests.select(
        "service", "period", "start_idx", (F.col("start_idx") + pg.PAGE_SIZE - 1).cast("int").alias("end_idx"), "attempts", "records"
    )


def _first_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """Of records with equal keys, the one that the API lists first."""
    rest = [c for c in records.columns if c not in keys]
    best = F.min_by(F.struct(*rest), F.struct("start_idx", "row_pos")).alias("_r")
    return records.groupBy(*keys).agg(best).select(*keys, "_r.*")


def land_tables(spark: SparkSession, pages: DataFrame, pages_path: str, out_dir: str) -> str:
    """Land all five services under ``out_dir`` as the study's raw tables; returns that folder.

    Stops and zones that the API lists more than once under the same key are taken once.
    """
    landed = {
        tb.BUS_STOPS: (pg.STOPS_SERVICE, lambda r: _first_records(pg.typed_stops(r), ["NODE_ID", "STOPS_NO"])),
        tb.RAIL_STATIONS: (pg.STATIONS_SERVICE, pg.typed_stations),
        tb.ADMIN_ZONES: (pg.ZONES_SERVICE, lambda r: _first_records(pg.typed_zones(r), ["ADSTRD_CD"])),
        tb.BUS_RIDERSHIP: (pg.RIDERSHIP_SERVICE, pg.typed_ridership),
        tb.LIVING_POPULATION: (pg.POPULATION_SERVICE, pg.typed_population),
    }
    for name, (service, typed) in landed.items():
        path = tb.table_path(out_dir, name)

        def write(service=service, typed=typed, path=path) -> None:
            typed(pg.land_records(pages, [service])).drop("period", "start_idx", "row_pos").write.mode("overwrite").parquet(path)

        run_stage(spark, path, [pages_path], write)
    return out_dir


def pages_to_report(spark: SparkSession, pages: DataFrame, pages_path: str, out_dir: str) -> DataFrame:
    """Land a crawl's pages and run every stage of the study on them; the first failure stops it."""
    return pl.run_all_stages(spark, land_tables(spark, pages, pages_path, f"{out_dir}/landed"), out_dir)


def crawl_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The underserved report from raw crawl pages alone; every stage's output is written."""
    pages = tb.read_table(spark, data_dir, tb.API_PAGES)
    return pages_to_report(spark, pages, tb.table_path(data_dir, tb.API_PAGES), job_dir(spark, "crawl_to_report_job", data_dir))


# ---------------------------------------------------------------------------
# Refreshing stored tables with a later crawl.

# Tables that grow by period: their service, how its records are typed, and the period's column.
PERIODIC = {
    tb.BUS_RIDERSHIP: (pg.RIDERSHIP_SERVICE, pg.typed_ridership, "USE_YM"),
    tb.LIVING_POPULATION: (pg.POPULATION_SERVICE, pg.typed_population, "STDR_DE_ID"),
}


def replace_periods(stored: DataFrame, landed: DataFrame, period_column: str) -> DataFrame:
    """``stored`` with every period that ``landed`` has records of replaced by those records.

    Periods without landed records keep their stored rows.  Columns that the API doesn't
    give are NULL in the new ones.  The stored rows are not shuffled.
    """
    # One row per month or day crawled.
    renewed = F.broadcast(landed.select(F.col("period").alias("_renewed")).distinct())
    kept = stored.join(renewed, F.col(period_column) == F.col("_renewed"), "left_anti")
    return kept.unionByName(landed.drop("period", "start_idx", "row_pos"), allowMissingColumns=True)


def refresh_tables(spark: SparkSession, data_dir: str, pages_path: str, out_dir: str) -> str:
    """Write the study's raw tables under ``out_dir``, renewed by the crawl in ``pages_path``; returns ``out_dir``.

    The tables in ``data_dir`` stay as they are, so a refresh that was stopped can run
    again; it skips the tables that it had finished.
    """
    for name in tb.RAW_TABLES:
        path, stored_path = tb.table_path(out_dir, name), tb.table_path(data_dir, name)

        def write(name=name, path=path) -> None:
            table = tb.read_table(spark, data_dir, name)
            if name in PERIODIC:
                service, typed, period_column = PERIODIC[name]
                landed = cut_lineage(typed(pg.land_records(spark.read.parquet(pages_path), [service])))
                table = replace_periods(table, landed, period_column)
            table.write.mode("overwrite").parquet(path)

        run_stage(spark, path, [stored_path, pages_path] if name in PERIODIC else [stored_path], write)
    return out_dir


def refresh_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renew the stored ridership and population by the crawl's periods and export the report anew."""
    out_dir = job_dir(spark, "refresh_report_job", data_dir)
    renewed = refresh_tables(spark, data_dir, tb.table_path(data_dir, tb.API_PAGES), f"{out_dir}/tables")
    return pl.run_all_stages(spark, renewed, out_dir)
