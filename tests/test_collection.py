"""The report from crawled pages alone against reference SQL over the landed records."""

from __future__ import annotations

import duckdb
import pytest

from accessgap.plans import collection, landing
from accessgap.plans.pipeline import UNDERSERVED_REPORT_SQL
from accessgap.sources import pages as pg
from tests.helpers import duck, duck_rows, same_rows, spark_rows

LANDED = {
    "bus_stops": (landing.land_stop_pages, "NODE_ID, STOPS_NO"),
    "rail_stations": (landing.land_station_pages, None),
    "admin_zones": (landing.land_zone_pages, "ADSTRD_CD"),
    "bus_ridership": (landing.land_ridership_pages, None),
    "living_population": (landing.land_population_pages, None),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_from_pages(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for name, (land, keys) in LANDED.items():
        land(spark, data_dir).write.parquet(f"{tmp_path}/{name}")
        first = f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY start_idx, row_pos) = 1" if keys else ""
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}/*.parquet') {first}")
    report = collection.crawl_to_report_job(spark, data_dir)
    columns, expected = duck_rows(con, UNDERSERVED_REPORT_SQL)
    assert report.columns == columns
    same_rows(spark_rows(report), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_replaces_the_periods_of_the_crawl(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    for name, period in (("bus_ridership", "USE_YM"), ("living_population", "STDR_DE_ID")):
        LANDED[name][0](spark, data_dir).write.parquet(f"{tmp_path}/{name}")
        landed = f"read_parquet('{tmp_path}/{name}/*.parquet')"
        con.execute(f"""CREATE TABLE renewed_{name} AS
            SELECT * FROM {name} WHERE {period} NOT IN (SELECT period FROM {landed})
            UNION ALL BY NAME SELECT * EXCLUDE (period, start_idx, row_pos) FROM {landed}""")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM renewed_{name}")
    columns, expected = duck_rows(con, UNDERSERVED_REPORT_SQL)
    report = collection.refresh_report_job(spark, data_dir)
    assert report.columns == columns
    same_rows(spark_rows(report), expected)

    # A second refresh, this time of the renewed tables, changes nothing.
    renewed = collection.refresh_tables(spark, data_dir, f"{data_dir}/api_pages.parquet", f"{tmp_path}/once")
    again = collection.refresh_tables(spark, renewed, f"{data_dir}/api_pages.parquet", f"{tmp_path}/twice")
    for name in ("bus_ridership", "living_population"):
        once, twice = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (renewed, again))
        assert once.count() == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_only_periods_with_records_are_replaced(spark):
    stored = spark.createDataFrame([("202501", 1), ("202501", 2), ("202502", 3), ("202503", 4), (None, 5)], "month string, n int")
    landed = spark.createDataFrame([("202502", 1, 0, "202502", 7), ("202502", 1, 1, "202502", 7)], "period string, start_idx int, row_pos int, month string, n int")
    rows = [tuple(r) for r in collection.replace_periods(stored, landed, "month").collect()]
    assert sorted(rows, key=str) == sorted([("202501", 1), ("202501", 2), ("202503", 4), (None, 5), ("202502", 7), ("202502", 7)], key=str)
    assert collection.replace_periods(stored, landed.limit(0), "month").count() == 5


def test_a_page_that_never_succeeded_stops_the_job(spark, tmp_path):
    schema = "page_id long, service string, period string, start_idx int, end_idx int, fetched_at timestamp, http_status int, body string"
    pages = f"{tmp_path}/api_pages.parquet"
    spark.createDataFrame([(1, pg.ZONES_SERVICE, None, 1, 1000, None, 500, "made-up failure")], schema).selectExpr(
        "* except(fetched_at)", "timestamp'2026-01-01' AS fetched_at"
    ).write.parquet(pages)
    with pytest.raises(pg.PageFetchError):
        collection.crawl_to_report_job(spark, str(tmp_path))
    with pytest.raises(pg.PageFetchError, match="no attempt succeeded"):
        collection.crawl_to_table(spark, 2025, lambda *request: (500, "made-up failure"), f"{tmp_path}/kept", retries=1, pause_s=0)


def test_pages_without_records_give_an_empty_report(spark, tmp_path):
    schema = "page_id long, service string, period string, start_idx int, end_idx int, fetched_at timestamp, http_status int, body string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/api_pages.parquet")
    assert collection.crawl_to_report_job(spark, str(tmp_path)).count() == 0
