"""The executor-side crawler against a made-up API, landed with the page rules."""

from __future__ import annotations

import json
import threading

from accessgap.sources import crawl
from accessgap.sources import pages as pg

# A made-up API: each service/period holds a number of records.
SIZES = {
    (pg.STATIONS_SERVICE, None): 2500,
    (pg.ZONES_SERVICE, None): 425,
    (pg.STOPS_SERVICE, None): 3000,
    (pg.RIDERSHIP_SERVICE, "202501"): 2500,
    (pg.RIDERSHIP_SERVICE, "202502"): 2000,
    (pg.POPULATION_SERVICE, "20250101"): 1200,
    (pg.POPULATION_SERVICE, "20250102"): 0,
}
_lock = threading.Lock()
_seen: set = set()


def fake_fetch(service, period, start, end):
    key = (service, period)
    with _lock:
        first_time = (service, period, start) not in _seen
        _seen.add((service, period, start))
    if service == pg.RIDERSHIP_SERVICE and period == "202501" and start == 1001 and first_time:
        return 500, "<html>made-up failure</html>"
    total = SIZES.get(key, 0)
    if start > total:
        return 200, json.dumps({"RESULT": {"CODE": "INFO-200", "MESSAGE": "no data"}})
    rows = [{"ID": f"{service}-{period}-{i}", "N": i} for i in range(start, min(end, total) + 1)]
    return 200, json.dumps({service: {"list_total_count": total, "RESULT": {"CODE": "INFO-000"}, "row": rows}})


def test_calendar_keys(spark):
    months = [r[0] for r in crawl.month_keys(spark, 2025).collect()]
    assert months == [f"2025{m:02d}" for m in range(1, 13)]
    days = [r[0] for r in crawl.day_keys(spark, 2025).collect()]
    assert len(days) == 365 and days[0] == "20250101" and days[-1] == "20251231"


def test_page_ranges_follow_the_cap(spark):
    for cap, n in ((1000, 1), (1001, 1), (1002, 2)):
        got = crawl.page_ranges(spark, "x", cap).collect()
        assert len(got) == n
        assert [(r["start_idx"], r["end_idx"]) for r in got][:2] == [(1, 1000), (1001, 2000)][:n]
    assert crawl.request_path("s", "202501", 1, 1000) == "json/s/1/1000/202501"


def test_crawl_then_land(spark):
    _seen.clear()
    capped = None
    for service in (pg.STATIONS_SERVICE, pg.ZONES_SERVICE, pg.STOPS_SERVICE):
        part = crawl.page_ranges(spark, service, pg.PAGE_RULES[service].cap)
        capped = part if capped is None else capped.unionByName(part)
    months = spark.createDataFrame([("202501",), ("202502",)], "period string")
    days = spark.createDataFrame([("20250101",), ("20250102",)], "period string")
    periodic = crawl.period_requests(months, pg.RIDERSHIP_SERVICE).unionByName(
        crawl.period_requests(days, pg.POPULATION_SERVICE)
    )
    pages = crawl.fetch_pages(capped, fake_fetch).unionByName(crawl.fetch_series(periodic, fake_fetch)).persist()
    assert pages.where("http_status = 500").count() == 1
    records = pg.land_records(pages, list(pg.PAGE_RULES))
    counts = {(r["service"], r["period"]): r["n"] for r in records.groupBy("service", "period").count().withColumnRenamed("count", "n").collect()}
    assert counts == {
        (pg.STATIONS_SERVICE, None): 2000,
        (pg.ZONES_SERVICE, None): 425,
        (pg.STOPS_SERVICE, None): 3000,
        (pg.RIDERSHIP_SERVICE, "202501"): 2500,
        (pg.RIDERSHIP_SERVICE, "202502"): 2000,
        (pg.POPULATION_SERVICE, "20250101"): 1200,
    }
    ids = records.where(f"service = '{pg.RIDERSHIP_SERVICE}' AND period = '202501'").select(records.record["ID"]).collect()
    assert len({r[0] for r in ids}) == 2500


def test_crawl_plan_covers_caps_and_calendar(spark):
    capped, periodic = crawl.crawl_plan(spark, 2025)
    per_service = {r["service"]: r["count"] for r in capped.groupBy("service").count().collect()}
    assert per_service == {pg.STOPS_SERVICE: 13, pg.STATIONS_SERVICE: 2, pg.ZONES_SERVICE: 1}
    periods = {r["service"]: r["count"] for r in periodic.groupBy("service").count().collect()}
    assert periods == {pg.RIDERSHIP_SERVICE: 12, pg.POPULATION_SERVICE: 365}
    short = crawl.crawl_plan(spark, 2024, days=3)[1]
    assert sorted(r["period"] for r in short.where(f"service = '{pg.POPULATION_SERVICE}'").collect()) == [
        "20240101",
        "20240102",
        "20240103",
    ]


def test_http_fetcher_keeps_the_key_out_of_errors():
    # A made-up key and a base address that is not a URL at all, so no request leaves.
    fetch = crawl.http_fetcher("not-a-url", "made-up-key")
    status, body = fetch(pg.ZONES_SERVICE, None, 1, 1000)
    assert (status, body) == (599, "")
