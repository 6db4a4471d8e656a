"""Page landing against a plain-Python reading of the crawl, and page-rule edge cases."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from accessgap.plans import landing
from accessgap.sources import pages as pg
from tests.model import read

CAPS = {
    "busStopLocationXyInfo": (False, 13000),
    "subwayStationMaster": (False, 2000),
    "TbgisAdstrdRelmW": (False, 1000),
    "CardBusTimeNew": (True, None),
    "SPOP_LOCAL_RESD_DONG": (True, 12000),
}


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def python_landing(rows: list[dict]) -> tuple[list[tuple], dict]:
    """Records kept and per-group audit facts, computed page by page in start order."""
    groups: dict = {}
    for r in rows:
        groups.setdefault((r["service"], r["period"]), []).append(r)
    records, audit = [], {}
    for (svc, period), pages in groups.items():
        fetches = len(pages)
        ok_pages = []
        for p in pages:
            body = None
            if p["http_status"] == 200:
                try:
                    body = json.loads(p["body"], parse_float=str, parse_int=str)
                except ValueError:
                    body = None
            if isinstance(body, dict):
                ok_pages.append((p, body))
        failed = fetches - len(ok_pages)
        repeated = len(ok_pages) - len({p["start_idx"] for p, _ in ok_pages})
        kept, ended = 0, False
        if svc in CAPS:
            periodised, cap = CAPS[svc]
            latest = {}
            for p, body in ok_pages:
                if cap is not None and p["start_idx"] >= cap:
                    continue
                cur = latest.get(p["start_idx"])
                if cur is None or (p["fetched_at"], p["page_id"]) > (cur[0]["fetched_at"], cur[0]["page_id"]):
                    latest[p["start_idx"]] = (p, body)
            for start in sorted(latest):
                p, body = latest[start]
                if periodised:
                    part = body.get(svc)
                    rows_ = part.get("row") if isinstance(part, dict) else None
                else:
                    first = next(iter(body)) if body else None
                    part = body.get(first) if first is not None else None
                    rows_ = part.get("row") if isinstance(part, dict) else None
                if rows_ is None:
                    ended = True
                    break
                for i, rec in enumerate(rows_, start=1):
                    records.append(
                        (svc, period, start, i, {k: _as_text(v) for k, v in rec.items()})
                    )
                kept += len(rows_)
                if periodised and len(rows_) < 1000:
                    ended = True
                    break
        audit[(svc, period)] = (fetches, failed, repeated, kept, ended)
    return records, audit


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_land_all_pages_and_audit(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = read(data_dir, "api_pages").to_dict("records")
    exp_records, exp_audit = python_landing(rows)
    got = landing.land_all_pages(spark, data_dir).collect()
    got_records = sorted(
        (r["service"], r["period"], r["start_idx"], r["row_pos"], dict(r["record"])) for r in got
    )
    assert got_records == sorted(exp_records, key=lambda t: t[:4])
    audit = {
        (r["service"], r["period"]): (r["fetches"], r["failed"], r["repeated"], r["records"], r["ended"])
        for r in landing.page_fetch_audit(spark, data_dir).collect()
    }
    assert audit == exp_audit


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_landings(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stops = landing.land_stop_pages(spark, data_dir)
    assert stops.columns == ["start_idx", "row_pos", "STOPS_NO", "STOPS_NM", "XCRD", "YCRD", "NODE_ID", "STOPS_TYPE"]
    rid = landing.land_ridership_pages(spark, data_dir)
    assert rid.columns[:9] == ["period", "start_idx", "row_pos", "USE_YM", "RTE_ID", "RTE_NO", "STOPS_ID", "STOPS_ARS_NO", "SBWY_STNS_NM"]
    assert rid.columns[9:11] == ["HR_0_GET_ON_NOPE", "HR_0_GET_OFF_NOPE"]
    assert rid.columns[-1] == "JOB_YMD" and len(rid.columns) == 58
    assert dict(rid.dtypes)["HR_5_GET_OFF_NOPE"] == "bigint"
    pop = landing.land_population_pages(spark, data_dir)
    assert dict(pop.dtypes)["TOT_LVPOP_CO"] == "decimal(18,4)"
    assert len(pop.columns) == 35
    for r in pop.select("TMZON_PD_SE").collect():
        assert r[0] is None or len(r[0]) == 2


# Made-up crawl pages for the rules below; none of them is real API output.
T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def _page(pid, service, period, start, status, body, minutes=0):
    return (pid, service, period, start, start + 999, T0 + dt.timedelta(minutes=minutes), status, body)


def _body(service, n, key=None, value="x"):
    rows = [{"A": f"{value}{i}", "N": i} for i in range(n)]
    return json.dumps({key or service: {"list_total_count": n, "RESULT": {"CODE": "S000"}, "row": rows}})


END = json.dumps({"RESULT": {"CODE": "S200", "MESSAGE": "no data"}})
SCHEMA = "page_id bigint, service string, period string, start_idx int, end_idx int, fetched_at timestamp, http_status int, body string"


def _land(spark, pages, service):
    df = spark.createDataFrame(pages, SCHEMA)
    return pg.land_records(df, [service])


def test_latest_successful_fetch_wins(spark):
    svc = pg.RIDERSHIP_SERVICE
    pages = [
        _page(1, svc, "202501", 1, 500, "<html>boom</html>", 0),
        _page(2, svc, "202501", 1, 200, _body(svc, 1000, value="old"), 1),
        _page(3, svc, "202501", 1, 200, _body(svc, 1000, value="new"), 2),
        _page(4, svc, "202501", 1001, 200, _body(svc, 3), 3),
        _page(5, svc, "202501", 2001, 200, _body(svc, 7), 4),
    ]
    got = _land(spark, pages, svc).collect()
    assert len(got) == 1003  # the short page at 1001 ends the month and counts
    firsts = {r["record"]["A"] for r in got if r["start_idx"] == 1}
    assert all(a.startswith("new") for a in firsts)


def test_missing_service_key_ends_without_counting(spark):
    svc = pg.POPULATION_SERVICE
    pages = [
        _page(1, svc, "20250101", 1, 200, _body(svc, 1000), 0),
        _page(2, svc, "20250101", 1001, 200, END, 1),
        _page(3, svc, "20250101", 2001, 200, _body(svc, 5), 2),
    ]
    assert _land(spark, pages, svc).count() == 1000


def test_population_cap(spark):
    svc = pg.POPULATION_SERVICE
    pages = [_page(i, svc, "20250102", 1 + 1000 * i, 200, _body(svc, 1000), i) for i in range(13)]
    assert _land(spark, pages, svc).count() == 12 * 1000


def test_capped_scan_ends_at_first_page_without_rows(spark):
    svc = pg.ZONES_SERVICE
    pages = [
        _page(1, svc, None, 1, 200, _body(svc, 10), 0),
        _page(2, pg.STATIONS_SERVICE, None, 1, 200, _body(pg.STATIONS_SERVICE, 1000), 0),
        _page(3, pg.STATIONS_SERVICE, None, 1001, 200, _body(pg.STATIONS_SERVICE, 1000), 1),
        _page(4, pg.STATIONS_SERVICE, None, 2001, 200, _body(pg.STATIONS_SERVICE, 1000), 2),
    ]
    assert _land(spark, pages, svc).count() == 10
    # Stations stop below the 2,000 cap: the page at 2001 is never read.
    assert _land(spark, pages, pg.STATIONS_SERVICE).count() == 2000


def test_short_page_does_not_end_a_capped_scan(spark):
    svc = pg.STOPS_SERVICE
    pages = [
        _page(1, svc, None, 1, 200, _body(svc, 10), 0),
        _page(2, svc, None, 1001, 200, _body(svc, 4), 1),
        _page(3, svc, None, 2001, 200, END, 2),
        _page(4, svc, None, 3001, 200, _body(svc, 9), 3),
    ]
    assert _land(spark, pages, svc).count() == 14


def test_start_that_never_succeeded_fails(spark):
    svc = pg.RIDERSHIP_SERVICE
    pages = [
        _page(1, svc, "202503", 1, 200, _body(svc, 1000), 0),
        _page(2, svc, "202503", 1001, 500, "<html>down</html>", 1),
        _page(3, svc, "202503", 2001, 200, _body(svc, 2), 2),
    ]
    with pytest.raises(pg.PageFetchError):
        _land(spark, pages, svc)


def test_start_that_was_never_asked_for_fails_and_is_followed_up(spark):
    svc = pg.RIDERSHIP_SERVICE
    pages = [
        _page(1, svc, "202503", 1, 200, _body(svc, 1000), 0),
        _page(3, svc, "202503", 2001, 200, _body(svc, 2), 2),
    ]
    with pytest.raises(pg.PageFetchError, match="202503@1001"):
        _land(spark, pages, svc)
    table = spark.createDataFrame(pages, SCHEMA)
    assert [tuple(r) for r in pg.followup_requests(table).collect()] == [
        (svc, "202503", 1001, 2000, "never_succeeded")
    ]


@pytest.mark.parametrize("body", ['{"RESULT":"none"}', "[]", "null"])
def test_any_json_without_rows_ends_the_data(spark, body):
    svc = pg.RIDERSHIP_SERVICE
    pages = [_page(1, svc, "202503", 1, 200, _body(svc, 1000), 0), _page(2, svc, "202503", 1001, 200, body, 1)]
    assert _land(spark, pages, svc).count() == 1000


def test_failure_after_the_end_is_ignored(spark):
    svc = pg.RIDERSHIP_SERVICE
    pages = [
        _page(1, svc, "202504", 1, 200, _body(svc, 5), 0),
        _page(2, svc, "202504", 1001, 500, "<html>down</html>", 1),
    ]
    assert _land(spark, pages, svc).count() == 5


def test_records_keep_text_and_null(spark):
    svc = pg.STATIONS_SERVICE
    body = json.dumps({svc: {"row": [{"BLDN_ID": "007", "LAT": "", "LOT": None, "ROUTE": "1호선"}]}})
    got = pg.typed_stations(_land(spark, [_page(1, svc, None, 1, 200, body)], svc)).collect()
    assert got[0]["BLDN_ID"] == "007"
    assert got[0]["LAT"] is None and got[0]["LOT"] is None
    assert got[0]["BLDN_NM"] is None


def test_followup_requests(spark):
    rid, stops = pg.RIDERSHIP_SERVICE, pg.STOPS_SERVICE
    pages = [
        _page(1, rid, "202505", 1, 200, _body(rid, 1000), 0),
        _page(2, rid, "202505", 1001, 500, "<html>down</html>", 1),
        _page(3, rid, "202505", 2001, 200, _body(rid, 3), 2),
        _page(4, rid, "202506", 1, 200, _body(rid, 1000), 3),
        _page(5, stops, None, 1, 200, _body(stops, 1000), 4),
        _page(6, stops, None, 1001, 200, END, 5),
    ]
    df = spark.createDataFrame(pages, SCHEMA)
    got = sorted(tuple(r) for r in pg.followup_requests(df).collect())
    assert got == [
        (rid, "202505", 1001, 2000, "never_succeeded"),
        (rid, "202506", 1001, 2000, "not_ended"),
    ]


def _stop_page(page_id: int, at: dt.datetime, record: str) -> tuple:
    """A made-up page of the stop service that holds one record."""
    body = '{"busStopLocationXyInfo": {"list_total_count": 1, "RESULT": {"CODE": "INFO-000"}, "row": [' + record + "]}}"
    return (page_id, "busStopLocationXyInfo", None, 1, 1000, at, 200, body)


SCHEMA = (
    "page_id long, service string, period string, start_idx int, end_idx int, "
    "fetched_at timestamp, http_status int, body string"
)


def test_numbers_keep_their_text(spark):
    record = '{"A": 1.50, "B": 1e7, "C": -12345678901234.1234, "D": "no 1.50 \\" 2", "E": null, "F2": 0}'
    rows = spark.createDataFrame([_stop_page(1, dt.datetime(2026, 1, 5), record)], SCHEMA)
    landed = pg.land_records(rows).collect()
    assert landed[0]["record"] == {
        "A": "1.50", "B": "1e7", "C": "-12345678901234.1234", "D": 'no 1.50 " 2', "E": None, "F2": "0",
    }


def test_second_crawl_with_the_same_page_ids_adds_nothing(spark):
    pages = [_stop_page(1, dt.datetime(2026, 1, day), f'{{"A": {day}}}') for day in (5, 6)]
    landed = pg.land_records(spark.createDataFrame(pages, SCHEMA)).collect()
    assert [r["record"] for r in landed] == [{"A": "6"}]


def test_bodies_are_not_shuffled(spark, sf001, capsys):
    """However small the broadcast limit, no exchange carries the page bodies."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pg.land_records(spark.read.parquet(f"{sf001}/api_pages.parquet")).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    nodes = re.split(r"\n\(\d+\) ", capsys.readouterr().out)
    assert any("body#" in n for n in nodes if n.startswith("Scan parquet"))
    assert not [n for n in nodes if re.match(r"\w*Exchange", n) and "body#" in n]
