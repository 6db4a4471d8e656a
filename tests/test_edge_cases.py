"""End-to-end edge cases on a tiny made-up study written as Parquet tables."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accessgap.plans import analysis, pipeline

HOURS = [f"HR_{h}_GET_{s}_NOPE" for h in range(24) for s in ("ON", "OFF")]
BANDS = [f"{sex}_{b}_LVPOP_CO" for sex in ("MALE", "FEMALE") for b in ["F0T9"] + [f"F{a}T{a + 4}" for a in range(10, 75, 5)]]

# Origin of the made-up city and the zone grid point that reprojects near it.
LON0, LAT0 = 127.0, 37.5


def _zone_xy(dlon_km: float, dlat_km: float) -> tuple[str, str]:
    """Metre-grid text for a zone placed roughly dlon/dlat km from the origin."""
    # Near 127E the grid's easting/northing move ~1 m per metre.
    x = 200000.0 + dlon_km * 1000.0 * 88.0 / 88.2
    y = 444470.0 + dlat_km * 1000.0
    return f"{x:.1f}", f"{y:.1f}"


def _write(folder: str, name: str, table: pa.Table) -> None:
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _ridership(rows: list[tuple[str, int | None]]) -> pa.Table:
    cols = {"USE_YM": [], "RTE_ID": [], "RTE_NO": [], "RTE_NM": [], "STOPS_ID": [], "STOPS_ARS_NO": [], "SBWY_STNS_NM": []}
    hours = {h: [] for h in HOURS}
    cols["JOB_YMD"] = []
    for i, (stop, per_hour) in enumerate(rows):
        cols["USE_YM"].append("202501" if i % 2 else "202502")
        cols["RTE_ID"].append(f"1001000{i % 2}")
        cols["RTE_NO"].append("1")
        cols["RTE_NM"].append("made-up route")
        cols["STOPS_ID"].append(stop)
        cols["STOPS_ARS_NO"].append("00001")
        cols["SBWY_STNS_NM"].append("x")
        for h in HOURS:
            hours[h].append(per_hour)
        cols["JOB_YMD"].append("20250301")
    data = {**{k: v for k, v in cols.items() if k != "JOB_YMD"}, **{h: pa.array(v, pa.int64()) for h, v in hours.items()}, "JOB_YMD": cols["JOB_YMD"]}
    return pa.table(data)


@pytest.fixture(scope="module")
def city():
    """A made-up study: seven stop rows (a repeated stop key, a NULL and a NaN
    coordinate), four zones (one without population, one unparsable) and two
    stations (one without coordinates)."""
    folder = tempfile.mkdtemp(prefix="edge-city-")
    d = 1.0 / 111.0  # one km of latitude in degrees
    stops = pa.table(
        {
            "STOPS_NO": ["00005", "00002", "00003", "00004", "00006", "00007", "00001"],
            "STOPS_NM": ["far, east", "near", "tie", "bad", "dup-b", "nan", "dup-a"],
            "XCRD": [LON0, LON0, LON0, None, LON0, float("nan"), LON0],
            "YCRD": [LAT0 + 0.996 * d, LAT0 + 0.994 * d, LAT0 + 5 * d, LAT0, LAT0 + 3 * d, LAT0, LAT0 + 2 * d],
            "NODE_ID": ["n1", "n2", "n3", "n4", "n5", "n6", "n5"],
            "STOPS_TYPE": ["t"] * 7,
        }
    )
    _write(folder, "bus_stops", stops)
    _write(folder, "rail_stations", pa.table({"BLDN_ID": ["s1", "s2"], "BLDN_NM": ["a", "b"], "ROUTE": ["1", "2"], "LAT": [LAT0, None], "LOT": [LON0, None]}))
    x1, y1 = _zone_xy(0.0, 0.2)   # nearest to most stops, but no population rows
    x2, y2 = _zone_xy(0.0, 30.0)
    x3, y3 = _zone_xy(0.0, -30.0)
    zones = pa.table(
        {
            "ADSTRD_CD": ["0001", "0002", "0003", "0004"],
            "ADSTRD_NM": ["empty", "north", "south", "broken"],
            "XCNTS_VALUE": [x1, " " + x2 + " ", x3, "-"],
            "YDNTS_VALUE": [y1, y2, y3, y3],
            "RELM_AR": [1.0, 2.0, 3.0, 4.0],
        }
    )
    _write(folder, "admin_zones", zones)
    pop = {"STDR_DE_ID": ["20250101"] * 3, "TMZON_PD_SE": ["00", None, "01"], "ADSTRD_CODE_SE": ["0002", "0002", "0003"]}
    pop["TOT_LVPOP_CO"] = pa.array([Decimal("25243.9000"), Decimal("0.0000"), Decimal("25243.9000")], pa.decimal128(18, 4))
    for b in BANDS:
        pop[b] = [1.0, 1.0, 1.0]
    _write(folder, "living_population", pa.table(pop))
    rid = _ridership([("n1", 1), ("n1", 1), ("n2", 2), ("n3", 3), ("n3", None), ("n4", 1), ("n5", 5), ("n6", 1), ("zz", 9)])
    _write(folder, "bus_ridership", rid)
    _write(folder, "api_pages", pa.table({"page_id": pa.array([], pa.int64()), "service": pa.array([], pa.string()), "period": pa.array([], pa.string()), "start_idx": pa.array([], pa.int32()), "end_idx": pa.array([], pa.int32()), "fetched_at": pa.array([], pa.timestamp("us", tz="UTC")), "http_status": pa.array([], pa.int32()), "body": pa.array([], pa.string())}))
    return folder


def test_access_rules(spark, city):
    rows = {r["stop_id"]: r for r in pipeline.access_frame(spark, city).collect()}
    # NULL and NaN coordinates are dropped; the duplicate NODE_ID keeps one row.
    assert set(rows) == {"n1", "n2", "n3", "n5"}
    assert rows["n5"]["stop_name"] == "dup-a"
    # The zone without population rows is never assigned, however close.
    assert all(r["zone_code"] in ("0002", "0003") for r in rows.values())
    # Population is truncated, not rounded.
    assert rows["n1"]["total_population"] == 25243
    assert rows["n1"]["zone_name"] in ("north", "south")
    # 0.996 km rounds to 1.0 and 0.994 km to 0.99.
    assert rows["n1"]["distance_km"] == 1.0
    assert rows["n2"]["distance_km"] == 0.99
    # A NULL hour voids its row only.
    assert rows["n3"]["total_passengers"] == 3 * 48
    assert rows["n1"]["total_passengers"] == 2 * 48


def test_report_threshold_and_norms(spark, city):
    rep = {r["stop_id"]: r for r in pipeline.report_frame(spark, city).collect()}
    assert set(rep) == {"n1", "n3", "n5"}
    assert sorted(r["rank"] for r in rep.values()) == [1, 2, 3]
    for r in rep.values():
        assert 0.0 <= r["p_norm"] <= 1.0
        assert math.isclose(r["robust_score"], 0.3 * r["p_norm"] + 0.4 * r["b_norm"] + 0.3 * r["d_norm"])


def test_no_stations_gives_no_rows(spark, city):
    folder = tempfile.mkdtemp(prefix="edge-nostation-")
    for name in ("bus_stops", "admin_zones", "living_population", "bus_ridership", "api_pages"):
        shutil.copy(os.path.join(city, f"{name}.parquet"), folder)
    empty = pa.table({"BLDN_ID": pa.array([], pa.string()), "BLDN_NM": pa.array([], pa.string()), "ROUTE": pa.array([], pa.string()), "LAT": pa.array([], pa.float64()), "LOT": pa.array([], pa.float64())})
    _write(folder, "rail_stations", empty)
    assert pipeline.access_frame(spark, folder).count() == 0
    assert pipeline.full_run(spark, folder).count() == 0


def test_dashboard_weights_and_selection(spark, city):
    everything = analysis.dashboard_scenario_job(spark, city, weights=(0.0, 0.0, 0.0)).collect()
    assert len(everything) == 3
    assert all(math.isclose(r["dynamic_score"], 0.333 * (r["p_norm"] + r["b_norm"] + r["d_norm"]), rel_tol=1e-12) for r in everything)
    zone = everything[0]["zone_name"]
    chosen = analysis.dashboard_scenario_job(spark, city, zones=[zone]).collect()
    assert {r["zone_name"] for r in chosen} == {zone}
    with pytest.raises(ValueError):
        analysis.dashboard_scenario_job(spark, city, weights=(-1.0, 0.5, 0.5))
    for weights in ((float("nan"), 0.5, 0.5), (float("inf"), 0.5, 0.5), (5.0, 0.5, 0.5)):
        with pytest.raises(ValueError):
            analysis.dashboard_scenario_job(spark, city, weights=weights)
