"""Demand and population profiles against direct pandas computations."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from accessgap.plans import profiles
from tests.model import HOURS, Study, read

FOLDERS = ["sf0.01", "odd"]


def _late(use_ym, job_ymd):
    try:
        start = dt.datetime.strptime(use_ym + "01", "%Y%m%d").date()
        reg = dt.datetime.strptime(job_ymd, "%Y%m%d").date()
    except (TypeError, ValueError):
        return False
    nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    end = nxt - dt.timedelta(days=1)
    return (reg - end).days > 30


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_stop_demand(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rid = read(data_dir, "bus_ridership")
    exp = {}
    for rec in rid[["STOPS_ID", "USE_YM", "JOB_YMD", *HOURS]].itertuples(index=False):
        vals = rec[3:]
        total = None if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals) else int(sum(vals))
        late = _late(rec[1], rec[2])
        e = exp.setdefault((rec[0], rec[1]), [0, None, 0, None])
        e[0] += 1
        if total is not None:
            e[1] = (e[1] or 0) + total
        if late:
            e[2] += 1
            if total is not None:
                e[3] = (e[3] or 0) + total
    got = {
        (r["stop_id"], r["month"]): [r["rows"], r["total_passengers"], r["late_rows"], r["late_passengers"]]
        for r in profiles.monthly_stop_demand(spark, data_dir).collect()
    }
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_profile(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rid = read(data_dir, "bus_ridership")
    got = {(r["stop_id"], r["hour"]): (r["boardings"], r["alightings"]) for r in profiles.hourly_demand_profile(spark, data_dir).collect()}
    for sid, g in rid.groupby("STOPS_ID"):
        for h in (0, 7, 18, 23):
            on = g[f"HR_{h}_GET_ON_NOPE"].dropna()
            off = g[f"HR_{h}_GET_OFF_NOPE"].dropna()
            assert got[(sid, h)] == (int(on.sum()) if len(on) else None, int(off.sum()) if len(off) else None)
    assert len(got) == 24 * rid["STOPS_ID"].nunique()


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_catchment(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    study = Study(data_dir)
    got = {r["station_id"]: r for r in profiles.station_catchment(spark, data_dir).collect()}
    demand = dict(zip(study.stop_demand["stop_id"], study.stop_demand["total_passengers"]))
    exp = {}
    if study.stations:
        for r in study.stops.itertuples(index=False):
            if r.lon is None or r.lat is None or not (math.isfinite(r.lon) and math.isfinite(r.lat)):
                continue
            best = min((math.sqrt(((r.lat - s[2]) * 111.0) ** 2 + ((r.lon - s[1]) * 88.0) ** 2), s[0]) for s in study.stations)
            e = exp.setdefault(best[1], [0, None, []])
            e[0] += 1
            d = demand.get(r.stop_id)
            if d is not None and not pd.isna(d):
                e[1] = (e[1] or 0) + int(d)
            e[2].append(best[0])
    assert set(got) == set(exp)
    for k, (n, tot, ds) in exp.items():
        assert got[k]["n_stops"] == n and got[k]["total_passengers"] == tot
        assert math.isclose(got[k]["max_km"], max(ds), rel_tol=1e-12)
        assert math.isclose(got[k]["mean_km"], sum(ds) / len(ds), rel_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_zone_population_profile(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pop = read(data_dir, "living_population")
    got = {(r["zone_code"], r["sex"], r["age_band"]): r["population"] for r in profiles.zone_population_profile(spark, data_dir).collect()}
    for code, g in pop.groupby("ADSTRD_CODE_SE"):
        vals = g["FEMALE_F30T34_LVPOP_CO"].dropna()
        exp = float(vals.sum()) if len(vals) else None
        val = got[(code, "FEMALE", "F30T34")]
        assert (val is None and exp is None) or math.isclose(val, exp, rel_tol=1e-9)
    assert len(got) == 28 * pop["ADSTRD_CODE_SE"].nunique()


@pytest.mark.parametrize("folder", FOLDERS)
def test_peak_hours(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rid = read(data_dir, "bus_ridership")
    got = {r["stop_id"]: r for r in profiles.peak_hour_stops(spark, data_dir).collect()}
    for sid, g in list(rid.groupby("STOPS_ID"))[:25]:
        vols = [
            int(g[f"HR_{h}_GET_ON_NOPE"].fillna(0).sum() + g[f"HR_{h}_GET_OFF_NOPE"].fillna(0).sum())
            for h in range(24)
        ]
        best = max(range(24), key=lambda h: (vols[h], -h))
        r = got[sid]
        assert r["peak_hour"] == best and r["peak_volume"] == vols[best] and r["day_volume"] == sum(vols)
        if sum(vols):
            assert math.isclose(r["peak_share"], vols[best] / sum(vols))
