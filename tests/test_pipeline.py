"""The pipeline's stages and analyses against a brute-force model of the study."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from accessgap.plans import analysis, pipeline
from tests.helpers import same_rows, spark_rows
from tests.model import Study, finite

FOLDERS = ["sf0.01", "odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, Study(data_dir)


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in rec))
    return out


ACCESS_COLS = [f.name for f in pipeline.ACCESS_SCHEMA.fields]


def test_access_table(spark, case):
    data_dir, study = case
    got = pipeline.access_frame(spark, data_dir)
    assert got.columns == ACCESS_COLS
    same_rows(spark_rows(got), _rows(study.access, ACCESS_COLS))


def test_access_table_job_round_trips(spark, case):
    data_dir, study = case
    got = pipeline.access_table_job(spark, data_dir)
    same_rows(spark_rows(got), _rows(study.access, ACCESS_COLS))


def test_underserved_report_job(spark, case):
    data_dir, study = case
    got = pipeline.underserved_report_job(spark, data_dir)
    assert got.columns == pipeline.REPORT_COLUMNS
    expected = study.report()
    rows = spark_rows(got.orderBy("rank"))
    assert [r[1] for r in rows] == list(expected["stop_id"])
    same_rows(rows, _rows(expected, pipeline.REPORT_COLUMNS))


def test_scored_stops(spark, case):
    data_dir, study = case
    got = analysis.scored_stops(spark, data_dir)
    exp = study.scored()
    cols = got.columns
    same_rows(spark_rows(got), _rows(exp, cols))


def test_nearest_zone_of_every_stop(spark, case):
    data_dir, study = case
    got = {r["stop_id"]: r for r in pipeline.nearest_zone(spark, data_dir).collect()}
    expected = {}
    if study.zones:
        for r in study.stops.itertuples(index=False):
            if finite(r.lon) and finite(r.lat):
                d, z = Study._nearest(r.lon, r.lat, study.zones)
                expected[r.stop_id] = (z[0], d)
    assert set(got) == set(expected)
    for k, (code, d) in expected.items():
        assert got[k]["zone_code"] == code
        assert math.isclose(got[k]["zone_distance_km"], d, rel_tol=1e-12, abs_tol=1e-12)


def test_far_zone_assignments(spark, case):
    data_dir, study = case
    got = {r["stop_id"]: r for r in analysis.far_zone_assignments(spark, data_dir).collect()}
    expected = {}
    for r in study.access.itertuples(index=False):
        d, z = Study._nearest(r.lon, r.lat, study.all_zones)
        if z[0] != r.zone_code:
            expected[r.stop_id] = z[0]
    assert {k: v["nearest_zone_code"] for k, v in got.items()} == expected


def _spearman(x, y):
    rx = pd.Series(x).rank(method="average")
    ry = pd.Series(y).rank(method="average")
    return _pearson(rx, ry)


def _pearson(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    if len(x) < 2 or x.std() == 0 or y.std() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_correlations(spark, case):
    data_dir, study = case
    rep = _complete(study.report())
    for query, xcol in (
        (analysis.distance_demand_correlation, "distance_km"),
        (analysis.population_demand_correlation, "total_population"),
    ):
        row = query(spark, data_dir).collect()[0]
        pairs = rep[[xcol, "total_passengers"]].dropna()
        assert row["n"] == len(pairs)
        assert _close(row["pearson"], _pearson(pairs[xcol], pairs["total_passengers"]))
        assert _close(row["spearman"], _spearman(pairs[xcol], pairs["total_passengers"]))


def test_access_correlations(spark, case):
    data_dir, study = case
    got = {r["question"]: r for r in analysis.access_correlations(spark, data_dir).collect()}
    for q, xcol in (("distance", "distance_km"), ("population", "total_population")):
        pairs = study.access[[xcol, "total_passengers"]].dropna() if len(study.access) else pd.DataFrame()
        assert got[q]["n"] == len(pairs)
        if len(pairs):
            assert _close(got[q]["pearson"], _pearson(pairs[xcol], pairs["total_passengers"]))
            assert _close(got[q]["spearman"], _spearman(pairs[xcol], pairs["total_passengers"]))


def _complete(rep: pd.DataFrame) -> pd.DataFrame:
    return rep.dropna(subset=["lon", "lat", "total_passengers", "distance_km", "robust_score"])


def test_zone_rollup(spark, case):
    data_dir, study = case
    rep = _complete(study.report())
    got = {(r["level"], r["zone_name"], r["stop_name"]): r for r in analysis.zone_rollup(spark, data_dir).collect()}
    groups = {(0, None, None): rep}
    for z, g in rep.groupby("zone_name", dropna=False):
        groups[(1, None if pd.isna(z) else z, None)] = g
        for s, gg in g.groupby("stop_name", dropna=False):
            groups[(2, None if pd.isna(z) else z, None if pd.isna(s) else s)] = gg
    assert set(got) == set(groups)
    for key, g in groups.items():
        r = got[key]
        dem = int(g["total_passengers"].sum())
        assert r["n_stops"] == len(g)
        assert r["demand"] == dem
        if dem:
            assert math.isclose(r["score"], float((g["total_passengers"] * g["robust_score"]).sum()) / dem, rel_tol=1e-9)


def test_demand_regression(spark, case):
    data_dir, study = case
    el = study.scored()[["total_passengers", "total_population", "distance_km"]].dropna()
    row = analysis.demand_regression(spark, data_dir).collect()[0]
    assert row["n"] == len(el)
    if len(el) >= 3:
        a = np.column_stack([np.ones(len(el)), el["total_population"].astype(float), el["distance_km"].astype(float)])
        y = el["total_passengers"].astype(float).to_numpy()
        coef, *_ = np.linalg.lstsq(a, y, rcond=None)
        assert math.isclose(row["intercept"], coef[0], rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(row["coef_population"], coef[1], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row["coef_distance"], coef[2], rel_tol=1e-6, abs_tol=1e-6)


def test_approx_scores_within_bound(spark, case):
    data_dir, study = case
    exp = study.scored().set_index("stop_id")
    got = analysis.approx_scored_stops(spark, data_dir).collect()
    assert len(got) == len(exp)
    for r in got:
        for c in ("p_norm", "b_norm", "d_norm", "robust_score"):
            assert abs(r[c] - exp.loc[r["stop_id"], c]) <= 0.01
            assert 0.0 <= r[c] <= 1.0


def test_dashboard_listing(spark, case):
    data_dir, study = case
    rep = _complete(study.report())
    view = analysis.dashboard_scenario_job(spark, data_dir, weights=(1.0, 1.0, 0.0)).collect()
    dyn = {s: 0.5 * p + 0.5 * b + 0.0 * d for s, p, b, d in zip(rep["stop_id"], rep["p_norm"], rep["b_norm"], rep["d_norm"])}
    order = sorted(dyn, key=lambda s: (-dyn[s], s))
    assert [r["stop_id"] for r in sorted(view, key=lambda r: r["rank"])] == order


def test_zone_concentration(spark, case):
    data_dir, study = case
    got = {r["zone_code"]: r for r in analysis.underserved_zone_concentration(spark, data_dir).collect()}
    acc = study.access
    if not len(acc):
        assert got == {}
        return
    rep_ids = set(study.report()["stop_id"])
    n_all, n_rep = len(acc), len(rep_ids)
    for code, g in acc.groupby("zone_code"):
        under = int(g["stop_id"].isin(rep_ids).sum())
        r = got[code]
        assert r["stops"] == len(g) and r["underserved"] == under
        assert math.isclose(r["underserved_share"], under / len(g))
        if n_rep:
            assert math.isclose(r["lift"], (under / n_rep) / (len(g) / n_all))
    assert set(got) == set(acc["zone_code"])


def test_dashboard_exports_do_not_replace_each_other(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = analysis.dashboard_scenario_job(spark, data_dir, weights=(1.0, 0.0, 0.0))
    second = analysis.dashboard_scenario_job(spark, data_dir, weights=(0.0, 0.0, 1.0))
    assert first.count() == second.count()
    assert all(r["dynamic_score"] == r["p_norm"] for r in first.collect())
    assert all(r["dynamic_score"] == r["d_norm"] for r in second.collect())


def test_far_zones_do_not_pass_the_stops_through_the_driver(spark, sf001, capsys):
    analysis.far_zone_assignments(spark, sf001).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out.split("InMemoryRelation")[0]
