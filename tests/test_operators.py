"""Operator-level checks: geometry, nearest neighbours, ranks, statistics, CSV files."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from accessgap.functions.geo import add_grid_lonlat, planar_km
from accessgap.functions.numeric import normalize_weights
from accessgap.operators import nearest, ranking
from accessgap.operators.nearest import nearest_neighbours
from accessgap.operators.rollup import hierarchy_rollup
from accessgap.operators.stats import correlation, linear_fit
from accessgap.operators.totals import distinct_stops, stop_demand_totals
from accessgap.plans import analysis
from accessgap.sources.csv_io import export_single_csv, read_csv_named, read_csv_typed, write_csv_parts


def test_reprojection_golden_points(spark):
    df = spark.createDataFrame([(197736.0, 451636.0), (203587.0, 451987.0)], "x double, y double")
    got = add_grid_lonlat(df).collect()
    assert abs(got[0]["lon"] - 126.97437453532754) < 1e-9
    assert abs(got[0]["lat"] - 37.564255512847375) < 1e-9
    assert abs(got[1]["lon"] - 127.0406017762261) < 1e-9
    assert abs(got[1]["lat"] - 37.56741380833115) < 1e-9


def test_planar_distance_factors(spark):
    df = spark.createDataFrame([(127.0, 37.5, 127.0, 37.51), (127.0, 37.5, 127.01, 37.5)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(planar_km("a", "b", "c", "d")).collect()]
    assert math.isclose(got[0], 1.11, rel_tol=1e-9)
    assert math.isclose(got[1], 0.88, rel_tol=1e-9)


def _brute(points, targets):
    out = {}
    for pid, plon, plat in points:
        if plon is None or plat is None or not (math.isfinite(plon) and math.isfinite(plat)):
            continue
        best = None
        for tid, tlon, tlat in targets:
            dy, dx = (plat - tlat) * 111.0, (plon - tlon) * 88.0
            d = math.sqrt(dy * dy + dx * dx)
            if best is None or (d, tid) < best:
                best = (d, tid)
        if best is not None:
            out[pid] = (best[1], best[0])
    return out


def _random_case(seed: int):
    rnd = random.Random(seed)
    targets = [(f"t{i:04d}", 126.8 + rnd.random() * 0.4, 37.4 + rnd.random() * 0.3) for i in range(300)]
    # Two targets at one spot, so ties must go to the smaller id.
    targets.append(("t9998", targets[0][1], targets[0][2]))
    targets.append(("t0000a", targets[5][1], targets[5][2]))
    points = [(f"p{i:05d}", 126.7 + rnd.random() * 0.6, 37.3 + rnd.random() * 0.5) for i in range(1500)]
    # Odd rows: stacked duplicates, a point very far away, invalid coordinates.
    points += [(f"dup{i}", 0.0, 0.0) for i in range(200)]
    points += [("far", -70.0, -30.0), ("nan", float("nan"), 37.5), ("null", None, 37.5), ("inf", float("inf"), 1.0)]
    points.append(("on_target", targets[0][1], targets[0][2]))
    return points, targets


@pytest.mark.parametrize("packed, cell_targets, top_cells", [(4096, 32, 64), (0, 32, 64), (0, 2, 4)])
def test_nearest_neighbours_equals_brute_force(spark, monkeypatch, packed, cell_targets, top_cells):
    monkeypatch.setattr(nearest, "_PACKED_TARGETS", packed)
    monkeypatch.setattr(nearest, "_CELL_TARGETS", cell_targets)
    monkeypatch.setattr(nearest, "_TOP_CELLS", top_cells)
    points, targets = _random_case(3)
    points.append(("huge", 1e300, -1e200))
    targets.append(("zz_huge", 1e200, 1e300))
    pdf = spark.createDataFrame(points, "id string, lon double, lat double")
    tdf = spark.createDataFrame(targets, "tid string, lon double, lat double")
    got = nearest_neighbours(pdf, tdf, point_id="id", target_id="tid").collect()
    got = {r["id"]: (r["tid"], r["distance_km"]) for r in got}
    exp = _brute(points, targets)
    assert set(got) == set(exp)
    for k, (tid, d) in exp.items():
        assert got[k][0] == tid, k
        assert math.isclose(got[k][1], d, rel_tol=1e-12, abs_tol=1e-12)


def test_points_far_from_all_targets_meet_few_of_them(spark):
    points, targets = _random_case(11)
    points = [(pid, lon + 5.0, lat - 3.0) for pid, lon, lat in points[:1500]]
    pdf = spark.createDataFrame(points, "id string, lon double, lat double")
    tdf = spark.createDataFrame(targets, "tid string, lon double, lat double")
    got = nearest_neighbours(pdf, tdf, point_id="id", target_id="tid").collect()
    exp = _brute(points, targets)
    assert {r["id"]: r["tid"] for r in got} == {k: v[0] for k, v in exp.items()}


@pytest.mark.parametrize("packed", [4096, 0])
def test_nearest_within_groups(spark, monkeypatch, packed):
    monkeypatch.setattr(nearest, "_PACKED_TARGETS", packed)
    points, targets = _random_case(5)
    points = [(f"g{i % 4}", *p) for i, p in enumerate(points[:300])]
    targets = [(f"g{i % 3}", *t) for i, t in enumerate(targets)]
    pdf = spark.createDataFrame(points, "grp string, id string, lon double, lat double")
    tdf = spark.createDataFrame(targets, "grp string, tid string, lon double, lat double")
    got = nearest_neighbours(pdf, tdf, point_id="id", target_id="tid", by=("grp",)).collect()
    for g in ("g0", "g1", "g2", "g3"):
        exp = _brute([p[1:] for p in points if p[0] == g], [t[1:] for t in targets if t[0] == g]) if g != "g3" else {}
        assert {r["id"]: r["tid"] for r in got if r["grp"] == g} == {k: v[0] for k, v in exp.items()}


def test_nearest_with_no_targets_gives_no_rows(spark):
    pdf = spark.createDataFrame([("a", 127.0, 37.5)], "id string, lon double, lat double")
    tdf = spark.createDataFrame([], "tid string, lon double, lat double")
    assert nearest_neighbours(pdf, tdf, point_id="id", target_id="tid").count() == 0


def _pandas_norm(values):
    n = len(values)
    out = []
    for v in values:
        if v is None:
            out.append(0.0)
        else:
            smaller = sum(1 for w in values if w is None or w < v)
            out.append(0.0 if n <= 1 else smaller / (n - 1))
    return out


@pytest.mark.parametrize("rows_per_bucket", [ranking.ROWS_PER_BUCKET, 7])
def test_percent_rank_bucketed_equals_exact(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", rows_per_bucket)
    monkeypatch.setattr(ranking, "BROADCAST_VALUES", 5)
    rnd = random.Random(5)
    vals = [rnd.choice([None, 1, 1, 2, 3, 5, 8, 8, 8, 13]) if i % 4 else rnd.randint(0, 60) for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v long")
    table, nv = ranking.percent_rank_table(df, "v", "norm", len(vals))
    out = ranking.attach_values(df, table, "v", nv)
    got = {r["id"]: r["norm"] for r in out.collect()}
    exp = _pandas_norm(vals)
    assert all(math.isclose(got[i], exp[i], abs_tol=1e-15) for i in range(len(vals)))


def test_percent_rank_edge_cases(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3)], "id int, v int")
    got = {r["id"]: r["n"] for r in ranking.percent_rank_norm(df, "v", "n", 4).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 2 / 3, 4: 1.0}
    one = spark.createDataFrame([(1, 5)], "id int, v int")
    assert ranking.percent_rank_norm(one, "v", "n", 1).collect()[0]["n"] == 0.0


@pytest.mark.parametrize("rows_per_bucket", [ranking.ROWS_PER_BUCKET, 13])
def test_ordinal_rank_with_hot_ties(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", rows_per_bucket)
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 0 if rows_per_bucket < 100 else ranking.SINGLE_TASK_ROWS)
    rnd = random.Random(9)
    # A third of the rows share one score.
    rows = [(f"s{i:04d}", 0.5 if i % 3 == 0 else rnd.random()) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, score double")
    got = {r["id"]: r["rank"] for r in ranking.ordinal_rank(df, "score", "id", n_rows=300).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_approx_norm_within_bound(spark):
    rnd = random.Random(1)
    vals = [rnd.choice([None] + [float(i) for i in range(50)]) for _ in range(3000)]
    vals += [rnd.random() * 1e6 for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = {r["id"]: r["n"] for r in ranking.approx_percent_rank_norm(df, "v", "n", len(vals)).collect()}
    exp = _pandas_norm(vals)
    assert max(abs(got[i] - exp[i]) for i in range(len(vals))) <= 0.01
    by_value = {}
    for i, v in enumerate(vals):
        by_value.setdefault(v, set()).add(got[i])
    assert all(len(s) == 1 for s in by_value.values())


@pytest.mark.parametrize("single_task", [True, False])
def test_correlation_matches_pandas(spark, monkeypatch, single_task):
    if not single_task:
        monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 0)
    rnd = random.Random(2)
    rows = [(rnd.randint(0, 20) * 1.0, rnd.random() * 100) for _ in range(200)] + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    got = correlation(df, "x", "y").collect()[0]
    pdf = pd.DataFrame(rows, columns=["x", "y"]).dropna()
    assert got["n"] == len(pdf)
    assert math.isclose(got["pearson"], pdf["x"].corr(pdf["y"]), rel_tol=1e-9)
    ranks = pdf.rank(method="average")
    assert math.isclose(got["spearman"], ranks["x"].corr(ranks["y"]), rel_tol=1e-9)


def test_correlation_constant_or_tiny_is_null(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    r = correlation(const, "x", "y").collect()[0]
    assert r["n"] == 3 and r["pearson"] is None and r["spearman"] is None
    tiny = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    r = correlation(tiny, "x", "y").collect()[0]
    assert r["n"] == 1 and r["pearson"] is None


def test_linear_fit_matches_lstsq_and_flags_singular(spark):
    rnd = np.random.default_rng(4)
    a = rnd.normal(size=50)
    b = rnd.normal(size=50)
    y = 3 + 2 * a - 0.5 * b + rnd.normal(scale=0.1, size=50)
    df = spark.createDataFrame([(float(p), float(q), float(r)) for p, q, r in zip(y, a, b)], "y double, a double, b double")
    r = linear_fit(df, "y", "a", "b").collect()[0]
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(50), a, b]), y, rcond=None)
    assert np.allclose([r["intercept"], r["coef_1"], r["coef_2"]], coef, rtol=1e-8)
    sing = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 2.0, 4.0), (3.0, 3.0, 6.0), (5.0, 4.0, 8.0)], "y double, a double, b double")
    r = linear_fit(sing, "y", "a", "b").collect()[0]
    assert r["n"] == 4 and r["intercept"] is None and r["r2"] is None


def test_rollup_groups_same_named_stops(spark):
    rows = [("Z", "S", 1, 0.2, 1.5, 10), ("Z", "S", 3, 0.6, 1.5, 10), ("Z", "T", 0, 0.9, 2.0, None)]
    df = spark.createDataFrame(rows, "zone_name string, stop_name string, total_passengers long, robust_score double, distance_km double, total_population long")
    got = {(r["level"], r["zone_name"], r["stop_name"]): r for r in hierarchy_rollup(df).collect()}
    leaf = got[(2, "Z", "S")]
    assert leaf["n_stops"] == 2 and leaf["demand"] == 4 and math.isclose(leaf["score"], 0.5)
    assert leaf["distance_km"] == 1.5 and leaf["total_population"] == 10
    assert got[(2, "Z", "T")]["score"] is None
    zone = got[(1, "Z", None)]
    assert zone["distance_km"] is None and zone["total_population"] is None
    assert got[(0, None, None)]["n_stops"] == 3


def test_weights_normalisation():
    assert normalize_weights(0, 0, 0) == (0.333, 0.333, 0.333)
    assert normalize_weights(1, 1, 1) == (1 / 3, 1 / 3, 1 / 3)
    with pytest.raises(ValueError):
        normalize_weights(-0.1, 0.5, 0.5)


def test_null_hour_voids_row_and_all_null_stop(spark):
    hours = [f"HR_{h}_GET_{s}_NOPE" for h in range(24) for s in ("ON", "OFF")]
    schema = "STOPS_ID string, " + ", ".join(f"{c} long" for c in hours)
    full = [1] * 48
    holed = [1] * 47 + [None]
    rows = [("a", *full), ("a", *full), ("a", *holed), ("b", *holed)]
    got = {r["stop_id"]: r["total_passengers"] for r in stop_demand_totals(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"a": 96, "b": None}


def test_distinct_stops_keeps_smallest_stop_number(spark):
    rows = [("00002", "b", 127.0, 37.5, "n1", "t"), ("00001", "a", 127.1, 37.6, "n1", "t"), ("00003", "c", 1.0, 1.0, None, "t")]
    df = spark.createDataFrame(rows, "STOPS_NO string, STOPS_NM string, XCRD double, YCRD double, NODE_ID string, STOPS_TYPE string")
    got = distinct_stops(df).collect()
    assert len(got) == 1 and got[0]["stop_no"] == "00001"


ROUND_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("total", T.LongType()),
        T.StructField("pop", T.DecimalType(28, 4)),
    ]
)


def test_csv_round_trip_keeps_text_exact(spark):
    # Made-up names exercising quoting, spaces and empty text.
    rows = [
        ("00001", "a, b", 126.97437453532754, 34708, None),
        ("00002", 'say "hi"', 1e-300, None, None),
        ("00003", "  padded  ", -0.0, 1, None),
        ("00004", "", 37.0, 2, None),
        ("00005", None, None, 3, None),
        ("00006", "line\nbreak", 1.0 / 3.0, 2**53, None),
    ]
    df = spark.createDataFrame(rows, ROUND_TRIP_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    write_csv_parts(df, path, ["stop_id"])
    back = {r["stop_id"]: tuple(r) for r in read_csv_typed(spark, path, ROUND_TRIP_SCHEMA).collect()}
    for r in rows:
        assert back[r[0]] == r


def test_csv_reads_decimal_text_as_bigint_and_drops_header_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("stop_id,stop_name,lon,total,pop\n1,x,1.5,34708.0,3.25\nstop_id,stop_name,lon,total,pop\n2,y,2.5,7,\n")
    got = read_csv_typed(spark, folder, ROUND_TRIP_SCHEMA).orderBy("stop_id").collect()
    assert [r["total"] for r in got] == [34708, 7]
    assert len(got) == 2


def test_single_file_export_with_bom(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "rank int, name string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    export_single_csv(df, path, ["rank"], bom=True)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    assert len(parts) == 1
    raw = open(os.path.join(path, parts[0]), "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfrank,name")
    schema = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("name", T.StringType())])
    assert [tuple(r) for r in read_csv_named(spark, path, schema).collect()] == [(1, "a"), (2, "b")]


def test_scenarios_are_ranked_by_their_shares(spark):
    rows = [(f"s{i:03d}", (i * 37 % 11) / 10, (i * 13 % 7) / 6, (i * 5 % 9) / 8) for i in range(60)]
    df = spark.createDataFrame(rows, "stop_id string, p_norm double, b_norm double, d_norm double")
    columns = "scenario_id long, w_pop double, w_on double, w_dist double"
    weights = {1: (0.3, 0.4, 0.3), 2: (0.0, 0.0, 1.0), 3: (0.0, 0.0, 0.5), 4: (0.0, 0.0, 0.0)}
    scenarios = spark.createDataFrame([(i, *w) for i, w in weights.items()], columns)
    got = {}
    for r in sorted(analysis.rank_scenarios(df, scenarios, k=5).collect()):
        got.setdefault(r["scenario_id"], []).append((r["rank"], r["stop_id"]))
    for i, w in weights.items():
        share = normalize_weights(*w)
        best = sorted((-(share[0] * p + share[1] * b + share[2] * d), s) for s, p, b, d in rows)[:5]
        assert got[i] == [(n + 1, s) for n, (_, s) in enumerate(best)]
    for bad in (-0.1, float("nan"), float("inf")):
        with pytest.raises(Exception, match="weights must be finite"):
            analysis.rank_scenarios(df, spark.createDataFrame([(1, bad, 0.5, 0.6)], columns)).collect()


def test_rows_left_out_as_beaten_are_in_no_ranking(spark):
    rng = np.random.default_rng(8)
    # Norms in steps of 1/400, so that many tie.
    norms = rng.integers(0, 401, (6000, 3)) / 400
    rows = [(f"s{i:04}", *map(float, n)) for i, n in enumerate(norms)]
    stops = spark.createDataFrame(rows, "stop_id string, p_norm double, b_norm double, d_norm double")
    weights = [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0), (0.0, 0.0, 0.0), *map(tuple, rng.random((40, 3)).tolist())]
    scenarios = spark.createDataFrame(
        [(i, *w) for i, w in enumerate(weights)], "scenario_id long, w_pop double, w_on double, w_dist double"
    )
    few = ranking.contenders(stops, ["p_norm", "b_norm", "d_norm"], 10)
    assert few.columns == stops.columns
    assert few.count() < len(rows) / 5
    ranked = [sorted(map(tuple, analysis.rank_scenarios(s, scenarios, k=10).collect())) for s in (stops, few)]
    assert ranked[0] == ranked[1] and len(ranked[0]) == 10 * len(weights)


def test_fewer_rows_than_wanted_are_all_kept(spark):
    rows = [("a", 1.0, 1.0, 1.0), ("b", 0.0, 0.0, 0.0), ("c", None, 0.0, 0.0)]
    stops = spark.createDataFrame(rows, "stop_id string, p double, b double, d double")
    assert ranking.contenders(stops, ["p", "b", "d"], 2).count() == 3
    assert sorted(r.stop_id for r in ranking.contenders(stops, ["p", "b", "d"], 1).collect()) == ["a", "c"]
    assert ranking.contenders(stops.limit(0), ["p", "b", "d"], 1).count() == 0


def test_csv_view_binds_columns_by_position(spark):
    from accessgap.sources.csv_io import register_csv_view

    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("a,b,c,d,e\n00007,\"x, y\",1.25,12.0,\n")
    register_csv_view(spark, "typed_view_test", folder, ROUND_TRIP_SCHEMA)
    row = spark.sql("SELECT * FROM typed_view_test").collect()[0]
    assert tuple(row) == ("00007", "x, y", 1.25, 12, None)


@pytest.mark.parametrize("single_task", [True, False])
def test_add_norms_paths_agree(spark, monkeypatch, single_task):
    if not single_task:
        monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 0)
        monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 11)
    rnd = random.Random(12)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3]) if i % 3 else rnd.randint(0, 40), rnd.random()) for i in range(250)]
    df = spark.createDataFrame(rows, "id int, a long, b double")
    got = {r["id"]: (r["na"], r["nb"]) for r in ranking.add_norms(df, {"a": "na", "b": "nb"}, len(rows)).collect()}
    ea, eb = _pandas_norm([r[1] for r in rows]), _pandas_norm([r[2] for r in rows])
    for i in range(len(rows)):
        assert math.isclose(got[i][0], ea[i], abs_tol=1e-15) and math.isclose(got[i][1], eb[i], abs_tol=1e-15)


def test_jobs_that_sum_hours_fail_without_hour_columns(spark):
    df = spark.createDataFrame([("a", "r", "202501", "20250201")], "STOPS_ID string, RTE_ID string, USE_YM string, JOB_YMD string")
    with pytest.raises(ValueError):
        stop_demand_totals(df)
    from accessgap.operators.totals import ridership_row_totals

    with pytest.raises(ValueError):
        ridership_row_totals(df)


def _grid(spark, n: int, name: str):
    return spark.range(n).selectExpr(f"cast(id as string) as {name}", "127 + id / 1000 as lon", "37 + id / 500 as lat")


def test_all_pairs_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_PAIRS_PER_TASK", 50)
    pairs = nearest.all_pairs(_grid(spark, 60, "a").coalesce(1), _grid(spark, 20, "b"), point_id="a", target_id="b")
    made = [len(part) for part in pairs.rdd.glom().collect()]
    assert sum(made) == 60 * 20 and max(made) <= 200 and pairs.distinct().count() == 60 * 20


def test_all_pairs_move_the_inputs_only(spark, capsys):
    # As with targets that Spark expects to be large.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nearest.all_pairs(_grid(spark, 60, "a"), _grid(spark, 20, "b"), point_id="a", target_id="b").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan


def test_many_ranked_values_do_not_pass_through_the_driver(spark, capsys):
    rows = spark.range(100).select("id")
    ranking.attach_values(rows, rows.selectExpr("id", "id / 99 as norm"), "id", 60_000).explain()
    assert "Broadcast" not in capsys.readouterr().out
