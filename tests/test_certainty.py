"""Correlation intervals against plain resampling, and the clustering test against all possible draws."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from accessgap.operators.resampling import chance_of_pairs, correlation_interval
from accessgap.plans import analysis, certainty
from accessgap.plans import pipeline as pl


def plain_interval(frame: pd.DataFrame, coefficient: str, draws: int = 3000) -> np.ndarray:
    """Quantiles over resamples of as many pairs, drawn with replacement."""
    rng = np.random.default_rng(5)
    values = []
    for _ in range(draws):
        sample = frame.iloc[rng.integers(0, len(frame), len(frame))]
        if coefficient == "spearman":
            sample = sample.rank()
        if sample.x.nunique() > 1 and sample.y.nunique() > 1:
            values.append(np.corrcoef(sample.x, sample.y)[0, 1])
    return np.quantile(values, [0.025, 0.975])


@pytest.mark.parametrize("n,steps", [(150, 7), (1500, 10**6)])
def test_intervals_match_plain_resampling(spark, n, steps):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n)
    frame = pd.DataFrame({"x": np.floor(x * steps), "y": np.exp(x + rng.normal(size=n))})
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(frame.to_numpy())], "id long, x double, y double")
    found = {r.coefficient: r for r in correlation_interval(rows, "x", "y", key="id").collect()}
    for coefficient, r in found.items():
        low, high = plain_interval(frame, coefficient)
        assert r.n == n and r.low < r.estimate < r.high
        assert abs(r.low - low) < (high - low) / 5 and abs(r.high - high) < (high - low) / 5
    again = correlation_interval(rows.repartition(5, "y"), "x", "y", key="id").collect()
    for r in again:
        assert (r.low, r.high) == pytest.approx((found[r.coefficient].low, found[r.coefficient].high))


@pytest.mark.parametrize("rows", [[], [(1, 1.0, 2.0)], [(1, 1.0, 2.0), (2, 1.0, 3.0)], [(1, 1.0, 2.0), (2, None, 3.0)]])
def test_no_interval_without_two_different_pairs(spark, rows):
    found = correlation_interval(spark.createDataFrame(rows, "id long, x double, y double"), "x", "y", key="id").collect()
    assert [r.coefficient for r in found] == ["pearson", "spearman"]
    assert all(r.estimate is None and r.low is None and r.high is None for r in found)


def test_intervals_of_a_few_pairs_stay_in_bounds(spark):
    rows = spark.createDataFrame([(1, 1.0, 2.0), (2, 2.0, 3.0), (3, 2.0, 9.0)], "id long, x double, y double")
    assert all(-1 <= r.low <= r.high <= 1 for r in correlation_interval(rows, "x", "y", key="id").collect())


@pytest.mark.parametrize("sizes", [(3, 2, 2, 1), (5, 1, 1), (1, 1, 1), (4, 4)])
def test_chance_of_pairs_counts_all_draws(sizes):
    members = [group for group, size in enumerate(sizes) for _ in range(size)]
    for chosen in range(1, len(members) + 1):
        formed = [sum(c * (c - 1) // 2 for c in Counter(draw).values()) for draw in combinations(members, chosen)]
        for pairs in range(max(formed) + 2 if chosen < len(members) else max(formed) + 1):
            expected = sum(f >= pairs for f in formed) / len(formed)
            assert chance_of_pairs(Counter(sizes), chosen, pairs) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clustering_of_the_report(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    row = certainty.report_clustering_test(spark, data_dir).first()
    zones = {r.stop_id: r.zone_code for r in analysis.eligible_stops(spark, data_dir).collect()}
    report = [zones[r.stop_id] for r in pl.report_frame(spark, data_dir).collect()]
    same = sum(c * (c - 1) // 2 for c in Counter(report).values())
    assert (row.report_stops, row.eligible_stops, row.same_zone_pairs) == (len(report), len(zones), same)
    codes = np.unique(list(zones.values()), return_inverse=True)[1]
    rng = np.random.default_rng(3)
    draws = [np.bincount(rng.permutation(codes)[: len(report)]) for _ in range(20_000)]
    formed = np.array([(c * (c - 1) // 2).sum() for c in draws])
    assert row.p_value == pytest.approx((formed >= same).mean(), abs=0.015)
    assert row.expected_pairs == pytest.approx(formed.mean(), rel=0.02)


def test_clustering_of_too_few_stops(spark):
    stops = spark.createDataFrame([("a", "z")], "stop_id string, zone_code string")
    assert tuple(certainty.zone_clustering(stops, stops).first()) == (1, 1, 0, None, None)
    assert tuple(certainty.zone_clustering(stops.limit(0), stops.limit(0)).first()) == (0, 0, 0, None, None)
