"""Radius joins, linked areas and covering sites against plain searches over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from accessgap.operators.components import connected_components
from accessgap.operators.within import covering_sites, linked_areas, pairs_within


def km(a, b) -> float:
    north, east = (a[2] - b[2]) * 111.0, (a[1] - b[1]) * 88.0
    return math.sqrt(north * north + east * east)


def some_points(seed: int, n: int, width: float) -> list[tuple]:
    rng = random.Random(seed)
    points = [(f"s{i:04d}", 127 + rng.random() * width, 37 + rng.random() * width) for i in range(n)]
    points += [(f"dense{i:03d}", 127 + rng.random() * 0.002, 37 + rng.random() * 0.002) for i in range(n // 4)]
    return points + [(f"t{i:04d}", *p[1:]) for i, p in enumerate(points[:: n // 9])]


ODD = [("x1", None, 37.0), ("x2", float("nan"), 37.0), ("x3", 127.0, float("inf"))]
FAR = [("far1", 1e200, -1e200), ("far2", 1e200, -1e200), ("far3", -50.0, 10.0)]
SCHEMA = "id string, lon double, lat double"


def test_pairs_within_equal_all_pairs(spark):
    points, targets = some_points(1, 200, 0.1) + FAR, some_points(2, 60, 0.1) + FAR[:1]
    right = spark.createDataFrame(targets + ODD, SCHEMA).withColumnRenamed("id", "tid")
    for radius in (0.3, 1.0):
        found = pairs_within(spark.createDataFrame(points + ODD, SCHEMA), right, radius, point_id="id", target_id="tid")
        assert sorted((r.id, r.tid) for r in found.collect()) == sorted((p[0], t[0]) for p in points for t in targets if km(p, t) <= radius)
    with pytest.raises(ValueError):
        pairs_within(right, right, 0, point_id="tid", target_id="tid")


def plain_areas(points: list[tuple], link: float) -> dict[str, str]:
    area, left = {}, sorted(points)
    while left:
        reached = [left.pop(0)]
        for p in reached:
            near = [q for q in left if km(p, q) <= link]
            left = [q for q in left if q not in near]
            reached += near
        area |= dict.fromkeys((p[0] for p in reached), reached[0][0])
    return area


@pytest.mark.parametrize("width, link", [(0.08, 0.5), (0.03, 0.25), (0.2, 0.5)])
def test_areas_equal_a_plain_search(spark, width, link):
    points = some_points(4, 160, width) + FAR
    found = linked_areas(spark.createDataFrame(points + ODD, SCHEMA), link, point_id="id")
    assert {r.id: r.area_id for r in found.collect()} == plain_areas(points, link)


def test_a_long_chain_is_one_area(spark):
    # Steps of 0.49 km, numbered so that neighbours have distant ids.
    chain = [(f"c{i * 37 % 101:03d}", 127 + i * 0.49 / 88, 37.0) for i in range(101)]
    found = linked_areas(spark.createDataFrame(chain, SCHEMA), 0.5, point_id="id").collect()
    assert len(found) == 101 and {r.area_id for r in found} == {"c000"}
    assert linked_areas(spark.createDataFrame([], SCHEMA), 0.5, point_id="id").collect() == []


def test_components_of_a_random_graph(spark):
    rng = random.Random(6)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    lowest = {n: n for link in links for n in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    alone = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == {n: c for n, c in lowest.items() if n not in alone}
    assert len(found) == len({r.node for r in found})


def test_sites_equal_a_plain_greedy_search(spark):
    rng = random.Random(9)
    points = [(*p, rng.choice([None, 0, 5, 5, 40])) for p in some_points(7, 120, 0.06)]
    left, expected = list(points), []
    while len(expected) < 8:
        gains = [(-sum(q[3] or 0 for q in left if round(km(p, q), 2) < 1.0), p) for p in points]
        gain, site = min(gains, key=lambda g: (g[0], g[1][0]))
        if gain == 0:
            break
        served = [q for q in left if round(km(site, q), 2) < 1.0]
        left = [q for q in left if q not in served]
        expected.append((len(expected) + 1, site[0], len(served), -gain))
    table = spark.createDataFrame(points, f"{SCHEMA}, demand long")
    found = covering_sites(table, 1.0, 8, point_id="id", weight="demand", served=lambda d: F.round(d, 2) < 1.0)
    assert [tuple(r) for r in found.collect()] == expected
    assert len(expected) > 3
    none = covering_sites(table.where("demand = 0"), 1.0, 8, point_id="id", weight="demand", served=lambda d: d < 1.0)
    assert none.collect() == []
