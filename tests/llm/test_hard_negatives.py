"""Mined negatives against a full sort of all scores."""

from __future__ import annotations

import random

import numpy as np

from accessgap.llm.hard_negatives import Bucket, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    usable = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows]
    out = set()
    for anchor, a, label in usable:
        if anchor % every:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(a, v)), i, own) for i, v, own in usable))
        positives = [(-s, i) for s, i, own in scored if own == label and i != anchor][:5]
        for score, positive in positives:
            fit = [(i, -s) for s, i, own in scored if own != label and 30 * score <= -100 * s <= 90 * score][:10]
            out |= {(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(fit, 1)}
    return out


def test_negatives_equal_a_full_sort(spark):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(300):
        scale = rng.choice([0.1, 1, 1, 30])  # lengths differ, so buckets do
        vector = [scale * (c + rng.gauss(0, 0.4)) for c in rng.choice(centres)]
        rows.append((i, vector if i % 9 else rows[-1][1] if rows else vector, rng.randrange(3)))
    found = hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), anchor_every=10)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, 10)


def test_feasible_ranges_keep_all_that_reach_the_score():
    rng, left_out = np.random.default_rng(3), 0
    vectors = np.floor(rng.normal(0, 60, (400, 5)))
    bucket = Bucket(np.arange(400), np.zeros(400), vectors)
    for anchor in vectors[:60]:
        scores = vectors @ anchor
        for least in np.quantile(scores, [0.2, 0.9, 1.0]):
            kept = np.zeros(400, bool)
            kept[bucket.reaching(anchor, float(least))] = True
            assert kept[scores >= least].all()
            left_out += int((~kept).sum())
    assert left_out > 5000


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2)]
    odd = [(3, None, 1), (4, [None, 1.0], 1), (5, [nan, 1.0], 2), (6, [inf, 1.0], 2), (7, [0.5, 0.5], None), (None, [1.0, 1.0], 1), (8, [], 2)]
    table = spark.createDataFrame([(*r, "x") for r in [*good, *odd, *good]], SCHEMA)
    assert [tuple(r) for r in hard_negatives(table).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives(table.limit(0)).count() == 0
