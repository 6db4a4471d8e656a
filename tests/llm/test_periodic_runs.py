"""The search for repeating stretches against a plain scan of every period."""

from __future__ import annotations

import random

from accessgap.llm.periodic_runs import add_periodic_runs, collapsed, find_runs, most_repeated, run_digests


def plain_runs(words: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            stretch = words[at : end + period]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > at and len(stretch) >= max(min_words, min_repeats * period) and not shorter:
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_scan():
    rng, found = random.Random(5), 0
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [b"%d" % rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.choice([0, 1, 40, 120]))]
            begin, period = rng.randrange(len(words) + 1), rng.randint(1, 20)
            for i in range(begin + period, len(words) - rng.randint(0, 9)):
                words[i] = words[i - period]
            texts.append(words)
        limits = rng.choice([(24, 3), (5, 2), (1, 4)])
        runs = find_runs(texts, *limits)
        assert runs == [plain_runs(t, *limits) for t in texts]
        found += sum(map(len, runs))
    assert found > 100


def test_a_repeat_ends_with_its_text():
    loop = [b"a", b"b", b"c"] * 5
    assert find_runs([loop, loop]) == [[], []]
    assert find_runs([loop + loop]) == [[(0, 30, 3)]]


def test_most_repeated_run_and_collapsed_text():
    runs = [(0, 24, 8), (30, 25, 8), (60, 50, 16)]
    assert most_repeated(runs) == (30, 25, 8)
    assert most_repeated([(9, 30, 10), (0, 24, 8)]) == (0, 24, 8)
    assert most_repeated([]) is None
    assert collapsed([b"x", *[b"a", b"b"] * 12, b"y"], [(1, 24, 2)]) == "x a b y"


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "la " * 30), (4, "la " * 30), (5, "é ü " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "'x' AS _w")
    out = add_periodic_runs(docs).orderBy("doc_id").collect()
    assert [len(r.runs) for r in out] == [0, 0, 0, 1, 1, 1]
    assert [r.collapsed_text for r in out] == ["", "", "", "la", "la", "é ü"]
    assert out[0].main_run is None and tuple(out[3].main_run) == (0, 30, 1)
    digests = run_digests(docs).orderBy("doc_id").collect()
    assert digests[3].exponent_milli == 30000 and digests[0].exponent_milli is None
    assert digests[0].runs_sha256 == digests[0].collapsed_sha256 and len(digests[0].runs_sha256) == 64
    assert run_digests(docs.limit(0)).count() == 0
