"""Stretches of text that repeat themselves word for word, found by a suffix array.

A run is a stretch whose words recur at a fixed distance, its period, at least
three times over, and that no neighbouring word extends.  Such stretches come from
broken exports, looping generators and padded pages.

The search sorts all suffixes of a batch of texts at once.  Suffixes that share
their first ``depth`` words and no more stand side by side, parted where the array
of common prefix lengths holds ``depth``.  Where a word run of that length stands
twice in a row, its two starts lie on different sides of such a parting, exactly
``depth`` words apart.  So for every suffix on the smaller side it is enough to
look up the places of the suffixes ``depth`` words before and after it.  Each pair
found is the right end of a run; moving it to the left as long as the words agree
gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessgap.llm.hashing import text_groups

MIN_WORDS = 24
MIN_REPEATS = 3
#: Suffixes looked up at once, which bounds the memory of very long texts.
LOOKUPS = 1 << 20

Run = tuple[int, int, int]


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: UTF-8 runs of anything but the six ASCII white-space characters."""
    return (text or "").encode("utf-8", "replace").split()


def _suffix_order(keys: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ranks of all suffixes, and per level those by their first 1, 2, 4, ... words.

    ``keys`` number the words, differently in every text; ``ends`` holds for each
    word where its text ends.  Only suffixes that still tie are sorted again.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    first = np.diff(keys[order], prepend=-1) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, width = [rank.astype(np.int32)], 1
    tied = ~(first & np.append(first[1:], True))
    slots, at = np.flatnonzero(tied), order[tied]
    while len(at):
        after = at + width
        inside = after < ends[at]
        key = rank[at] * (n + 1) + np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        first = np.diff(key, prepend=-1) != 0
        rank[at] = np.maximum.accumulate(np.where(first, slots, 0))
        levels.append(rank.astype(np.int32))
        tied = ~(first & np.append(first[1:], True))
        slots, at, width = slots[tied], at[tied], 2 * width
    return rank, levels


def _common_prefixes(order: np.ndarray, ends: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """For each place in suffix order, the words its suffix shares with the one before."""
    common = np.zeros(len(order), np.int64)
    places = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b = order[places - 1].copy(), order[places].copy()
    end = ends[b]
    for level in reversed(range(len(levels))):
        alive = np.maximum(a, b) < end
        same = alive & (levels[level][np.where(alive, a, 0)] == levels[level][np.where(alive, b, 0)])
        step = same.astype(np.int64) << level
        a += step
        b += step
        common[places] += step
    return common


def _partings(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in suffix order, the bounds of the suffixes that it parts.

    Suffixes from ``low`` up to the place, and from there up to ``high``, share
    ``common[place]`` words, and no more across the place.  One pass keeps the places
    that are still open on a stack, by rising depth.
    """
    parts = common > 0
    # Places without common words only end the stretches beside them.
    kept = np.flatnonzero(parts | np.append(parts[1:], False) | np.append(True, parts[:-1]))
    depths = common[kept].tolist()
    low, high, still_open = [0] * len(kept), [len(kept)] * len(kept), [0]
    for k, depth in enumerate(depths):
        while depths[still_open[-1]] > depth:
            high[still_open.pop()] = k
        low[k] = still_open[-1]
        still_open.append(k)
    bounds = np.zeros((2, len(common)), np.int64)
    bounds[:, kept] = kept[low], np.append(kept, len(common))[high]
    return bounds[0], bounds[1]


def _right_ends(order: np.ndarray, rank: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(end, period) of every stretch that stands twice in a row and then breaks off."""
    low, high = _partings(common)
    places = np.flatnonzero(common)
    low, high, depth = low[places], high[places], common[places]
    left_smaller = places - low <= high - places
    # The smaller side is walked through, the other one is where its partners must be.
    walk, size = np.where(left_smaller, low, places), np.where(left_smaller, places - low, high - places)
    other, until = np.where(left_smaller, places, low), np.where(left_smaller, high, places)
    done = 0
    total = np.cumsum(size)
    while done < len(places):
        upto = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + LOOKUPS)))
        part = slice(done, upto)
        which = np.repeat(np.arange(done, upto), size[part])
        steps = np.arange(len(which)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        at, apart = order[walk[which] + steps], depth[which]
        for partner, end in ((at + apart, at + 2 * apart), (at - apart, at + apart)):
            place = rank[np.clip(partner, 0, len(order) - 1)]
            hit = (partner >= 0) & (partner < len(order)) & (place >= other[which]) & (place < until[which])
            yield end[hit], apart[hit]
        done = upto


def _first_agreeing(keys: np.ndarray, begin: int, at: int, period: int) -> int:
    """How far left of ``at``, down to ``begin``, words equal those ``period`` later."""
    width = 64
    while at > begin:
        left = max(begin, at - width)
        differ = np.flatnonzero(keys[left:at] != keys[left + period : at + period])
        if len(differ):
            return left + int(differ[-1]) + 1
        at, width = left, 2 * width
    return begin


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[list[Run]]:
    """The runs (start, length, period) of each text, given as its words, by start and period.

    A run has at least ``min_words`` words and ``min_repeats`` (two or more) periods.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    runs: list[list[Run]] = [[] for _ in texts]
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    if not len(words):
        return runs
    text_of = np.repeat(np.arange(len(texts)), sizes)
    keys = text_of * len(numbers) + words
    ends = (begins + sizes)[text_of]
    rank, levels = _suffix_order(keys, ends)
    order = np.empty_like(rank)
    order[rank] = np.arange(len(rank))
    common = _common_prefixes(order, ends, levels)

    found = [np.empty((0, 2), np.int64)]
    for end, period in _right_ends(order, rank, common):
        # The words that are missing to a full run must agree too; most pairs fail at the first.
        missing = np.maximum(min_words - 2 * period, (min_repeats - 2) * period).clip(0)
        first = end - 2 * period - missing
        keep = first >= begins[text_of[end - 1]]
        for part in (1, 2, 4):
            back = first + missing - (missing + part - 1) // part
            keep &= keys[np.where(keep, back, 0)] == keys[np.where(keep, back + period, 0)]
        found.append(np.stack([end[keep], period[keep]], axis=1))
    ordered = sorted(map(tuple, np.concatenate(found).tolist()))
    same_end, last_end = [], -1
    for end, period in ordered:
        if end != last_end:
            same_end, last_end = [], end
        # Twice a period is no period of its own: the shorter one has found that run.
        if any(period % p == 0 and length >= 2 * period for length, p in same_end):
            continue
        text = int(text_of[end - 1])
        start = _first_agreeing(keys, int(begins[text]), end - 2 * period, period)
        length = end - start
        if length >= max(min_words, min_repeats * period):
            same_end.append((length, period))
            runs[text].append((start - int(begins[text]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapsed(words: list[bytes], runs: list[Run]) -> str:
    """The words joined by single spaces, with each run's repeats after its first period left out."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [w for w, k in zip(words, keep.tolist()) if k]
    return b" ".join(words).decode("utf-8")


def most_repeated(runs: list[Run]) -> Run | None:
    """The run with the most periods; of equal ones the first, then that of the shortest period."""
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)


def add_periodic_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Add ``runs``, ``main_run`` and ``collapsed_text`` (replacing columns of those names).

    ``runs`` lists start, length and period in words, by start and period;
    ``main_run`` is the one with the most periods, NULL without any;
    ``collapsed_text`` keeps one period of each run and joins the words by single
    spaces.  A NULL or blank text has no runs and an empty collapsed text; repeated
    rows are each treated alike; an empty table stays empty.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"

    @F.pandas_udf(f"runs array<{run}>, main_run {run}, collapsed_text string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("start", "length", "period")
        for batch in batches:
            rows = []
            for group in text_groups(batch):
                words = [split_words(t) for t in batch[group]]
                for ws, runs in zip(words, find_runs(words, min_words, min_repeats)):
                    best = most_repeated(runs)
                    rows.append(([dict(zip(names, r)) for r in runs], best and dict(zip(names, best)), collapsed(ws, runs)))
            yield pd.DataFrame(rows, columns=["runs", "main_run", "collapsed_text"])

    found = docs.withColumn("_found", search(F.col(text)))
    return found.withColumns({c: F.col("_found")[c] for c in ("runs", "main_run", "collapsed_text")}).drop("_found")


def run_digests(docs: DataFrame) -> DataFrame:
    """One line per document about its repeating stretches, to compare runs of the search.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (thousandths of a
    period, rounded down) of the run with the most periods, NULL without runs;
    runs_sha256 over ``start,length,period`` lines and collapsed_sha256 over the
    collapsed text.
    """
    found = add_periodic_runs(docs.select("doc_id", "text"))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("main_run")[c].alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * main_run.length div main_run.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
