"""How certain a statistic is: correlation intervals by resampling, and a test for clustering."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessgap.operators.ranking import average_rank
from accessgap.operators.stats import correlation

DRAWS = 1000
TAILS = (0.025, 0.975)
# Ranks are cut into this many steps per side, which bounds what each resample reads.
RANK_STEPS = 512


def _times_drawn(key: str, draw: str) -> Column:
    """How often a resample holds the row: Poisson with mean 1, from a hash of row and resample.

    The choice belongs to the row's key, so it doesn't depend on how the rows are stored.
    """
    share = F.shiftrightunsigned(F.xxhash64(key, draw), 12) / F.lit(float(2**52))
    at_most = [sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) for n in range(12)]
    return sum((share >= F.lit(limit)).cast("int") for limit in at_most)


def _resampled_pearson(pairs: DataFrame, draws: int) -> DataFrame:
    """Pearson's coefficient of each resample of ``_key``, ``_x``, ``_y``; NULL where undefined."""
    means = pairs.agg(F.avg("_x").alias("x"), F.avg("_y").alias("y")).first()
    centred = pairs.select("_key", *[(F.col(c) - F.lit(m)).alias(c) for c, m in (("_x", means.x), ("_y", means.y))])
    drawn = (
        centred.withColumn("_draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
        .withColumn("_w", _times_drawn("_key", "_draw"))
        .where("_w > 0")
    )
    sums = drawn.groupBy("_draw").agg(
        F.sum("_w").alias("w"),
        *[F.sum(F.expr(f"_w * {term}")).alias(name) for name, term in
          {"x": "_x", "y": "_y", "xx": "_x * _x", "yy": "_y * _y", "xy": "_x * _y"}.items()],
        ((F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))).alias("varies"),
    )
    spread = F.sqrt(F.expr("(w * xx - x * x) * (w * yy - y * y)"))
    return sums.select(F.when(F.col("varies"), F.try_divide(F.expr("w * xy - x * y"), spread)).alias("value"))


def _resampled_spearman(pairs: DataFrame, n: int, draws: int) -> DataFrame:
    """Spearman's coefficient of each resample, its ranks taken anew; NULL where undefined.

    The pairs are counted by the steps that their ranks fall in, so a resample draws
    counts for at most ``RANK_STEPS`` squared cells however many pairs there are.  Up to
    ``RANK_STEPS`` pairs, each value has a step of its own.
    """
    ranked = average_rank(average_rank(pairs, "_x", "_rx", n), "_y", "_ry", n)
    steps = [F.floor(F.col(c) * F.lit(RANK_STEPS) / F.lit(n + 1)).cast("int").alias(c) for c in ("_rx", "_ry")]
    cells = ranked.select(*steps).groupBy("_rx", "_ry").count().orderBy("_rx", "_ry").toPandas()
    x, y, held = (cells[c].to_numpy() for c in ("_rx", "_ry", "count"))

    def mid_ranks(step: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        per_step = np.bincount(step, drawn)
        return (np.cumsum(per_step) - (per_step - 1) / 2)[step]

    def coefficient(draw: int) -> float | None:
        drawn = np.random.default_rng(draw).poisson(held)
        if np.unique(x[drawn > 0]).size < 2 or np.unique(y[drawn > 0]).size < 2:
            return None
        a, b = (r - np.average(r, weights=drawn) for r in (mid_ranks(x, drawn), mid_ranks(y, drawn)))
        return float((drawn * a * b).sum() / math.sqrt((drawn * a * a).sum() * (drawn * b * b).sum()))

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"value": [coefficient(d) for d in batch["id"]]}, dtype="float64")

    return pairs.sparkSession.range(1, draws + 1).mapInPandas(resample, "value double").select(F.nanvl("value", F.lit(None)).alias("value"))


def correlation_interval(df: DataFrame, x: str, y: str, *, key: str, draws: int = DRAWS) -> DataFrame:
    """Pearson's and Spearman's coefficient with a 95% bootstrap interval each.

    One row per coefficient: coefficient, n (pairs with both sides present), estimate, low
    and high.  The last three are NULL with fewer than two pairs or a constant side.
    ``key`` tells the rows apart; rows with the same key are drawn together.
    """
    found = correlation(df, x, y).first()
    rows = [(name, found.n, found[name]) for name in ("pearson", "spearman")]
    estimates = df.sparkSession.createDataFrame(rows, "coefficient string, n long, estimate double")
    if found.pearson is None:
        return estimates.selectExpr("*", "double(null) AS low", "double(null) AS high")
    pairs = df.select(F.col(key).alias("_key"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    pairs = pairs.dropna(subset=["_x", "_y"])
    resampled = _resampled_pearson(pairs, draws).select(F.lit("pearson").alias("coefficient"), "value").unionByName(
        _resampled_spearman(pairs, found.n, draws).select(F.lit("spearman").alias("coefficient"), "value")
    )
    tails = resampled.groupBy("coefficient").agg(F.percentile("value", F.array(*map(F.lit, TAILS))).alias("tails"))
    within = [
        F.when(F.col("tails")[i].isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("tails")[i]))).alias(name)
        for i, name in enumerate(("low", "high"))
    ]
    return estimates.join(tails, "coefficient", "left").select("coefficient", "n", "estimate", *within)


def chance_of_pairs(groups: dict[int, int], chosen: int, pairs: int) -> float:
    """The chance that ``chosen`` members, drawn at random, form ``pairs`` or more pairs within groups.

    ``groups`` gives the number of groups of each size.  The answer is exact: drawing every
    member independently with the same chance, and then looking only at outcomes with
    ``chosen`` members, is the same as drawing that many.  So groups are added one by one
    to a table of members drawn by pairs formed.
    """
    members = sum(size * times for size, times in groups.items())
    if pairs <= 0 or chosen == members:
        return 1.0
    share = chosen / members

    def drawn(size: int, n: int) -> float:
        ways = math.lgamma(size + 1) - math.lgamma(n + 1) - math.lgamma(size - n + 1)
        return math.exp(ways + n * math.log(share) + (size - n) * math.log1p(-share))

    fewer = np.zeros((chosen + 1, pairs))
    fewer[0, 0] = 1.0
    for size, times in sorted(groups.items()):
        options = [(n, n * (n - 1) // 2, drawn(size, n)) for n in range(min(size, chosen) + 1) if n * (n - 1) // 2 < pairs]
        for _ in range(times):
            added = np.zeros_like(fewer)
            for n, formed, chance in options:
                added[n:, formed:] += chance * fewer[: chosen + 1 - n, : pairs - formed]
            fewer = added
    return min(1.0, max(0.0, 1.0 - float(fewer[chosen].sum()) / drawn(members, chosen)))
