"""Correlation and least-squares fits as distributed aggregates.

Moments come from Spark's streaming covariance aggregates, which combine
partial results map-side; only a handful of numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessgap.operators.ranking import average_rank


def _pearson(x: str, y: str) -> Column:
    """Sample covariance / (sample sd x * sample sd y); NULL when n < 2 or a side is constant."""
    sx = F.stddev_samp(x)
    sy = F.stddev_samp(y)
    return F.when(
        (F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0),
        F.covar_samp(x, y) / (sx * sy),
    )


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n (pairs with both sides present), pearson and spearman.

    Spearman is the Pearson coefficient of the ranks, tied values taking the
    mean of their ranks; ranks are computed over the retained pairs.
    """
    pairs = df.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).dropna()
    pairs = pairs.persist()
    n = pairs.count()
    ranked = average_rank(average_rank(pairs, "_x", "_rx", n), "_y", "_ry", n)
    return ranked.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        _pearson("_x", "_y").alias("pearson"),
        _pearson("_rx", "_ry").alias("spearman"),
    )


def linear_fit(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Ordinary least squares y ~ intercept + b1*x1 + b2*x2 over rows with all three present.

    One row: n, intercept, coef for x1, coef for x2, r2.  Coefficients and r2
    are NULL when n < 3 or the design is singular.
    """
    rows = df.select(
        F.col(y).cast("double").alias("_y"),
        F.col(x1).cast("double").alias("_a"),
        F.col(x2).cast("double").alias("_b"),
    ).dropna()
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_y").alias("my"),
        F.avg("_a").alias("ma"),
        F.avg("_b").alias("mb"),
        F.covar_pop("_a", "_a").alias("vaa"),
        F.covar_pop("_b", "_b").alias("vbb"),
        F.covar_pop("_a", "_b").alias("vab"),
        F.covar_pop("_a", "_y").alias("vay"),
        F.covar_pop("_b", "_y").alias("vby"),
        F.covar_pop("_y", "_y").alias("vyy"),
    ).first()
    spark = df.sparkSession
    n = int(m["n"])
    result = {"n": n, "intercept": None, "coef_1": None, "coef_2": None, "r2": None}
    if n >= 3:
        vaa, vbb, vab = m["vaa"], m["vbb"], m["vab"]
        det = vaa * vbb - vab * vab
        scale = vaa * vbb
        if scale > 0 and det > 1e-12 * scale:
            b1 = (vbb * m["vay"] - vab * m["vby"]) / det
            b2 = (vaa * m["vby"] - vab * m["vay"]) / det
            result["intercept"] = m["my"] - b1 * m["ma"] - b2 * m["mb"]
            result["coef_1"] = b1
            result["coef_2"] = b2
            if m["vyy"] > 0:
                explained = b1 * m["vay"] + b2 * m["vby"]
                result["r2"] = 1.0 - (m["vyy"] - explained) / m["vyy"]
    return spark.createDataFrame(
        [(result["n"], result["intercept"], result["coef_1"], result["coef_2"], result["r2"])],
        "n bigint, intercept double, coef_1 double, coef_2 double, r2 double",
    )
