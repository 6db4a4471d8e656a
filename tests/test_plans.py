"""Plan-level properties: native execution, pruned scans, partition-independent results."""

from __future__ import annotations

import pytest

from accessgap.functions.numeric import weighted_score
from accessgap.plans import analysis
from tests.helpers import same_rows, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(analysis.scored_stops(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(analysis.scored_stops(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    same_rows(one, many, rel=0.0)


def test_weighted_score_adds_left_to_right(spark):
    df = spark.createDataFrame([(0.8363499245852187, 0.9894419306184012, 0.9562594268476622)], "p double, b double, d double")
    got = df.select(weighted_score("p", "b", "d")).first()[0]
    assert got == 0.9335595776772248
