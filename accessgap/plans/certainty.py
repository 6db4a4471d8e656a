"""How far the study's answers could be chance: correlation intervals and a clustering test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.operators.resampling import DRAWS, chance_of_pairs, correlation_interval
from accessgap.plans import pipeline as pl
from accessgap.workspace import cut_lineage

QUESTIONS = {"distance": "distance_km", "population": "total_population"}


def zone_clustering(stops: DataFrame, report: DataFrame) -> DataFrame:
    """Whether the stops of ``report`` share zones more often than as many stops drawn from ``stops``.

    One row: report_stops, eligible_stops, same_zone_pairs (pairs of report stops in one
    zone), expected_pairs (their mean over all draws) and p_value (the share of draws with
    at least as many).  The last two are NULL with fewer than two stops.  Only the number
    of zones of each size leaves the cluster.
    """
    zones = stops.join(report.select("stop_id", F.lit(1).alias("reported")), "stop_id", "left").groupBy("zone_code").agg(
        F.count(F.lit(1)).alias("size"), F.count("reported").alias("reported")
    )
    sizes = zones.groupBy("size").agg(
        F.count(F.lit(1)).alias("zones"), F.sum("reported").alias("reported"), F.expr("sum(reported * (reported - 1) div 2)").alias("pairs")
    ).collect()
    n = sum(r["size"] * r.zones for r in sizes)
    k = sum(r.reported for r in sizes)
    found = sum(r.pairs for r in sizes)
    expected = p_value = None
    if n >= 2:
        all_pairs = sum(r.zones * (r["size"] * (r["size"] - 1) // 2) for r in sizes)
        expected = all_pairs * (k * (k - 1)) / (n * (n - 1))
        p_value = chance_of_pairs({r["size"]: r.zones for r in sizes}, k, found)
    return stops.sparkSession.createDataFrame(
        [(k, n, found, expected, p_value)],
        "report_stops long, eligible_stops long, same_zone_pairs long, expected_pairs double, p_value double",
    )


# ---------------------------------------------------------------------------
# Queries: functions of (spark, data_dir).


def correlation_intervals(spark: SparkSession, data_dir: str, draws: int = DRAWS) -> DataFrame:
    """How surely demand moves with distance from rail and with zone population: 95% intervals."""
    access = cut_lineage(pl.access_frame(spark, data_dir).where("not (lon = 0 and lat = 0)"))
    distance, population = (
        correlation_interval(access, column, "total_passengers", key="stop_id", draws=draws).select(F.lit(name).alias("question"), "*")
        for name, column in QUESTIONS.items()
    )
    return distance.unionByName(population)


def report_clustering_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the most underserved stops gather in certain zones more than chance explains."""
    access = cut_lineage(pl.access_frame(spark, data_dir))
    return zone_clustering(pl.eligible(access), pl.underserved_report(access))
