"""Streaming jobs end equal to their batch counterparts and survive a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from accessgap.plans import landing
from accessgap.sources import pages as pg
from accessgap.streaming import jobs


@pytest.fixture()
def copy_dir(data_root):
    """A private copy of some sf0.01 tables, so each test streams from a fresh folder."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for name in ("bus_ridership", "living_population", "api_pages"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", folder)
    return folder


def _record_key(r):
    return (r["service"], r["period"] or "", r["start_idx"], r["row_pos"])


def test_stream_land_pages_equals_batch(spark, copy_dir):
    streamed = jobs.stream_land_pages(spark, copy_dir)
    batch = landing.land_all_pages(spark, copy_dir)
    got = sorted((_record_key(r), dict(r["record"])) for r in streamed.collect())
    assert got == sorted((_record_key(r), dict(r["record"])) for r in batch.collect())


def test_a_late_page_lands_only_its_own_period_anew(spark, data_root, tmp_path):
    pages = spark.read.parquet(f"{data_root}/sf0.01/api_pages.parquet")
    batch = pg.page_choice(pg.page_metadata(pages))[0].where("service = 'CardBusTimeNew'")
    late = batch.orderBy("_pkey", F.col("start_idx").desc()).first()
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    pages.where(F.col("page_id") != late.page_id).write.parquet(f"{source}/api_pages.parquet")
    try:
        jobs.stream_land_pages(spark, source, out)
    except pg.PageFetchError:
        pass  # The late page may be one that the others need.
    pages.where(F.col("page_id") == late.page_id).write.mode("append").parquet(f"{source}/api_pages.parquet")
    streamed = jobs.stream_land_pages(spark, source, out)
    again = spark.read.parquet(f"{out}/landed").where("batch_id = 1").select("service", "period").distinct().collect()
    assert [tuple(r) for r in again] == [(late.service, late.period)]
    got = sorted((_record_key(r), dict(r["record"])) for r in streamed.collect())
    assert got == sorted((_record_key(r), dict(r["record"])) for r in pg.land_records(pages).collect())


def test_stream_of_an_empty_table(spark, data_root):
    folder = tempfile.mkdtemp(prefix="stream-empty-")
    spark.read.parquet(f"{data_root}/sf0.01/living_population.parquet").limit(0).write.parquet(
        f"{folder}/living_population.parquet"
    )
    got = jobs.stream_zone_population(spark, folder)
    assert got.count() == 0
    assert got.columns == ["zone_code", "total_population"]


def test_half_written_snapshots_are_left_out(spark, tmp_path):
    rows = "_key string, _total long"
    spark.createDataFrame([("a", 5), ("b", 6)], rows).write.parquet(f"{tmp_path}/updates/batch_id=0")
    spark.createDataFrame([("a", 7)], rows).write.parquet(f"{tmp_path}/updates/batch_id=1")
    # As a stopped write leaves it: a part of the rows and no success mark.
    spark.createDataFrame([("a", 1)], rows).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/snapshots/upto=1")
    totals = jobs.latest_totals(spark, str(tmp_path), "k", "n", "long").collect()
    assert {r.k: r.n for r in totals} == {"a": 7, "b": 6}
