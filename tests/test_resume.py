"""Staged runs resume after a stop and re-run only what changed."""

from __future__ import annotations

import os
import shutil
import tempfile

from accessgap.plans import pipeline
from accessgap.workspace import run_stage
from tests.helpers import same_rows, spark_rows


def _parts(folder: str) -> list[str]:
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def _copy_tables(data_root: str) -> str:
    folder = tempfile.mkdtemp(prefix="resume-src-")
    for name in ("bus_stops", "rail_stations", "admin_zones", "bus_ridership", "living_population"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", folder)
    return folder


def test_restart_after_a_stop_skips_finished_stages(spark, data_root):
    data_dir = _copy_tables(data_root)
    out = tempfile.mkdtemp(prefix="resume-out-")
    # A run that stopped after its third stage.
    for folder, inputs, write in pipeline.pipeline_stages(spark, data_dir, out)[:3]:
        assert run_stage(spark, folder, inputs, write)
    first = {s: _parts(f"{out}/{s}") for s in ("stop_demand", "zone_population", "zone_lonlat")}
    report = pipeline.run_all_stages(spark, data_dir, out)
    # Finished stages were kept as they were; the rest ran.
    assert {s: _parts(f"{out}/{s}") for s in first} == first
    assert _parts(f"{out}/access") and _parts(f"{out}/report")
    uninterrupted = pipeline.run_all_stages(spark, data_dir, tempfile.mkdtemp(prefix="resume-ref-"))
    same_rows(spark_rows(report), spark_rows(uninterrupted), rel=0.0)
    # A second run over unchanged tables changes nothing.
    before = {s: _parts(f"{out}/{s}") for s in ("stop_demand", "access", "report")}
    again = pipeline.run_all_stages(spark, data_dir, out)
    assert {s: _parts(f"{out}/{s}") for s in before} == before
    same_rows(spark_rows(again), spark_rows(report), rel=0.0)


def test_changed_input_reruns_its_stage_and_later_ones(spark, data_root):
    data_dir = _copy_tables(data_root)
    out = tempfile.mkdtemp(prefix="resume-out-")
    pipeline.run_all_stages(spark, data_dir, out)
    kept = _parts(f"{out}/zone_population")
    demand = _parts(f"{out}/stop_demand")
    # New stations arrive: the station table is rewritten with one more row.
    stations = spark.read.parquet(f"{data_dir}/rail_stations.parquet")
    extra = stations.limit(1).selectExpr("concat(BLDN_ID, 'x') AS BLDN_ID", "BLDN_NM", "ROUTE", "LAT + 0.01 AS LAT", "LOT")
    staged = f"{data_dir}/stations_next"
    stations.unionByName(extra).coalesce(1).write.parquet(staged)
    os.remove(f"{data_dir}/rail_stations.parquet")
    shutil.copytree(staged, f"{data_dir}/rail_stations.parquet")
    report = pipeline.run_all_stages(spark, data_dir, out)
    assert _parts(f"{out}/zone_population") == kept
    assert _parts(f"{out}/stop_demand") == demand
    fresh = pipeline.run_all_stages(spark, data_dir, tempfile.mkdtemp(prefix="resume-ref-"))
    same_rows(spark_rows(report), spark_rows(fresh), rel=0.0)
