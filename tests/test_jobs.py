"""Jobs over a fresh work folder: sinks, reruns, corrections, gates, logs and the daily run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from metriclake.jobs.audit_log import execute_stage
from metriclake.schema import (
    EXPECTED_HEADER, LANDING_SCHEMA,
    
)
from metriclake.plans import jobs
from metriclake.sources.sinks import TASK_SIZE, Layout, rebalanced, write_partitioned
from metriclake.sources.tables import read_run_log
from tests.rows import BASE_EPOCH
from tests.support import data_dir

CLOCK = dt.datetime(2025, 7, 24, 12, 30, tzinfo=dt.timezone.utc)
BASE_DATE = dt.date(2025, 7, 23)


@pytest.fixture
def layout(tmp_path):
    return Layout(str(tmp_path / "out"))


def test_stage_error_survives_a_broken_log_sink(spark, tmp_path):
    blocked = tmp_path / "blocked"
    blocked.write_text("a file where the log folder should be")
    layout = Layout(str(blocked))

    def stage():
        raise RuntimeError("stage broke")

    with pytest.raises(RuntimeError, match="stage broke"):
        execute_stage(spark, layout, "run-1", "silver", stage)


def _landing(spark, name, body):
    return spark.createDataFrame([(f"s3a://landing/feed/{name}", CLOCK, len(body), body)], LANDING_SCHEMA)


def _file(name, towers, volume=10, at=CLOCK, header=EXPECTED_HEADER):
    lines = [f"{tower},North,{BASE_EPOCH + 900 * tower},-80,{volume}" for tower in towers]
    body = "\n".join([header, *lines, ""]).encode()
    return f"s3a://landing/feed/{name}", at, len(body), body


def test_log_queries_return_what_the_jobs_append(spark):
    folder = data_dir("sf0.001")
    history = read_run_log(spark, folder)
    log = jobs.run_log_append(spark, folder)
    assert log.exceptAll(history).select("run_id", "stage", "status").collect() == [("alerting", "alerting", "SUCCESS")]
    manifest = jobs.manifest_append(spark, folder)
    claims = manifest.where("run_id = 'manifest-claim'").groupBy("source_sha256").agg(F.sort_array(F.collect_list("status")).alias("s"))
    assert {tuple(r["s"]) for r in claims.collect()} == {("RUNNING", "SUCCESS")}
    checks = {r["check_name"]: r["status"] for r in jobs.monitoring_run(spark, folder).collect()}
    assert checks.pop("historical_anomaly_detection") in ("PASS", "WARN", "INSUFFICIENT_HISTORY")
    assert checks == {"silver_gold_hourly_reconciliation": "PASS", "silver_gold_daily_reconciliation": "PASS"}
    names = {r["check_name"] for r in jobs.quality_log_append(spark, folder).collect()}
    assert names == {"row_quality_summary", "quality_gate", "historical_anomaly_detection", *checks}


def test_a_large_date_is_written_by_several_tasks(spark, tmp_path):
    before = spark.conf.get(TASK_SIZE)
    rows = spark.range(5_000_000).select(F.rand(1).alias("value"), F.lit(BASE_DATE).alias("event_date"))
    write_partitioned(rebalanced(rows, ["event_date"]), str(tmp_path / "table"), ["event_date"])
    assert len(list((tmp_path / "table" / f"event_date={BASE_DATE}").glob("*.parquet"))) > 1
    assert spark.conf.get(TASK_SIZE) == before
