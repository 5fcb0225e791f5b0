"""Latest versions, current Silver, corrections, rollups, reconciliation and previews."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from metriclake.functions.sums import steady_sum
from metriclake.operators import quality as q
from metriclake.operators import rollups as ro
from metriclake.operators import versions as v
from metriclake.plans import readings
from metriclake.settings import QualitySettings
from tests.rows import BASE_EPOCH, PROCESSED, raw_frame, reading

LATER = PROCESSED + dt.timedelta(hours=1)


def silver(spark, rows):
    return v.silver_rows(q.flagged_rows(raw_frame(spark, rows)))


def test_latest_version_wins_by_processing_time(spark):
    rows = [reading(data_volume_mb=90.0), reading(data_volume_mb=100.0, _run_id="run-2", _processed_timestamp_utc=LATER)]
    got = silver(spark, rows).collect()
    assert [(r["data_volume_mb"], r["_run_id"]) for r in got] == [(100.0, "run-2")]


def test_run_id_breaks_processing_time_ties_as_text(spark):
    rows = [reading(data_volume_mb=1.0, _run_id="001"), reading(data_volume_mb=2.0, _run_id="1")]
    latest = v.latest_version(q.normalize_event_time(raw_frame(spark, rows)), ["data_volume_mb"]).first()
    assert (latest["_run_id"], latest["data_volume_mb"]) == ("1", 2.0)


def test_invalid_correction_removes_the_key(spark):
    rows = [reading(), reading(data_volume_mb=-1.0, _run_id="run-2", _processed_timestamp_utc=LATER)]
    assert silver(spark, rows).count() == 0


def test_duplicated_latest_version_removes_the_key(spark):
    rows = [reading(), reading(_run_id="run-2", _processed_timestamp_utc=LATER),
            reading(_run_id="run-2", _processed_timestamp_utc=LATER)]
    assert silver(spark, rows).count() == 0


def test_silver_keeps_warning_rows_with_their_status(spark):
    got = silver(spark, [reading(timestamp=BASE_EPOCH + 86400)]).first()
    assert got["_quality_status"] == "VALID_WITH_WARNING"
    assert got["_quality_warnings"] == ["event_date_differs_from_filename_date"]
    assert got["_quality_errors"] == []


def test_rollups_at_both_grains(spark):
    rows = [reading(), reading(tower_id=2, timestamp=BASE_EPOCH + 900, data_volume_mb=50.0, signal_strength=-70.0)]
    s = silver(spark, rows)
    hour = ro.hourly_rollup(s).first()
    day = ro.daily_rollup(s).first()
    for g in (hour, day):
        assert (g["total_data_volume_mb"], g["average_signal_strength"]) == (150.0, -75.0)
        assert (g["record_count"], g["distinct_tower_count"]) == (2, 2)


def test_daily_distinct_towers_are_not_summed_from_hours(spark):
    rows = [reading(), reading(timestamp=BASE_EPOCH + 7200)]
    s = silver(spark, rows)
    assert ro.hourly_rollup(s).agg(F.sum("distinct_tower_count")).first()[0] == 2
    assert ro.daily_rollup(s).first()["distinct_tower_count"] == 1


def test_nan_volume_propagates_into_the_sum(spark):
    rows = [reading(), reading(tower_id=2, data_volume_mb=float("nan"))]
    total = ro.hourly_rollup(silver(spark, rows)).first()["total_data_volume_mb"]
    assert total != total


def test_correction_changes_reports_first_and_latest(spark):
    rows = [reading(), reading(), reading(data_volume_mb=125.0, _run_id="run-2", _processed_timestamp_utc=LATER),
            reading(tower_id=9)]
    got = v.correction_changes(raw_frame(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["version_count"], r["first_volume"], r["latest_volume"], r["latest_run_id"], r["changed"]) == (
        2, 100.0, 125.0, "run-2", True)


def test_late_arrivals(spark):
    rows = [reading(timestamp=BASE_EPOCH - 3 * 86400), reading(tower_id=2, timestamp=BASE_EPOCH - 86400), reading(tower_id=3)]
    got = v.late_arrivals(raw_frame(spark, rows)).orderBy("event_date").collect()
    assert [(r["late_rows"], r["max_lateness_days"]) for r in got] == [(1, 3), (1, 1)]


def test_last_write_per_run_keeps_the_later_ingestion_date(spark):
    next_day = PROCESSED + dt.timedelta(days=1)
    rows = [reading(), reading(_processed_timestamp_utc=next_day), reading(_run_id="run-2")]
    kept = v.last_write_per_run(raw_frame(spark, rows)).collect()
    assert sorted((r["_run_id"], r["_ingestion_date"]) for r in kept) == [
        ("run-1", next_day.date()), ("run-2", PROCESSED.date())]


def test_sums_do_not_depend_on_row_order(spark):
    values = spark.range(200_000).select((F.rand(7) * 1e6 - 1e3).alias("x"), F.rand(8).alias("order"))
    sums = {df.agg(steady_sum(F.col("x"))).first()[0] for df in (values, values.repartition(7), values.orderBy("order").coalesce(1))}
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(math.fsum(r["x"] for r in values.collect()), rel=1e-15)
    odd = spark.createDataFrame([(1, None), (2, 1e300), (2, 0.5), (2, None), (3, float("nan")), (3, 1.0), (4, -0.25), (4, -1e-20)], "k int, x double")
    got = dict(map(tuple, odd.groupBy("k").agg(steady_sum(F.col("x"))).collect()))
    assert (got[1], got[2], got[4]) == (None, 1e300, -0.25) and math.isnan(got[3])


def test_ordered_preview_sorts_nulls_first_and_ignores_absent_columns(spark):
    rows = [reading(tower_id=t) for t in (3, 1, 2)] + [reading(tower_id=None)]
    df = raw_frame(spark, rows).drop("_ingestion_date")
    got = [r["tower_id"] for r in ro.ordered_preview(df, "bronze", 3).collect()]
    assert got == [None, 1, 2]


def test_daily_volume_pivot_has_a_column_per_date(spark):
    rows = [reading(), reading(timestamp=BASE_EPOCH + 86400)]
    pivot = ro.daily_volume_pivot(ro.daily_rollup(silver(spark, rows)))
    assert pivot.columns == ["region", "2025-07-23", "2025-07-24"]


def test_every_dataset_has_a_preview_order(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (None, "c")], "stage_order int, stage string")
    for dataset in ("bronze", *ro.DATASET_KEYS):
        assert ro.ordered_preview(df, dataset, 2).count() == 2
    logs = spark.createDataFrame([(3, "x"), (1, "y")], "started_timestamp_utc int, stage string")
    assert [r[0] for r in ro.ordered_preview(logs, "run_log").collect()] == [1, 3]


def test_tower_availability_counts_silent_towers(spark):
    day = 86400
    rows = [reading(tower_id=t, timestamp=BASE_EPOCH) for t in (1, 2, 3)]
    rows += [reading(tower_id=1, timestamp=BASE_EPOCH + day), reading(tower_id=4, timestamp=BASE_EPOCH + day)]
    rows += [reading(tower_id=1, timestamp=BASE_EPOCH + 30 * day)]
    got = {r["event_date"]: (r["expected_towers"], r["active_towers"], r["silent_towers"])
           for r in ro.tower_availability(silver(spark, rows)).collect()}
    dark = {dt.date(2025, 7, 25) + dt.timedelta(days=n): (4, 0, 4) for n in range(26)}  # no row in the region at all
    assert got == dark | {
        dt.date(2025, 7, 23): (0, 3, 0),
        dt.date(2025, 7, 24): (3, 2, 2),
        dt.date(2025, 8, 20): (4, 0, 4),
        dt.date(2025, 8, 21): (2, 0, 2),  # two of the four were last seen on 07-23
        dt.date(2025, 8, 22): (0, 1, 0),  # last seen 07-24, outside the 28 days before
    }


def _odd_history():
    late, bad = {"_run_id": "run-2", "_processed_timestamp_utc": LATER}, {"signal_strength": -300.0}
    return [
        reading(), reading(**late, data_volume_mb=7.0),  # corrected
        reading(tower_id=2), reading(tower_id=2, **late, **bad),  # removed by an invalid correction
        reading(tower_id=3), reading(tower_id=3, data_volume_mb=5.0),  # repeated within a run
        reading(tower_id=4), reading(tower_id=4, _processed_timestamp_utc=LATER),  # the run was stored twice
        reading(tower_id=5, region=" North ", _file_date=None), reading(tower_id=6, _file_date=dt.date(2025, 7, 1)),
        reading(tower_id=7, **bad), reading(tower_id=None), reading(tower_id=None), reading(timestamp=1 << 60), reading(region=None),
    ]


@pytest.mark.parametrize("check_duplicates", [True, False])
def test_silver_from_raw_rows_equals_silver_from_verdicts(spark, check_duplicates):
    settings = QualitySettings(check_duplicates=check_duplicates)
    raw = raw_frame(spark, _odd_history())
    one, other = v.current_silver(raw, settings=settings), v.silver_rows(q.flagged_rows(raw, settings))
    assert set(one.columns) == set(other.columns)
    rows = sorted(one.select(other.columns).collect(), key=str)
    assert rows == sorted(other.collect(), key=str)
    assert len(rows) == (3 if check_duplicates else 5)


def test_silver_moves_the_history_once(spark, tmp_path):
    raw_frame(spark, _odd_history()).write.parquet(f"{tmp_path}/tower_readings.parquet")
    plan = readings.silver_snapshot(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_run_summary_equals_the_summary_of_verdicts(spark):
    raw = raw_frame(spark, _odd_history())
    one, other = q.run_summary(raw), q.quality_summary(q.flagged_rows(raw))
    assert sorted(one.select(other.columns).collect()) == sorted(other.collect())


def test_rollups_count_towers_where_silver_was_built(spark):
    hourly = ro.hourly_rollup(v.current_silver(raw_frame(spark, [reading()])))
    moves = hourly._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert moves == 2  # the history by tower, then the counts by hour


def test_history_is_dealt_out_to_all_shuffle_partitions(spark):
    silver = v.current_silver(raw_frame(spark, [reading(tower_id=tower) for tower in range(1, 200)]))
    assert silver.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_history_is_filtered_by_runs_and_dates_where_it_is_read(spark, tmp_path):
    raw = raw_frame(spark, [reading(), reading(_run_id="run-2", _processed_timestamp_utc=LATER)])
    raw.write.parquet(str(tmp_path / "tower_readings.parquet"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        dated = q.normalize_event_time(raw)
        for kept in (readings.silver_snapshot_accepted_runs(spark, str(tmp_path)), v.last_write_per_run(raw), v.restrict_to_dates(dated, dated)):
            assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
            assert kept.count() >= 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
