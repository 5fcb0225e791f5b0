"""Row rules, verdicts, duplicates, the quality gate and the per-run reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metriclake.operators import quality as q
from metriclake.settings import AnomalySettings, QualitySettings, Settings, parse_processing_date
from tests.rows import BASE_EPOCH, raw_frame, reading


def test_normalise_trims_spaces_and_derives_utc_times(spark):
    row = q.silver_candidate(raw_frame(spark, [reading(region="  North  ")])).first()
    assert row["region_trimmed"] == "North"
    assert row["event_timestamp_utc"] == dt.datetime(2025, 7, 23, 0, 0)
    assert row["event_hour_utc"] == dt.datetime(2025, 7, 23, 0, 0)
    assert row["event_date"] == dt.date(2025, 7, 23)
    assert row["_quality_status"] == "VALID"


def test_tabs_and_case_are_kept_in_the_key(spark):
    rows = [reading(region="\tNorth"), reading(region="north"), reading(region=" North ")]
    keys = sorted(r[0] for r in q.silver_candidate(raw_frame(spark, rows)).select("region_trimmed").collect())
    assert keys == ["\tNorth", "North", "north"]


def test_cross_midnight_row_warns_and_stays_accepted(spark):
    row = q.silver_candidate(raw_frame(spark, [reading(timestamp=BASE_EPOCH + 86400)])).first()
    assert row["event_date"] == dt.date(2025, 7, 24)
    assert row["_quality_warnings"] == ["event_date_differs_from_filename_date"]
    assert row["_quality_status"] == "VALID_WITH_WARNING"


def test_every_failed_rule_is_listed_in_rule_order(spark):
    bad = reading(tower_id=-1, region="  ", signal_strength=-500.0, data_volume_mb=-1.0)
    row = q.silver_candidate(raw_frame(spark, [bad])).first()
    assert row["_quality_errors"] == [
        "tower_id_non_positive",
        "region_null_or_blank",
        "signal_strength_out_of_range",
        "data_volume_mb_negative",
    ]
    assert row["_quality_status"] == "INVALID"


def test_null_fields_fire_their_rules_and_not_the_range_rules(spark):
    row = q.silver_candidate(
        raw_frame(spark, [reading(tower_id=None, region=None, timestamp=None, signal_strength=None,
                                  data_volume_mb=None, _file_name_valid=False, _corrupt_record="x")])
    ).first()
    assert row["_quality_errors"] == [
        "invalid_file_name", "corrupt_csv_record", "tower_id_null", "region_null_or_blank",
        "timestamp_null", "timestamp_unparseable", "signal_strength_null", "data_volume_mb_null",
    ]


def test_nan_signal_is_out_of_range_but_nan_and_infinite_volume_pass(spark):
    rows = [
        reading(signal_strength=float("nan")),
        reading(tower_id=2, data_volume_mb=float("nan")),
        reading(tower_id=3, data_volume_mb=float("inf")),
        reading(tower_id=4, data_volume_mb=0.0),
        reading(tower_id=5, signal_strength=-140.0),
        reading(tower_id=6, signal_strength=-20.0),
    ]
    got = {r["tower_id"]: r["_quality_errors"] for r in q.silver_candidate(raw_frame(spark, rows)).collect()}
    assert got == {1: ["signal_strength_out_of_range"], 2: [], 3: [], 4: [], 5: [], 6: []}


@pytest.mark.parametrize("epoch", [BASE_EPOCH * 1000, 9223372036854775807, 253402300800, -62135596801])
def test_epochs_outside_years_1_to_9999_are_unparseable(spark, epoch):
    row = q.silver_candidate(raw_frame(spark, [reading(timestamp=epoch)])).first()
    assert row["event_timestamp_utc"] is None and row["event_date"] is None
    assert row["_quality_errors"] == ["timestamp_unparseable"]


def test_first_and_last_representable_seconds_convert(spark):
    rows = [reading(timestamp=-62135596800), reading(tower_id=2, timestamp=253402300799)]
    dates = q.normalize_event_time(raw_frame(spark, rows)).select("tower_id", "event_date")
    got = {r["tower_id"]: r["event_date"] for r in dates.collect()}
    assert got == {1: dt.date(1, 1, 1), 2: dt.date(9999, 12, 31)}


def test_duplicates_are_judged_per_run_and_flag_every_copy(spark):
    rows = [reading(), reading(signal_strength=-81.0), reading(_run_id="run-2")]
    got = sorted((r["_run_id"], r["_quality_errors"]) for r in q.silver_candidate(raw_frame(spark, rows)).collect())
    assert got == [("run-1", ["duplicate_business_key"]), ("run-1", ["duplicate_business_key"]), ("run-2", [])]


def test_null_key_parts_compare_equal_for_duplicates(spark):
    rows = [reading(timestamp=None), reading(timestamp=None)]
    errors = [r["_quality_errors"] for r in q.silver_candidate(raw_frame(spark, rows)).collect()]
    assert all("duplicate_business_key" in e for e in errors)


def test_duplicate_rule_can_be_switched_off(spark):
    rows = [reading(), reading()]
    settings = QualitySettings(check_duplicates=False)
    assert [r["_quality_errors"] for r in q.silver_candidate(raw_frame(spark, rows), settings).collect()] == [[], []]


def test_accepted_plus_rejected_is_the_input(spark):
    rows = [reading(tower_id=i, data_volume_mb=-1.0 if i % 3 == 0 else 1.0) for i in range(1, 31)]
    candidate = q.silver_candidate(raw_frame(spark, rows))
    assert q.accepted(candidate).count() + q.rejected(candidate).count() == 30
    assert q.rejected(candidate).count() == 10


@pytest.mark.parametrize(
    "invalid,status,severity",
    [(0, "PASS", "INFO"), (1, "WARN", "WARNING"), (9, "WARN", "WARNING"), (10, "FAIL", "ERROR")],
)
def test_gate_thresholds_are_inclusive(spark, invalid, status, severity):
    rows = [reading(tower_id=i + 1, data_volume_mb=-1.0 if i < invalid else 1.0) for i in range(1000)]
    gate = q.quality_gate(q.quality_summary(q.silver_candidate(raw_frame(spark, rows)))).first()
    assert (gate["status"], gate["severity"]) == (status, severity)
    assert gate["handling"] == ("block_silver" if status == "FAIL" else "continue")


def test_any_warning_row_warns_the_gate(spark):
    rows = [reading(tower_id=i + 1) for i in range(100)] + [reading(tower_id=500, timestamp=BASE_EPOCH + 86400)]
    assert q.quality_gate(q.quality_summary(q.silver_candidate(raw_frame(spark, rows)))).first()["status"] == "WARN"


def test_rule_counts_include_zero_counts(spark):
    rows = [reading(), reading(tower_id=2, data_volume_mb=-5.0)]
    counts = {r["rule"]: (r["violations"], r["status"]) for r in q.rule_counts(q.silver_candidate(raw_frame(spark, rows))).collect()}
    assert len(counts) == 13
    assert counts["data_volume_mb_negative"] == (1, "FAIL")
    assert counts["tower_id_null"] == (0, "PASS")
    assert counts["event_date_differs_from_filename_date"] == (0, "PASS")


def test_batch_profile_counts(spark):
    rows = [reading(), reading(), reading(tower_id=2, region=" North"), reading(tower_id=None, signal_strength=-10.0)]
    p = q.batch_profile(raw_frame(spark, rows)).first()
    assert (p["rows"], p["distinct_regions"], p["distinct_towers"]) == (4, 1, 2)
    assert (p["null_tower_id"], p["duplicate_rows"], p["signal_out_of_range"]) == (1, 2, 1)


def test_settings_are_validated():
    with pytest.raises(ValueError):
        QualitySettings(warning_rate=0.2, failure_rate=0.1)
    with pytest.raises(ValueError):
        QualitySettings(signal_min=-20.0, signal_max=-140.0)
    with pytest.raises(ValueError):
        AnomalySettings(min_history=30)
    with pytest.raises(ValueError):
        Settings(pipeline_id=" ")
    with pytest.raises(ValueError):
        parse_processing_date("23-07-2025")
    assert parse_processing_date("2025-07-23") == dt.date(2025, 7, 23)


def test_flags_agree_with_lists(spark, tmp_path):
    rows = [reading(tower_id=i, signal_strength=float(-10 * i)) for i in range(1, 20)]
    cand = q.silver_candidate(raw_frame(spark, rows))
    mismatched = cand.where(F.col("_valid") != (F.size("_quality_errors") == 0)).count()
    assert mismatched == 0


def test_cluster_settings_apply(spark):
    from metriclake.session import CLUSTER_SETTINGS, apply_cluster_settings

    before = {k: spark.conf.get(k, None) for k in [*CLUSTER_SETTINGS, "spark.sql.shuffle.partitions"]}
    try:
        apply_cluster_settings(spark, shuffle_partitions=12)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "12"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_rules_of_the_deployment_reject_rows_too(spark):
    settings = QualitySettings(extra_rules=(("zero_volume", "data_volume_mb = 0"), ("far_tower", "tower_id > 1000")))
    rows = [reading(), reading(tower_id=2, data_volume_mb=0.0), reading(tower_id=1001, data_volume_mb=-0.0), reading(tower_id=3, data_volume_mb=None)]
    found = {r["tower_id"]: r["_quality_errors"] for r in q.silver_candidate(raw_frame(spark, rows), settings).collect()}
    assert found == {1: [], 2: ["zero_volume"], 1001: ["zero_volume", "far_tower"], 3: ["data_volume_mb_null"]}
    impact = q.rule_change_impact(raw_frame(spark, rows), {}).first()
    assert impact["invalid_now"] == impact["invalid_new"] == 1 and not impact["gate_changed"]


def test_stored_repeated_keys_give_the_same_verdicts_without_moving_rows(spark, tmp_path):
    raw = raw_frame(spark, [reading(), reading(), reading(tower_id=2), reading(tower_id=None), reading(tower_id=None)])
    q.duplicate_keys(q.normalize_event_time(raw)).write.parquet(str(tmp_path / "repeated"))
    quick = q.silver_candidate(raw, repeated=spark.read.parquet(str(tmp_path / "repeated")))
    assert "Exchange hashpartitioning" not in quick._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, quick.collect())) == sorted(map(str, q.silver_candidate(raw).collect()))


def test_repeated_keys_are_counted_in_all_shuffle_partitions(spark):
    raw = raw_frame(spark, 2 * [reading(tower_id=tower) for tower in range(1, 200)])
    repeated = q.duplicate_keys(q.normalize_event_time(raw))
    assert repeated.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
