"""Seasonal medians, MADs, robust scores, reasons and statuses."""

from __future__ import annotations

import datetime as dt

from metriclake.functions import lower_median, median_absolute_deviation
from metriclake.operators import anomalies as an

SCHEMA = ("region string, event_hour_utc timestamp, event_date date, total_data_volume_mb double, "
          "average_signal_strength double, record_count bigint, distinct_tower_count bigint")
START = dt.date(2025, 7, 1)


def hourly(spark, points):
    rows = []
    for offset, (vol, sig, recs, towers) in points:
        day = START + dt.timedelta(days=offset)
        rows.append(("North", dt.datetime.combine(day, dt.time(10)), day, vol, sig, recs, towers))
    return spark.createDataFrame(rows, SCHEMA)


def last(scored):
    return scored.orderBy("event_date").collect()[-1]


def test_degradation_after_flat_days(spark):
    points = [(d, (100.0, -80.0, 20, 10)) for d in range(8)] + [(8, (10.0, -100.0, 2, 2))]
    row = last(an.score_hours(hourly(spark, points)))
    assert row["baseline_count"] == 8
    assert row["anomaly_status"] == "ANOMALY"
    assert row["anomaly_reasons"] == [
        "data_volume_deviation", "signal_strength_degradation", "record_count_drop", "active_tower_drop"]
    assert row["volume_robust_z"] == -1e12


def test_short_history_is_insufficient_but_keeps_scores(spark):
    points = [(0, (100.0, -80.0, 20, 10)), (1, (100.0, -80.0, 20, 10)), (2, (10.0, -80.0, 20, 10))]
    row = last(an.score_hours(hourly(spark, points)))
    assert (row["baseline_count"], row["anomaly_status"]) == (2, "INSUFFICIENT_HISTORY")
    assert row["anomaly_reasons"] == ["data_volume_deviation"]


def test_no_history_gives_null_scores_and_no_reasons(spark):
    row = an.score_hours(hourly(spark, [(0, (1.0, -80.0, 1, 1))])).first()
    assert row["baseline_count"] == 0
    assert row["volume_median"] is None and row["volume_robust_z"] is None
    assert row["anomaly_reasons"] == [] and row["anomaly_status"] == "INSUFFICIENT_HISTORY"


def test_lookback_is_28_dates_and_gaps_are_not_filled(spark):
    points = [(0, (1.0, -80.0, 1, 1)), (1, (2.0, -80.0, 1, 1)), (20, (3.0, -80.0, 1, 1)), (29, (4.0, -80.0, 1, 1))]
    got = {r["event_date"]: r["baseline_count"] for r in an.with_baseline(hourly(spark, points)).collect()}
    assert got[START + dt.timedelta(days=29)] == 2


def test_lower_median_and_mad_of_even_counts(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 10.0],), ([float("nan"), 1.0, 2.0],), ([],)], "a array<double>")
    got = df.select(lower_median(df.a).alias("m"), median_absolute_deviation(df.a, lower_median(df.a)).alias("d")).collect()
    assert (got[0]["m"], got[0]["d"]) == (2.0, 1.0)
    assert got[1]["m"] == 2.0
    assert got[2]["m"] is None and got[2]["d"] is None


def test_zero_mad_scores_zero_for_equal_values(spark):
    points = [(d, (100.0, -80.0, 20, 10)) for d in range(9)]
    row = last(an.score_hours(hourly(spark, points)))
    assert (row["volume_robust_z"], row["records_robust_z"], row["anomaly_status"]) == (0.0, 0.0, "PASS")


def test_nonzero_mad_score(spark):
    points = [(d, (float(100 + d), -80.0, 20, 10)) for d in range(7)] + [(7, (200.0, -80.0, 20, 10))]
    row = last(an.score_hours(hourly(spark, points)))
    # Baseline 100..106: median 103, deviations 3,2,1,0,1,2,3 -> MAD 2.
    assert row["volume_median"] == 103.0 and row["volume_mad"] == 2.0
    assert abs(row["volume_robust_z"] - 0.6745 * 97 / 2) < 1e-9


def test_multi_date_scores_only_requested_dates_against_earlier_ones(spark):
    points = [(d, (100.0, -80.0, 20, 10)) for d in range(10)]
    df = hourly(spark, points)
    wanted = [START + dt.timedelta(days=9)]
    got = an.multi_date_anomalies(df, wanted).collect()
    assert [(r["event_date"], r["baseline_count"]) for r in got] == [(wanted[0], 9)]


def test_rescore_reach(spark):
    changed = spark.createDataFrame([(START,)], "event_date date")
    present = spark.createDataFrame([(START + dt.timedelta(days=d),) for d in (0, 10, 28, 29)], "event_date date")
    got = sorted(r[0] for r in an.dates_to_rescore(changed, present).collect())
    assert got == [START, START + dt.timedelta(days=10), START + dt.timedelta(days=28)]


def test_summary_status(spark):
    points = [(d, (100.0, -80.0, 20, 10)) for d in range(8)] + [(8, (10.0, -100.0, 2, 2))]
    got = {r["event_date"]: r["status"] for r in an.anomaly_summary(an.score_hours(hourly(spark, points))).collect()}
    assert got[START] == "INSUFFICIENT_HISTORY"
    assert got[START + dt.timedelta(days=8)] == "WARN"


def planned(spark, *windows):
    return spark.createDataFrame(list(windows), "region string, start_utc timestamp, end_utc timestamp")


def test_maintenance_raises_no_alert_and_is_no_history(spark):
    quiet = (0.0, -100.0, 0, 0)
    hours = hourly(spark, [(d, quiet if d in (3, 9) else (100.0, -80.0, 20, 10)) for d in range(11)])

    def at(day, hour, minute=0):
        return dt.datetime.combine(START + dt.timedelta(days=day), dt.time(hour, minute))

    windows = planned(
        spark, ("North", at(3, 10, 59), at(3, 12)), (None, at(3, 9), at(3, 11)),  # both touch the same hour
        (None, at(9, 9), at(9, 10, 1)),
        ("South", at(4, 0), at(5, 0)), ("North", at(5, 8), at(5, 10)), ("North", at(6, 11), at(6, 12)), ("North", at(7, 10), at(7, 10)),  # none of these does
    )
    rows = {r["event_date"]: r for r in an.score_hours(hours, maintenance=windows).collect()}
    found = [(rows[d]["baseline_count"], rows[d]["anomaly_status"], rows[d]["anomaly_reasons"]) for d in sorted(rows)]
    assert found[3] == (3, "MAINTENANCE", []) and found[9] == (8, "MAINTENANCE", [])
    assert found[10] == (8, "PASS", []) and found[4][0] == 3
    assert [status for _, status, _ in found].count("MAINTENANCE") == 2


def test_without_windows_maintenance_changes_nothing(spark):
    hours = hourly(spark, [(d, (100.0 + d, -80.0, 20, 10)) for d in range(9)])
    assert sorted(an.score_hours(hours, maintenance=planned(spark)).collect()) == sorted(an.score_hours(hours).collect())


def test_threshold_sweep_counts_every_threshold(spark):
    hours = hourly(spark, [(d, (100.0 + d % 3, -80.0, 20, 10)) for d in range(10)] + [(10, (107.0, -80.0, 20, 10))])
    counts = {(r["lookback_days"], r["threshold"]): r.asDict() for r in an.threshold_sweep(hours, (7, 14), (3, 10)).collect()}
    assert {k: (r["eligible_hours"], r["anomalous_hours"], r["volume_hours"], r["signal_hours"]) for k, r in counts.items()} == {
        (7, 3): (4, 1, 1, 0), (7, 10): (4, 0, 0, 0), (14, 3): (4, 1, 1, 0), (14, 10): (4, 0, 0, 0)}
    empty = an.threshold_sweep(hours.limit(0), (7,), (3,)).first()
    assert (empty["eligible_hours"], empty["anomalous_hours"]) == (0, 0)
