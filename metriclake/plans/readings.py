"""Queries over the raw readings: validation, versions, rollups, anomalies, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclake.functions.time import utc_literal
from metriclake.jobs.stages import history_on, run_dates
from metriclake.operators import anomalies as an
from metriclake.operators import history as hi
from metriclake.operators import incidents as inc
from metriclake.operators import quality as q
from metriclake.operators import reconcile as rc
from metriclake.operators import rollups as ro
from metriclake.operators import versions as v
from metriclake.operators.regions import spelling_variants
from metriclake.schema import PROCESSED_COLUMN, RUN_COLUMN
from metriclake.session import use_utc
from metriclake.settings import AnomalySettings, QualitySettings
from metriclake.sources.tables import read_readings, scan_run

# Publication time of the Gold tables that reconciliation compares against.
GOLD_PUBLISHED_AT = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)
# The two processing times between which Silver changes are listed.
CHANGES_FROM, CHANGES_TO = GOLD_PUBLISHED_AT, dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)

ROLLUP_PAYLOAD = ("tower_id", "timestamp", "signal_strength", "data_volume_mb", "event_hour_utc", "event_date")
ROW_ID = (RUN_COLUMN, "tower_id", "region", "timestamp", PROCESSED_COLUMN)


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_readings(use_utc(spark), tables)


def _candidate(spark: SparkSession, tables: str) -> DataFrame:
    return q.silver_candidate(_raw(spark, tables))


def current_silver(raw: DataFrame, payload=v.SILVER_COLUMNS) -> DataFrame:
    return v.current_silver(raw, payload)


def current_hourly(raw: DataFrame) -> DataFrame:
    return ro.hourly_rollup(current_silver(raw, ROLLUP_PAYLOAD))


def latest_run_id(raw: DataFrame) -> str:
    """The most recent run: greatest processing time, then greatest run id."""
    row = raw.agg(F.max_by(RUN_COLUMN, v.version_order()).alias("r")).first()
    if row is None or row["r"] is None:
        raise LookupError("no runs in the raw table")
    return row["r"]


# Normalisation and row rules --------------------------------------------------


def normalize_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Trimmed region and UTC event timestamp, hour and date of every raw row."""
    return q.normalize_event_time(_raw(spark, tables)).select(
        *ROW_ID[:4], PROCESSED_COLUMN, "region_trimmed", "event_timestamp_utc", "event_hour_utc", "event_date"
    )


def row_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Every hard rule each raw row fails, in rule order."""
    return _candidate(spark, tables).select(*ROW_ID, "_quality_errors")


def row_warnings(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose event date differs from their file's date; they stay accepted."""
    return _candidate(spark, tables).select(*ROW_ID, "event_date", "_file_date", "_quality_warnings")


def row_status(spark: SparkSession, tables: str) -> DataFrame:
    """INVALID, VALID_WITH_WARNING or VALID per raw row."""
    return _candidate(spark, tables).select(*ROW_ID, "_quality_status")


def silver_candidate(spark: SparkSession, tables: str) -> DataFrame:
    """Validated candidate rows of every run."""
    return _candidate(spark, tables).select(
        *ROW_ID, "event_date", "_quality_errors", "_quality_warnings", "_quality_status"
    )


def quarantine_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected rows per source file, run and rule: which feeds send which faults."""
    return q.rejects_by_source(_candidate(spark, tables))


def duplicates_in_run(spark: SparkSession, tables: str) -> DataFrame:
    """Keys repeated within a run, with their row counts."""
    return q.duplicates_in_run(_raw(spark, tables))


def quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per-run counts behind the quality gate."""
    return q.quality_summary(_candidate(spark, tables))


def rule_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Violations per run and rule, zeros included."""
    return q.rule_counts(_candidate(spark, tables))


def batch_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per-run batch profile."""
    return q.batch_profile(_raw(spark, tables))


# Versions -------------------------------------------------------------------


def latest_version(spark: SparkSession, tables: str) -> DataFrame:
    """Latest version of every key, invalid rows included."""
    raw = q.normalize_event_time(_raw(spark, tables))
    return v.latest_version(raw).select(
        F.col("region_trimmed").alias("region"), "tower_id", "timestamp", RUN_COLUMN, PROCESSED_COLUMN
    )


def silver_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Current Silver over all history."""
    payload = (*ROLLUP_PAYLOAD, RUN_COLUMN)
    return current_silver(_raw(spark, tables), payload).select(
        "region", "tower_id", "timestamp", "signal_strength", "data_volume_mb",
        "event_hour_utc", "event_date", RUN_COLUMN, "_quality_status",
    )


def silver_snapshot_accepted_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Current Silver built only from runs that passed the quality gate.

    The list of these runs goes to every task, so that the history is not moved to filter it.
    """
    raw = _raw(spark, tables)
    settings = QualitySettings()
    passed = (
        q.run_summary(raw, settings)
        .where(F.col("invalid_rate") < settings.failure_rate)
        .select(RUN_COLUMN)
    )
    payload = (*ROLLUP_PAYLOAD, RUN_COLUMN)
    return current_silver(raw.join(F.broadcast(passed), RUN_COLUMN, "left_semi"), payload).select(
        "region", "tower_id", "timestamp", "signal_strength", "data_volume_mb", "event_date", RUN_COLUMN
    )


def affected_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Event dates each run touched, with row counts."""
    return v.affected_dates(_raw(spark, tables))


def affected_rows(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """The whole raw history restricted to the event dates one run touched (default: latest run)."""
    raw = _raw(spark, tables)
    run_id = run_id or latest_run_id(raw)
    dates = run_dates(raw, run_id)
    if not dates:
        raise LookupError(f"run {run_id!r} touched no event dates")
    return q.normalize_event_time(history_on(raw, dates)).select(
        RUN_COLUMN, "tower_id", "region", "timestamp", "data_volume_mb", PROCESSED_COLUMN, "event_date"
    )


def run_scan(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """All raw rows of one run with their stored types (default: latest run)."""
    raw = _raw(spark, tables)
    return scan_run(raw, run_id or latest_run_id(raw)).select(
        RUN_COLUMN, "_ingestion_date", "tower_id", "region", "timestamp", "signal_strength", "data_volume_mb"
    )


def correction_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Keys received in several runs, with what the latest version changed."""
    return v.correction_changes(_raw(spark, tables))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Rows filed under a later date than their event, per run and event date."""
    return v.late_arrivals(_raw(spark, tables))


def ordered_preview(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """First rows of the raw table in its natural order."""
    return ro.ordered_preview(_raw(spark, tables), "bronze", n).select(
        "_ingestion_date", RUN_COLUMN, "region", "tower_id", "timestamp"
    )


# Rollups ----------------------------------------------------------------------


def hourly_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly regional measures over current Silver."""
    return current_hourly(_raw(spark, tables))


def daily_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Daily regional measures over current Silver, from rows rather than hours."""
    return ro.daily_rollup(current_silver(_raw(spark, tables), ROLLUP_PAYLOAD))


def tower_availability(spark: SparkSession, tables: str) -> DataFrame:
    """Per region and date: towers expected from the last 28 days, active, and silent."""
    return ro.tower_availability(current_silver(_raw(spark, tables), ROLLUP_PAYLOAD), AnomalySettings().lookback_days)


def daily_volume_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Region-by-date matrix of daily total volume."""
    return ro.daily_volume_pivot(ro.daily_rollup(current_silver(_raw(spark, tables), ROLLUP_PAYLOAD)))


# Anomalies --------------------------------------------------------------------


def _baselined(spark: SparkSession, tables: str) -> DataFrame:
    return an.with_baseline(current_hourly(_raw(spark, tables)), AnomalySettings().lookback_days)


def seasonal_median(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline count and lower median of each metric per hourly row."""
    return _baselined(spark, tables).select(
        "region", "event_hour_utc", "baseline_count",
        "volume_median", "signal_median", "records_median", "towers_median",
    )


def seasonal_mad(spark: SparkSession, tables: str) -> DataFrame:
    """Median absolute deviation of each metric's baseline per hourly row."""
    return _baselined(spark, tables).select(
        "region", "event_hour_utc", "volume_mad", "signal_mad", "records_mad", "towers_mad"
    )


def baseline_deviations(spark: SparkSession, tables: str) -> DataFrame:
    """Each baseline point of each hourly row with its absolute deviation (volume)."""
    return an.baseline_points(current_hourly(_raw(spark, tables)), "volume", AnomalySettings().lookback_days)


def baseline_attach(spark: SparkSession, tables: str) -> DataFrame:
    """Every hourly row with its baseline count, medians and MADs."""
    return _baselined(spark, tables).select(
        "region", "event_hour_utc", "total_data_volume_mb", "baseline_count",
        "volume_median", "volume_mad", "signal_median", "signal_mad",
    )


def _scored(spark: SparkSession, tables: str) -> DataFrame:
    return an.score_hours(current_hourly(_raw(spark, tables)))


def robust_zscore(spark: SparkSession, tables: str) -> DataFrame:
    """Robust z-scores of the four metrics per hourly row."""
    return _scored(spark, tables).select(
        "region", "event_hour_utc", "volume_robust_z", "signal_robust_z", "records_robust_z", "towers_robust_z"
    )


def anomaly_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Breaching metrics per hourly row."""
    return _scored(spark, tables).select("region", "event_hour_utc", "baseline_count", "anomaly_reasons")


def anomaly_status(spark: SparkSession, tables: str) -> DataFrame:
    """INSUFFICIENT_HISTORY, ANOMALY or PASS per hourly row."""
    return _scored(spark, tables).select("region", "event_hour_utc", "event_date", "baseline_count", "anomaly_status")


def anomaly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per event date: evaluated, eligible and anomalous hours and the check status."""
    return an.anomaly_summary(_scored(spark, tables))


def seasonal_median_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Bounded-error seasonal volume median per hourly row."""
    return an.approximate_median(current_hourly(_raw(spark, tables)), "volume", AnomalySettings().lookback_days)


def anomaly_threshold_sweep(spark: SparkSession, tables: str, lookbacks: tuple[int, ...] = (14, 28),
                            thresholds: tuple[int, ...] = (3, 4, 5, 6, 8, 10)) -> DataFrame:
    """Hours that other thresholds and lookbacks would have flagged over the whole history."""
    return an.threshold_sweep(current_hourly(_raw(spark, tables)), lookbacks, thresholds, AnomalySettings().min_history)


def service_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Anomalous hours and hours without data of each region, joined into incidents."""
    return inc.service_incidents(_scored(spark, tables))


def anomaly_tower_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Every tower's volume in each anomalous hour beside its usual volume."""
    silver = current_silver(_raw(spark, tables), ROLLUP_PAYLOAD)
    return inc.tower_breakdown(silver, an.score_hours(ro.hourly_rollup(silver)))


# Past states ---------------------------------------------------------------------


def silver_changes_between(spark: SparkSession, tables: str, first: dt.datetime = CHANGES_FROM,
                           second: dt.datetime = CHANGES_TO) -> DataFrame:
    """Keys whose Silver measures changed between two processing times."""
    known = [F.col(PROCESSED_COLUMN) < utc_literal(at) for at in (first, second)]
    return hi.silver_changes(_raw(spark, tables), *known)


def daily_total_settling(spark: SparkSession, tables: str, days: tuple[int, ...] = (1, 2, 3, 7, 14, 28)) -> DataFrame:
    """Totals of every date as they were known some days after it, and whether they had settled."""
    return hi.settling(_raw(spark, tables), days)


def region_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Regions whose totals are split over several spellings of their name."""
    return spelling_variants(current_silver(_raw(spark, tables), ROLLUP_PAYLOAD))


def rule_change_impact(spark: SparkSession, tables: str) -> DataFrame:
    """What rejecting infinite, undefined and zero volumes would change for every run."""
    volume = F.col("data_volume_mb")
    rules = {"not_finite_rows": F.isnan(volume) | (F.abs(volume) == float("inf")), "zero_rows": volume == 0}
    return q.rule_change_impact(_raw(spark, tables), rules)


# Reconciliation -----------------------------------------------------------------


def published_and_current(spark: SparkSession, tables: str, published_at: dt.datetime):
    raw = _raw(spark, tables)
    current = current_silver(raw, ROLLUP_PAYLOAD)
    earlier = current_silver(raw.where(F.col(PROCESSED_COLUMN) < utc_literal(published_at)), ROLLUP_PAYLOAD)
    fine = ro.fine_measures(earlier)
    return current, ro.hourly_from_fine(fine), ro.daily_from_fine(fine)


def reconcile_groups(spark: SparkSession, tables: str, published_at: dt.datetime = GOLD_PUBLISHED_AT) -> DataFrame:
    """Groups where Gold as published differs from a fresh rollup of current Silver."""
    current, hourly, daily = published_and_current(spark, tables, published_at)
    return rc.reconcile_both_grains(current, hourly, daily)


def hourly_daily_agreement(spark: SparkSession, tables: str, published_at: dt.datetime = GOLD_PUBLISHED_AT) -> DataFrame:
    """Dates whose daily totals, last refreshed at ``published_at``, differ from their hours of today."""
    raw = _raw(spark, tables)
    earlier = current_silver(raw.where(F.col(PROCESSED_COLUMN) < utc_literal(published_at)), ROLLUP_PAYLOAD)
    return rc.hourly_daily_agreement(current_hourly(raw), ro.daily_rollup(earlier))


def lineage_columns(spark: SparkSession, tables: str) -> DataFrame:
    """File date and name validity derived from each source path, against the stored values."""
    from metriclake.sources.lineage import lineage_agreement

    return lineage_agreement(_raw(spark, tables))
