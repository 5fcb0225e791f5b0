"""Queries that run the pipeline's jobs in a fresh work folder and return what they stored.

The work folder lies under the session's shared folder
(``spark.checkpoint.dir``).  Each call takes a new one, so reruns never see
each other's tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclake.functions import epoch_date
from metriclake.functions.time import utc_literal
from metriclake.jobs import pipeline as pl
from metriclake.jobs import stages as st
from metriclake.jobs.audit_log import execute_stage
from metriclake.operators import audit as au
from metriclake.operators import quality as q
from metriclake.operators import reconcile as rc
from metriclake.operators.replay import milliseconds_as_seconds
from metriclake.plans.readings import GOLD_PUBLISHED_AT, ROW_ID, current_hourly, latest_run_id, published_and_current
from metriclake.schema import (
    ANOMALY_SCHEMA,
    GOLD_DAILY_SCHEMA,
    GOLD_HOURLY_SCHEMA,
    MANIFEST_SCHEMA,
    PROCESSED_COLUMN,
    QUALITY_LOG_SCHEMA,
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
    RUN_COLUMN,
    RUN_LOG_SCHEMA,
    SILVER_SCHEMA,
)
from metriclake.session import new_workspace, use_utc
from metriclake.settings import QualitySettings
from metriclake.sources.sinks import Layout, append, write_runs
from metriclake.sources.tables import read_landing_table, read_manifest, read_readings, read_run_log

WITHDRAWAL_CUTOFF = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)
PLANNED_MAINTENANCE = tuple(
    (region, dt.datetime.fromisoformat(f"{start}+00:00"), dt.datetime.fromisoformat(f"{end}+00:00"))
    for region, start, end in (
        ("Metro Core", "2026-10-06T01:00", "2026-10-06T05:00"),
        ("Lakeside", "2026-10-12T22:30", "2026-10-13T02:00"),
        (None, "2026-10-18T02:00", "2026-10-18T04:30"),
    )
)
CLOCK = dt.datetime(2026, 10, 27, 2, 0, tzinfo=dt.timezone.utc)
HOURLY_COLUMNS = ("region", "event_hour_utc", "event_date", "total_data_volume_mb", "average_signal_strength",
                  "record_count", "distinct_tower_count")
DAILY_COLUMNS = ("region", "event_date", "total_data_volume_mb", "average_signal_strength", "record_count",
                 "distinct_tower_count")


def _setup(spark: SparkSession, label: str) -> Layout:
    use_utc(spark)
    return Layout(new_workspace(spark, label))


def _run(run_id: str) -> st.Run:
    return st.Run(run_id=run_id, clock=CLOCK)


def default_run(raw: DataFrame) -> str:
    """The most recent run that passes the gate and touches some date, else the most recent dated run.

    Runs are ordered by processing time alone, and rows are validated for the
    newest run first, then for twice as many older ones each time, so normally
    one run is read.
    """
    dated = F.count_if(epoch_date("timestamp").isNotNull()) > 0
    runs = raw.groupBy(RUN_COLUMN).agg(F.max(PROCESSED_COLUMN).alias("_t"), dated.alias("_dated")).where("_dated")
    newest = runs.orderBy(F.desc("_t"), F.desc(RUN_COLUMN)).select(RUN_COLUMN, "_t")
    fallback = newest.first()
    if fallback is None:
        raise LookupError("no run touches any event date")
    settings = QualitySettings()
    start, size = 0, 1
    while True:
        block = newest.offset(start).limit(size)
        rows = raw.join(block.select(RUN_COLUMN), RUN_COLUMN, "left_semi")
        if start == 0:
            rows = raw.where(F.col(RUN_COLUMN) == fallback[RUN_COLUMN])
        passing = q.run_summary(rows, settings).where(F.col("invalid_rate") < settings.failure_rate)
        best = passing.join(block, RUN_COLUMN).orderBy(F.desc("_t"), F.desc(RUN_COLUMN)).first()
        if best is not None:
            return best[RUN_COLUMN]
        start, size = start + size, 2 * size
        if newest.offset(start).isEmpty():
            return fallback[RUN_COLUMN]


def _default_run(raw: DataFrame, run_id: str | None) -> str:
    return run_id or default_run(raw)


def bronze_ingest(spark: SparkSession, tables: str, run_id: str = "manual-ingest") -> DataFrame:
    """Ingest every accepted landing file as one run and return the stored raw rows."""
    layout = _setup(spark, "bronze")
    run = st.Run(run_id=run_id, clock=CLOCK)
    execute_stage(spark, layout, run.run_id, "bronze",
                  lambda: st.bronze_ingest(read_landing_table(spark, tables), layout, run))
    return st.stored_raw(spark, layout).where(F.col(RUN_COLUMN) == run_id).select(
        "tower_id", "region", "timestamp", "signal_strength", "data_volume_mb", "_corrupt_record",
        "_source_file", "_file_date", "_file_name_valid", RUN_COLUMN,
    )


def run_partition_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Store the raw rows through the run sink and return the stored table."""
    layout = _setup(spark, "runs")
    write_runs(read_readings(spark, tables), layout.bronze, RAW_SCHEMA)
    return st.stored_raw(spark, layout).select(
        RUN_COLUMN, "_ingestion_date", "tower_id", "region", "timestamp", "data_volume_mb"
    )


def quarantine_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine every run's rejected rows and return the stored quarantine."""
    layout = _setup(spark, "quarantine")
    st.quarantine_runs(read_readings(spark, tables), layout, _run("quarantine"))
    return st.stored(spark, layout.quarantine, QUARANTINE_SCHEMA).select(
        RUN_COLUMN, "tower_id", "region", "timestamp", "_quality_errors", "_quality_status"
    )


def silver_incremental(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """Run the Silver job for one run (default: latest accepted run) and return its dates' Silver."""
    layout = _setup(spark, "silver")
    raw = read_readings(spark, tables)
    run = _run(_default_run(raw, run_id))
    execute_stage(spark, layout, run.run_id, "silver", lambda: st.silver_incremental(raw, layout, run))
    return st.stored(spark, layout.silver, SILVER_SCHEMA).select(
        "region", "tower_id", "timestamp", "signal_strength", "data_volume_mb", "event_timestamp_utc",
        "event_hour_utc", "event_date", RUN_COLUMN, "_quality_status",
    )


def _gold_refresh(spark: SparkSession, tables: str, run_id: str | None, daily: bool) -> DataFrame:
    layout = _setup(spark, "gold-daily" if daily else "gold-hourly")
    raw = read_readings(spark, tables)
    run = _run(_default_run(raw, run_id))
    st.refresh_silver_dates(raw, layout, run, st.run_dates(raw, run.run_id))
    if daily:
        execute_stage(spark, layout, run.run_id, "gold-daily", lambda: st.gold_daily_refresh(raw, layout, run))
        return st.stored(spark, layout.gold_daily, GOLD_DAILY_SCHEMA).select(*DAILY_COLUMNS)
    execute_stage(spark, layout, run.run_id, "gold-hourly", lambda: st.gold_hourly_refresh(raw, layout, run))
    return st.stored(spark, layout.gold_hourly, GOLD_HOURLY_SCHEMA).select(*HOURLY_COLUMNS)


def gold_hourly_refresh(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """Hourly Gold of one run's dates after the hourly refresh job."""
    return _gold_refresh(spark, tables, run_id, daily=False)


def gold_daily_refresh(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """Daily Gold of one run's dates after the daily refresh job."""
    return _gold_refresh(spark, tables, run_id, daily=True)


def full_history_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild every derived table from the whole raw history; return hourly Gold."""
    layout = _setup(spark, "rebuild")
    st.full_history_rebuild(read_readings(spark, tables), layout, _run("rebuild"))
    return st.stored(spark, layout.gold_hourly, GOLD_HOURLY_SCHEMA).select(*HOURLY_COLUMNS)


def _rebuilt(spark: SparkSession, tables: str, label: str) -> tuple[Layout, DataFrame]:
    layout = _setup(spark, label)
    raw = read_readings(spark, tables)
    st.full_history_rebuild(raw, layout, _run("rebuild"), score_anomalies=False)
    return layout, raw


def monitoring_run(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """Monitoring for one run over rebuilt tables; returns the three quality-log checks."""
    layout, raw = _rebuilt(spark, tables, "monitoring")
    run = _run(_default_run(raw, run_id))
    try:
        execute_stage(spark, layout, run.run_id, "monitoring", lambda: st.monitoring_run(raw, layout, run))
    except st.ReconciliationError:
        pass
    return st.stored(spark, layout.quality_log, QUALITY_LOG_SCHEMA).where(F.col("run_id") == run.run_id)


def anomaly_rescore_after_correction(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """Rescore every date a run's changes reach (default: latest accepted run)."""
    layout, raw = _rebuilt(spark, tables, "rescore")
    run = _run(_default_run(raw, run_id))
    changed = spark.createDataFrame([(d,) for d in st.run_dates(raw, run.run_id)], "event_date date")
    st.rescore_after_run(raw, layout, run)
    present = st.stored(spark, layout.silver, SILVER_SCHEMA).select("event_date").distinct()
    from metriclake.operators.anomalies import dates_to_rescore

    dates = dates_to_rescore(changed, present)
    return (
        st.stored(spark, layout.anomalies, ANOMALY_SCHEMA)
        .join(dates, "event_date", "left_semi")
        .select("region", "event_hour_utc", "event_date", "baseline_count", "anomaly_status")
    )


def date_partition_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Silver after every run has replaced its dates, in processing order; rows per date.

    Each run sees the history up to its own last record only.
    """
    layout = _setup(spark, "dates")
    st.apply_runs_in_order(read_readings(spark, tables), layout, _run("dates"))
    return st.stored(spark, layout.silver, SILVER_SCHEMA).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def retry_failed_run(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """Retry a failed run over an imported raw store; return its raw rows after the retry."""
    layout = _setup(spark, "retry")
    raw = read_readings(spark, tables)
    run_id = run_id or _failed_run(raw, read_run_log(spark, tables))
    st.import_raw_history(raw, layout)
    append(read_run_log(spark, tables), layout.run_log, RUN_LOG_SCHEMA)
    pl.retry_run(st.stored_raw(spark, layout), layout, _run(run_id))
    return st.stored_raw(spark, layout).where(F.col(RUN_COLUMN) == run_id).select(
        "tower_id", "region", "timestamp", "signal_strength", "data_volume_mb", "_corrupt_record", "_source_file",
        "_file_date", "_file_name_valid", RUN_COLUMN, "_ingestion_date",
    )


def _failed_run(raw: DataFrame, run_log: DataFrame) -> str:
    """A run with a failed attempt, preferring one stored under several ingestion dates."""
    failed = run_log.where(F.col("status") == "FAILED").select(F.col("run_id").alias(RUN_COLUMN)).distinct()
    ranked = (
        raw.join(failed, RUN_COLUMN, "left_semi")
        .groupBy(RUN_COLUMN)
        .agg(F.count_distinct("_ingestion_date").alias("_d"), F.max(PROCESSED_COLUMN).alias("_t"))
        .orderBy(F.desc("_d"), F.desc("_t"), F.desc(RUN_COLUMN))
        .limit(1)
        .collect()
    )
    if not ranked:
        raise LookupError("no failed run has raw rows")
    return ranked[0][RUN_COLUMN]


def daily_run_all_stages(spark: SparkSession, tables: str, run_id: str = "daily-run") -> DataFrame:
    """The daily run over the landing folder with the existing manifest, run log and raw history.

    Returns the run-log rows of this run, appended after the imported history.
    """
    layout = _setup(spark, "daily")
    append(read_run_log(spark, tables), layout.run_log, RUN_LOG_SCHEMA)
    try:
        pl.daily_run(read_landing_table(spark, tables), layout, _run(run_id), manifest=read_manifest(spark, tables),
                     imported=read_readings(spark, tables))
    except (st.ReconciliationError, st.QualityGateError, st.LandingError, LookupError):
        pass
    return st.stored(spark, layout.run_log, RUN_LOG_SCHEMA).where(F.col("run_id") == run_id)


def quarantine_split(spark: SparkSession, tables: str) -> DataFrame:
    """Every candidate row labelled QUARANTINE or ACCEPTED, the rejected ones stored in quarantine."""
    layout = _setup(spark, "split")
    raw = read_readings(spark, tables)
    st.quarantine_runs(raw, layout, _run("quarantine"))
    return q.split_sides(q.silver_candidate(raw)).select(*ROW_ID, "side", "_quality_errors")


def quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Gate verdict of every run, logged, with its rejected rows in quarantine."""
    layout = _setup(spark, "gate")
    raw = read_readings(spark, tables)
    return st.gate_runs(raw, layout, _run("gate"), raw).select(RUN_COLUMN, "invalid_rate", "status", "severity", "handling")


def multi_date_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Anomaly table over every event date present, each date against its own baseline, as stored."""
    layout = _setup(spark, "anomalies")
    return st.store_scores(current_hourly(read_readings(spark, tables)), layout, _run("anomalies")).select(
        "region", "event_hour_utc", "event_date", "hour_of_day_utc", "baseline_count",
        "volume_robust_z", "signal_robust_z", "anomaly_reasons", "anomaly_status",
    )


def maintenance_aware_anomalies(spark: SparkSession, tables: str, windows: Sequence[tuple] = PLANNED_MAINTENANCE) -> DataFrame:
    """The stored anomaly table with planned maintenance left out of alerts and baselines.

    A window is a region (None: all), its start and its end, which is excluded.
    """
    layout = _setup(spark, "maintenance")
    planned = spark.createDataFrame(list(windows), "region string, start_utc timestamp, end_utc timestamp")
    return st.store_scores(current_hourly(read_readings(spark, tables)), layout, _run("maintenance"), planned).select(
        "region", "event_hour_utc", "event_date", "baseline_count",
        "volume_robust_z", "signal_robust_z", "anomaly_reasons", "anomaly_status",
    )


def reconciliation_verdict(spark: SparkSession, tables: str, published_at: dt.datetime = GOLD_PUBLISHED_AT) -> DataFrame:
    """Mismatch count and verdict per grain, logged; a mismatch fails the monitoring stage once anomalies are stored."""
    layout = _setup(spark, "reconciliation")
    run = _run("reconciliation")
    current, hourly, daily = published_and_current(spark, tables, published_at)
    verdict = st.stored_once(rc.reconciliation_verdict(rc.reconcile_both_grains(current, hourly, daily)), layout.path("audit/verdict"))

    def monitor() -> dict:
        st.store_scores(hourly, layout, run)
        found = {r["grain"]: int(r["mismatches"]) for r in verdict.collect()}
        st.log_reconciliation(spark, layout, run, found)
        if any(found.values()):
            raise st.ReconciliationError(f"{sum(found.values())} Silver/Gold groups differ")
        return found

    try:
        execute_stage(spark, layout, run.run_id, "monitoring", monitor)
    except st.ReconciliationError:
        pass
    return verdict


def landing_backlog_run(spark: SparkSession, tables: str, run_id: str = "backlog") -> DataFrame:
    """Every landing file processed as its own run: rejected, skipped, stopped at the gate or published."""
    layout = _setup(spark, "backlog")
    outcomes, _ = pl.process_landing(read_landing_table(spark, tables), layout, _run(run_id), manifest=read_manifest(spark, tables))
    return outcomes.select("path", "source_sha256", "outcome", "run_id", "input_rows", "invalid_rows")


def withdraw_run(spark: SparkSession, tables: str, before: dt.datetime = WITHDRAWAL_CUTOFF) -> DataFrame:
    """Take back the last run processed before a time; daily Gold of the dates it had touched."""
    layout = _setup(spark, "withdraw")
    raw = read_readings(spark, tables)
    run = _run(latest_run_id(raw.where(F.col(PROCESSED_COLUMN) < utc_literal(before))))
    execute_stage(spark, layout, run.run_id, "withdraw", lambda: st.withdraw_run(raw, layout, run))
    return st.stored(spark, layout.gold_daily, GOLD_DAILY_SCHEMA).select(*DAILY_COLUMNS)


def quarantine_replay(spark: SparkSession, tables: str, repair: Column | None = None) -> DataFrame:
    """Repair quarantined rows (default: timestamps sent in milliseconds) and tell what became of each."""
    layout = _setup(spark, "replay")
    repair = milliseconds_as_seconds() if repair is None else repair
    return st.replay_quarantine(read_readings(spark, tables), layout, _run("replay"), repair).select(
        RUN_COLUMN, F.col("region_trimmed").alias("region"), "tower_id", "timestamp", "event_date",
        "signal_strength", "data_volume_mb", "outcome", F.col("_quality_errors").alias("remaining_errors"),
    )


def quality_log_append(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """Silver and monitoring for one run over rebuilt tables; the quality-log rows they append."""
    layout, raw = _rebuilt(spark, tables, "quality-log")
    run = _run(_default_run(raw, run_id))
    for stage, fn in (("silver", lambda: st.silver_incremental(raw, layout, run)),
                      ("monitoring", lambda: st.monitoring_run(raw, layout, run))):
        try:
            execute_stage(spark, layout, run.run_id, stage, fn)
        except (st.ReconciliationError, st.QualityGateError):
            pass
    return st.stored(spark, layout.quality_log, QUALITY_LOG_SCHEMA)


def run_log_append(spark: SparkSession, tables: str, run_id: str = "alerting") -> DataFrame:
    """Append the alerting stage's attempt to an imported run log; return the log."""
    layout = _setup(spark, "run-log")
    history = read_run_log(spark, tables)
    append(history, layout.run_log, RUN_LOG_SCHEMA)
    events = au.alert_events(history)
    execute_stage(spark, layout, run_id, "alerting", lambda: {"alert_events": events.count()})
    return st.stored(spark, layout.run_log, RUN_LOG_SCHEMA)


def manifest_append(spark: SparkSession, tables: str, run_id: str = "manifest-claim") -> DataFrame:
    """Claim new landing contents in an imported manifest, ingest them and mark the outcome."""
    layout = _setup(spark, "manifest")
    files = read_landing_table(spark, tables)
    append(read_manifest(spark, tables), layout.manifest, MANIFEST_SCHEMA)
    known = st.stored(spark, layout.manifest, MANIFEST_SCHEMA)
    fresh = pl.new_sources(files, known, "tower_metrics")
    from metriclake.jobs.audit_log import manifest_events, write_manifest

    run = _run(run_id)
    write_manifest(manifest_events(fresh, processing_date=None, run_id=run_id, status="RUNNING", at=CLOCK), layout)
    claimed = st.stored(spark, layout.manifest, MANIFEST_SCHEMA).where(F.col("run_id") == run_id).select(
        F.col("source_path").alias("path"), "source_sha256", F.col("processing_date").alias("file_date")
    )
    batch = files.join(claimed.select("path"), "path", "left_semi")
    try:
        st.bronze_ingest(batch, layout, run)
        status = "SUCCESS"
    except st.LandingError:
        status = "FAILED"
    write_manifest(manifest_events(claimed, processing_date=None, run_id=run_id, status=status, at=CLOCK), layout)
    return st.stored(spark, layout.manifest, MANIFEST_SCHEMA)
