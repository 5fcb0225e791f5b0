"""Versions of business keys: latest version, current Silver, affected dates, corrections.

A version of a key is its row in one run, ordered by processing time and then
run id (compared as text).  Ranking happens before invalid rows are dropped,
so an invalid correction removes a key instead of exposing its older value.
Except for current Silver, whose rows are dealt out by tower as they are, every
operator here is a map-side combined aggregation: a key holding a large share of
all rows is reduced per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclake.functions import epoch_date, epoch_hour, epoch_timestamp, trim_spaces
from metriclake.operators.quality import (
    VALID,
    VALID_WITH_WARNING,
    WARNING_CODE,
    fails_alone,
    key_is_valid,
    normalize_event_time,
    warning_predicate,
)
from metriclake.schema import KEY_COLUMNS, PROCESSED_COLUMN, RUN_COLUMN
from metriclake.session import dealt_out
from metriclake.settings import QualitySettings

EVENT_TIMES = {"event_timestamp_utc": epoch_timestamp, "event_hour_utc": epoch_hour, "event_date": epoch_date}
SILVER_COLUMNS = (
    "tower_id",
    "timestamp",
    "signal_strength",
    "data_volume_mb",
    "_corrupt_record",
    "_source_file",
    "_file_date",
    PROCESSED_COLUMN,
    "_ingestion_date",
    "_pipeline_id",
    RUN_COLUMN,
    "_stage_id",
    "_file_name_valid",
    "event_timestamp_utc",
    "event_hour_utc",
    "event_date",
)


def version_order() -> Column:
    """Ordering of versions: processing time, then run id as text."""
    return F.struct(F.col(PROCESSED_COLUMN), F.col(RUN_COLUMN))


def latest_version(df: DataFrame, payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: its latest version, invalid rows included.

    ``df`` must carry ``region_trimmed``; ``payload`` lists the other columns
    to keep.  Rows tied on the version are repeats and any one is returned.
    """
    cols = [c for c in dict.fromkeys([PROCESSED_COLUMN, RUN_COLUMN, *payload]) if c not in KEY_COLUMNS]
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), version_order()).alias("_v")
    return df.groupBy(*KEY_COLUMNS).agg(picked).select(*KEY_COLUMNS, *[F.col(f"_v.{c}").alias(c) for c in cols])


def silver_rows(flagged: DataFrame, payload: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Current Silver: each key's latest version, kept only when it has no row error.

    ``flagged`` carries the ``_valid`` and ``_warns`` flags
    (:func:`metriclake.operators.quality.flagged_rows`).  Keys that fail in
    every version (NULL parts, blank region, bad epoch) are dropped before
    ranking; they can never be kept, and they are where a corrupt batch piles
    rows onto one key.  If the latest version has several rows they are
    duplicates within one run and all invalid, so the result has one row per
    kept key.  ``region`` is the trimmed region; the error list is empty and
    the warning list is rebuilt from the flag.
    """
    keep = list(dict.fromkeys([*payload, "_valid", "_warns"]))
    return _with_silver_status(latest_version(flagged.where(key_is_valid()), keep).where(F.col("_valid")).drop("_valid"))


def current_silver(
    raw: DataFrame, payload: Sequence[str] = SILVER_COLUMNS, settings: QualitySettings | None = None
) -> DataFrame:
    """Current Silver straight from raw rows: the result of :func:`silver_rows`, with one shuffle of the history.

    Rows are dealt out by tower, so that repeats within a run and versions of
    several runs are found in the same place, and rollups that count towers
    need not move the rows again.  Nearly all keys are different, so combining
    rows before that would fill a task's memory and save nothing.
    Event times are derived again from the key, and columns outside ``payload``
    are not moved.
    """
    settings = settings or QualitySettings()
    keep = [c for c in dict.fromkeys(payload) if c not in (*KEY_COLUMNS, *EVENT_TIMES, PROCESSED_COLUMN, RUN_COLUMN)]
    warns = F.coalesce(warning_predicate(), F.lit(False)).alias("_warns")
    rows = normalize_event_time(raw).where(key_is_valid()).select(
        *KEY_COLUMNS, PROCESSED_COLUMN, RUN_COLUMN, F.when(~fails_alone(settings), F.struct(*keep, warns)).alias("_row")
    )
    by_run = dealt_out(rows, "region_trimmed", "tower_id").groupBy(*KEY_COLUMNS, RUN_COLUMN).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(PROCESSED_COLUMN).alias(PROCESSED_COLUMN),
        F.max_by("_row", PROCESSED_COLUMN).alias("_row"),
    )
    row = F.when(F.col("_rows") == 1, F.col("_row")) if settings.check_duplicates else F.col("_row")
    version = F.struct(row.alias("row"), PROCESSED_COLUMN, RUN_COLUMN)
    latest = by_run.groupBy(*KEY_COLUMNS).agg(F.max_by(version, version_order()).alias("_v")).where("_v.row is not null")
    latest = latest.select(
        *KEY_COLUMNS, f"_v.{PROCESSED_COLUMN}", f"_v.{RUN_COLUMN}", *(F.col(f"_v.row.{c}").alias(c) for c in (*keep, "_warns"))
    )
    times = {name: time("timestamp") for name, time in EVENT_TIMES.items() if name in payload}
    return _with_silver_status(latest.withColumns(times) if times else latest)


def _with_silver_status(latest: DataFrame) -> DataFrame:
    """Valid latest versions with their lists and status, from the flag ``_warns``."""
    warns = F.col("_warns")
    return (
        latest.withColumns(
            {
                "_quality_errors": F.array().cast("array<string>"),
                "_quality_warnings": F.when(warns, F.array(F.lit(WARNING_CODE))).otherwise(
                    F.array().cast("array<string>")
                ),
                "_quality_status": F.when(warns, F.lit(VALID_WITH_WARNING)).otherwise(F.lit(VALID)),
            }
        )
        .withColumnRenamed("region_trimmed", "region")
        .drop("_warns")
    )


def affected_dates(raw: DataFrame, run_column: str = RUN_COLUMN) -> DataFrame:
    """Distinct non-NULL event dates of each run, invalid rows included, with row counts."""
    return (
        normalize_event_time(raw)
        .where(F.col("event_date").isNotNull())
        .groupBy(run_column, "event_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def restrict_to_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``event_date`` is one of ``dates.event_date``.

    A left-semi join: the date set is a handful of rows.  It is broadcast, however
    large the table it comes from, so the history is filtered where it is read.
    """
    return df.join(F.broadcast(dates.select("event_date").distinct()), "event_date", "left_semi")


def last_write_per_run(raw: DataFrame, run_column: str = RUN_COLUMN) -> DataFrame:
    """Keep, for every run id, only the rows of its last write.

    A scheduled retry that crossed midnight stores a run under a second
    ingestion date; the later write replaces the earlier one.  The list of runs
    and dates is broadcast, so the rows stay where they are read.
    """
    last = raw.groupBy(run_column).agg(
        F.max_by("_ingestion_date", F.struct(PROCESSED_COLUMN, "_ingestion_date")).alias("_last_date")
    )
    return raw.join(
        F.broadcast(last),
        (raw[run_column] == last[run_column]) & (raw["_ingestion_date"] == last["_last_date"]),
        "left_semi",
    )


def correction_changes(raw: DataFrame) -> DataFrame:
    """Keys received in more than one run, with first and latest measures.

    Versions are (run, processing time) pairs; exact repeats count once.  When
    rows of one version differ, the row with both measures present and the
    smallest (volume, signal) represents it.
    ``changed`` compares NULL-safely, with NaN equal to NaN.
    """
    keyed = raw.withColumn("region_trimmed", trim_spaces("region"))
    vol, sig = F.col("data_volume_mb"), F.col("signal_strength")
    # Repeats of one version may differ; take complete rows first, then the smallest measures.
    versions = keyed.groupBy(*KEY_COLUMNS, RUN_COLUMN, PROCESSED_COLUMN).agg(
        F.min_by(F.struct(vol, sig), F.struct(vol.isNull(), sig.isNull(), vol, sig)).alias("m")
    )
    order = version_order()
    per_key = (
        versions.groupBy(*KEY_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("version_count"),
            F.min(RUN_COLUMN).alias("_min_run"),
            F.max(RUN_COLUMN).alias("_max_run"),
            F.min_by("m", order).alias("first"),
            F.max_by(F.struct("m", F.col(RUN_COLUMN)), order).alias("latest"),
        )
        .where(F.col("_min_run") < F.col("_max_run"))
    )
    return per_key.select(
        F.col("region_trimmed").alias("region"),
        "tower_id",
        "timestamp",
        "version_count",
        F.col("first.data_volume_mb").alias("first_volume"),
        F.col("latest.m.data_volume_mb").alias("latest_volume"),
        F.col("first.signal_strength").alias("first_signal"),
        F.col("latest.m.signal_strength").alias("latest_signal"),
        F.col(f"latest.{RUN_COLUMN}").alias("latest_run_id"),
        (
            ~F.col("first.data_volume_mb").eqNullSafe(F.col("latest.m.data_volume_mb"))
            | ~F.col("first.signal_strength").eqNullSafe(F.col("latest.m.signal_strength"))
        ).alias("changed"),
    )


def late_arrivals(raw: DataFrame, run_column: str = RUN_COLUMN) -> DataFrame:
    """Per run and event date: rows filed under a later date, and the largest lag in days."""
    lag = F.datediff(F.col("_file_date"), F.col("event_date"))
    return (
        normalize_event_time(raw)
        .where(F.col("event_date") < F.col("_file_date"))
        .groupBy(run_column, "event_date")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max(lag).alias("max_lateness_days"))
    )
