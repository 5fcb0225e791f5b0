"""Writers of the run log, quality log and manifest, and the stage wrapper."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclake.schema import MANIFEST_SCHEMA, QUALITY_LOG_SCHEMA, RUN_LOG_SCHEMA
from metriclake.sources.sinks import Layout, append

log = logging.getLogger(__name__)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _utc(value: dt.datetime) -> dt.datetime:
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def write_run_log(spark: SparkSession, layout: Layout, *, run_id: str, stage: str, status: str,
                  started: dt.datetime, completed: dt.datetime, details: dict | None = None,
                  error: BaseException | None = None) -> None:
    """Append one stage attempt to the run log."""
    row = (
        run_id, stage, status, _utc(started), _utc(completed),
        json.dumps(details or {}, sort_keys=True, default=str),
        type(error).__name__ if error else None,
        str(error) if error else None,
    )
    append(spark.createDataFrame([row], RUN_LOG_SCHEMA), layout.run_log, RUN_LOG_SCHEMA)


def execute_stage(spark: SparkSession, layout: Layout, run_id: str, stage: str,
                  function: Callable[[], dict], base_details: dict | None = None,
                  clock: Callable[[], dt.datetime] = utc_now) -> dict:
    """Run a stage and log SUCCESS or FAILED; a logging failure never hides the stage's error."""
    started = clock()
    try:
        result = function() or {}
    except BaseException as error:
        try:
            write_run_log(spark, layout, run_id=run_id, stage=stage, status="FAILED", started=started,
                          completed=clock(), details=base_details, error=error)
        except Exception:
            log.exception("could not log the failure of stage %s of run %s", stage, run_id)
        raise
    write_run_log(spark, layout, run_id=run_id, stage=stage, status="SUCCESS", started=started,
                  completed=clock(), details={**(base_details or {}), **result})
    return result


def run_log_rows(events: DataFrame, *, run_id: str | Column, stage: str, status: str, at: dt.datetime, details: Column,
                 error_type: str | None = None, error_message: Column | None = None) -> DataFrame:
    """One run-log row for each row of ``events``; ``details`` is a struct that becomes JSON."""
    from metriclake.functions.time import utc_literal

    return events.select(
        F.lit(run_id).alias("run_id"), F.lit(stage).alias("stage"), F.lit(status).alias("status"),
        utc_literal(at).alias("started_timestamp_utc"), utc_literal(at).alias("completed_timestamp_utc"),
        F.to_json(details).alias("details_json"), F.lit(error_type).cast("string").alias("error_type"),
        (F.lit(None).cast("string") if error_message is None else error_message).alias("error_message"),
    )


def quality_rows(spark: SparkSession, rows: list[dict], checked_at: dt.datetime) -> DataFrame:
    """Quality-log rows from check dicts, values rendered as text."""
    data = [
        (r["run_id"], r["stage"], r["check_name"], r["status"], r["severity"],
         str(r["observed_value"]), str(r["expected_value"]), r["handling"], _utc(checked_at))
        for r in rows
    ]
    return spark.createDataFrame(data, QUALITY_LOG_SCHEMA)


def write_quality_log(df: DataFrame, layout: Layout) -> None:
    append(df, layout.quality_log, QUALITY_LOG_SCHEMA)


def manifest_events(sources: DataFrame, *, processing_date: dt.date | None, run_id: str | Column, status: str,
                    at: dt.datetime, details: dict | Column | None = None) -> DataFrame:
    """Manifest rows for a frame of sources with ``path`` and ``source_sha256``.

    ``run_id`` and ``details`` (JSON text) may be columns of the frame.
    """
    from metriclake.functions.time import utc_literal

    date_col = F.lit(processing_date) if processing_date else F.col("file_date")
    return sources.select(
        F.col("path").alias("source_path"),
        "source_sha256",
        date_col.cast("date").alias("processing_date"),
        F.lit(run_id).alias("run_id"),
        F.lit(status).alias("status"),
        utc_literal(at).alias("event_timestamp_utc"),
        (details if isinstance(details, Column) else F.lit(json.dumps(details or {}, sort_keys=True))).alias("details_json"),
    )


def write_manifest(df: DataFrame, layout: Layout) -> None:
    append(df, layout.manifest, MANIFEST_SCHEMA)
