"""Builders of small raw-reading frames for tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from metriclake.schema import RAW_SCHEMA

BASE_EPOCH = 1753228800  # 2025-07-23 00:00:00 UTC
PROCESSED = dt.datetime(2025, 7, 24, 2, 0, tzinfo=dt.timezone.utc)


def reading(**overrides) -> dict:
    row = {
        "tower_id": 1,
        "region": "North",
        "timestamp": BASE_EPOCH,
        "signal_strength": -80.0,
        "data_volume_mb": 100.0,
        "_corrupt_record": None,
        "_source_file": "s3a://landing/feed/tower_metrics_20250723.csv",
        "_file_date": dt.date(2025, 7, 23),
        "_processed_timestamp_utc": PROCESSED,
        "_ingestion_date": PROCESSED.date(),
        "_pipeline_id": "tower-kpi-medallion",
        "_run_id": "run-1",
        "_stage_id": "bronze",
        "_file_name_valid": True,
    }
    row.update(overrides)
    if "_processed_timestamp_utc" in overrides and "_ingestion_date" not in overrides:
        row["_ingestion_date"] = row["_processed_timestamp_utc"].date()
    return row


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_SCHEMA)
