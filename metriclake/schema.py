"""Column names, stored schemas and the business key of the tower-readings preset."""

from __future__ import annotations

from pyspark.sql import types as T

# The five source columns of a daily readings file, in header order.
SOURCE_COLUMNS = ("tower_id", "region", "timestamp", "signal_strength", "data_volume_mb")
EXPECTED_HEADER = ",".join(SOURCE_COLUMNS)

CORRUPT_COLUMN = "_corrupt_record"
RUN_COLUMN = "_run_id"
PROCESSED_COLUMN = "_processed_timestamp_utc"
INGESTION_DATE_COLUMN = "_ingestion_date"

# Business key: trimmed region, tower id and event epoch.  Tower ids repeat
# across regions, so the region is part of the key.
KEY_COLUMNS = ("region_trimmed", "tower_id", "timestamp")

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("tower_id", T.IntegerType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("signal_strength", T.DoubleType(), True),
        T.StructField("data_volume_mb", T.DoubleType(), True),
    ]
)

CSV_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

CSV_DDL = (
    "tower_id INT, region STRING, timestamp BIGINT, signal_strength DOUBLE, "
    "data_volume_mb DOUBLE, _corrupt_record STRING"
)

LINEAGE_FIELDS = [
    T.StructField("_source_file", T.StringType(), True),
    T.StructField("_file_date", T.DateType(), True),
    T.StructField("_processed_timestamp_utc", T.TimestampType(), True),
    T.StructField("_ingestion_date", T.DateType(), True),
    T.StructField("_pipeline_id", T.StringType(), True),
    T.StructField("_run_id", T.StringType(), True),
    T.StructField("_stage_id", T.StringType(), True),
    T.StructField("_file_name_valid", T.BooleanType(), True),
]

RAW_SCHEMA = T.StructType(CSV_SCHEMA.fields + LINEAGE_FIELDS)
RAW_PARTITIONS = (INGESTION_DATE_COLUMN, RUN_COLUMN)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Schema of Spark's binaryFile source, which names the arrival time modificationTime.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("stage", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("started_timestamp_utc", T.TimestampType(), True),
        T.StructField("completed_timestamp_utc", T.TimestampType(), True),
        T.StructField("details_json", T.StringType(), True),
        T.StructField("error_type", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType(), True),
        T.StructField("source_sha256", T.StringType(), True),
        T.StructField("processing_date", T.DateType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("event_timestamp_utc", T.TimestampType(), True),
        T.StructField("details_json", T.StringType(), True),
    ]
)

# Runs whose raw rows stay stored but no longer count as history.
WITHDRAWN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("withdrawn_timestamp_utc", T.TimestampType(), True),
    ]
)

QUALITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("stage", T.StringType(), True),
        T.StructField("check_name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("severity", T.StringType(), True),
        T.StructField("observed_value", T.StringType(), True),
        T.StructField("expected_value", T.StringType(), True),
        T.StructField("handling", T.StringType(), True),
        T.StructField("check_timestamp_utc", T.TimestampType(), True),
    ]
)

# The four hourly measures scored for anomalies, by the prefix used in score columns.
ANOMALY_METRICS = {
    "volume": "total_data_volume_mb",
    "signal": "average_signal_strength",
    "records": "record_count",
    "towers": "distinct_tower_count",
}


_EVENT_FIELDS = [
    T.StructField("event_timestamp_utc", T.TimestampType(), True),
    T.StructField("event_hour_utc", T.TimestampType(), True),
    T.StructField("event_date", T.DateType(), True),
]
_VERDICT_FIELDS = [
    T.StructField("_quality_errors", T.ArrayType(T.StringType()), True),
    T.StructField("_quality_warnings", T.ArrayType(T.StringType()), True),
    T.StructField("_quality_status", T.StringType(), True),
]

# Silver: raw columns with the trimmed region, event times and verdicts; by event_date.
SILVER_SCHEMA = T.StructType(RAW_SCHEMA.fields + _EVENT_FIELDS + _VERDICT_FIELDS)

# Quarantine: raw columns as received, event times, verdicts and the quarantine time.
QUARANTINE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + _EVENT_FIELDS
    + _VERDICT_FIELDS
    + [T.StructField("_quarantined_timestamp_utc", T.TimestampType(), True)]
)

_MEASURE_FIELDS = [
    T.StructField("total_data_volume_mb", T.DoubleType(), True),
    T.StructField("average_signal_strength", T.DoubleType(), True),
    T.StructField("record_count", T.LongType(), True),
    T.StructField("distinct_tower_count", T.LongType(), True),
]
_UPDATED = T.StructField("_updated_timestamp_utc", T.TimestampType(), True)

GOLD_HOURLY_SCHEMA = T.StructType(
    [T.StructField("region", T.StringType(), True), T.StructField("event_hour_utc", T.TimestampType(), True)]
    + _MEASURE_FIELDS
    + [_UPDATED, T.StructField("event_date", T.DateType(), True)]
)
GOLD_DAILY_SCHEMA = T.StructType(
    [T.StructField("region", T.StringType(), True)]
    + _MEASURE_FIELDS
    + [_UPDATED, T.StructField("event_date", T.DateType(), True)]
)


def _score_fields() -> list[T.StructField]:
    fields = []
    for prefix, metric in ANOMALY_METRICS.items():
        kind = T.LongType() if metric in ("record_count", "distinct_tower_count") else T.DoubleType()
        fields += [
            T.StructField(f"{prefix}_median", kind, True),
            T.StructField(f"{prefix}_mad", kind, True),
            T.StructField(f"{prefix}_robust_z", T.DoubleType(), True),
        ]
    return fields


ANOMALY_SCHEMA = T.StructType(
    [T.StructField("region", T.StringType(), True), T.StructField("event_hour_utc", T.TimestampType(), True)]
    + _MEASURE_FIELDS
    + [T.StructField("hour_of_day_utc", T.IntegerType(), True), T.StructField("baseline_count", T.LongType(), True)]
    + _score_fields()
    + [
        T.StructField("anomaly_reasons", T.ArrayType(T.StringType()), True),
        T.StructField("anomaly_status", T.StringType(), True),
        _UPDATED,
        T.StructField("event_date", T.DateType(), True),
    ]
)

LANDING_VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("file_date", T.DateType(), True),
        T.StructField("name_valid", T.BooleanType(), True),
        T.StructField("non_empty", T.BooleanType(), True),
        T.StructField("header_valid", T.BooleanType(), True),
        T.StructField("accepted", T.BooleanType(), True),
        T.StructField("reason", T.ArrayType(T.StringType()), True),
        T.StructField("source_sha256", T.StringType(), True),
        T.StructField("checked_timestamp_utc", T.TimestampType(), True),
    ]
)
