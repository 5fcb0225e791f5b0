"""Readers of stored datasets, always with an explicit schema.

Reading Parquet with a schema keeps partition values typed as stored: a run
id such as ``001`` stays text instead of being inferred as the integer 1.
Filters on partition columns prune directories, and filters on ``timestamp``
reach the Parquet reader so row groups outside an epoch range are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metriclake.schema import LANDING_SCHEMA, MANIFEST_SCHEMA, RAW_SCHEMA, RUN_COLUMN, RUN_LOG_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw readings table (received records with lineage)."""
    return read_table(spark, folder, "tower_readings", RAW_SCHEMA)


def read_landing_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files", LANDING_SCHEMA)


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log", RUN_LOG_SCHEMA)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_manifest", MANIFEST_SCHEMA)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned dataset written by the sinks, read back with its full schema."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def scan_run(raw: DataFrame, run_id: str) -> DataFrame:
    """All rows of one run, under every ingestion date; an unknown run raises.

    The run id is compared as text, so partition pruning applies on a stored
    raw table.  Checking for the run costs one ``take(1)`` on the pruned scan.
    """
    rows = raw.where(F.col(RUN_COLUMN) == F.lit(str(run_id)))
    if not rows.take(1):
        raise LookupError(f"run {run_id!r} has no raw rows")
    return rows
