"""Table sinks: run partitions, date partitions, quarantine and the append-only logs.

Datasets are plain Parquet folders.  Replacing partitions uses Spark's own
overwrite semantics: dynamic partition overwrite for partitions that receive
rows, and an overwrite of a partition's folder with an empty frame for an
affected partition whose new content is empty (dynamic overwrite alone would
leave its stale rows in place).  Partition values are ISO dates and run ids
of a safe alphabet, so folder names need no escaping.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metriclake.schema import INGESTION_DATE_COLUMN, RUN_COLUMN

# How much shuffled data Spark gives to a task.
TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SAFE_RUN_ID = re.compile(r"^[A-Za-z0-9][A-Za-z0-9_.\-]*$")


def check_run_id(run_id: str) -> str:
    """Run ids name partition folders, so they are restricted to letters, digits, ``_.-``."""
    if not isinstance(run_id, str) or not _SAFE_RUN_ID.match(run_id):
        raise ValueError(f"run id {run_id!r} must match {_SAFE_RUN_ID.pattern}")
    return run_id


@dataclass(frozen=True)
class Layout:
    """Dataset folders under one output root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze/tower_readings")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine/tower_readings")

    @property
    def silver(self) -> str:
        return self.path("silver/tower_readings")

    @property
    def gold_hourly(self) -> str:
        return self.path("gold/region_hourly")

    @property
    def gold_daily(self) -> str:
        return self.path("gold/region_daily")

    @property
    def anomalies(self) -> str:
        return self.path("gold/region_hourly_anomalies")

    @property
    def run_log(self) -> str:
        return self.path("audit/run_log")

    @property
    def quality_log(self) -> str:
        return self.path("audit/quality_log")

    @property
    def manifest(self) -> str:
        return self.path("audit/source_manifest")

    @property
    def withdrawn_runs(self) -> str:
        return self.path("audit/withdrawn_runs")

    @property
    def repaired_rows(self) -> str:
        return self.path("bronze/repaired_readings")

    @property
    def landing_verdicts(self) -> str:
        return self.path("audit/landing_verdicts")


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """True when a dataset folder exists (checked through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def rebalanced(df: DataFrame, partition_columns: Iterable[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    Each partition value then lands in few files instead of one file per
    task; adaptive execution splits a value that holds too many rows.
    """
    return df.hint("rebalance", *partition_columns)


def write_partitioned(df: DataFrame, path: str, partition_columns: Iterable[str], overwrite: str = "dynamic") -> None:
    """Overwrite the partitions that ``df`` has rows for, or with ``overwrite="static"`` the whole table.

    Every task sorts its rows by partition before it writes them.  They take
    about fifteen times the memory that they took as shuffled, so tasks get
    16 MB of shuffled rows each while the table is written.
    """
    spark = df.sparkSession
    size = spark.conf.get(TASK_SIZE)
    spark.conf.set(TASK_SIZE, "16m")
    try:
        (
            df.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
            .partitionBy(*partition_columns).parquet(path)
        )
    finally:
        spark.conf.set(TASK_SIZE, size)


def _overwrite_observed(df: DataFrame, path: str, schema: T.StructType, partition_columns: Iterable[str],
                        metrics: list) -> dict:
    """Dynamic partition overwrite of ``df``, returning metrics observed while writing.

    The observation sits above the rebalancing exchange, so it is reported
    even when adaptive execution prunes an empty input.
    """
    partition_columns = list(partition_columns)
    obs = Observation()
    staged = rebalanced(df.select(*schema.fieldNames()), partition_columns).observe(obs, *metrics)
    write_partitioned(staged, path, partition_columns)
    return obs.get


def _partition_folder(path: str, spec: dict[str, object]) -> str:
    parts = "/".join(f"{k}={_render(v)}" for k, v in spec.items())
    return f"{path.rstrip('/')}/{parts}"


def _render(value: object) -> str:
    if isinstance(value, dt.date):
        return value.isoformat()
    return check_run_id(str(value))


def clear_partition(df_schema: T.StructType, spark: SparkSession, path: str, spec: dict[str, object]) -> None:
    """Overwrite one partition folder with an empty frame, leaving it without rows."""
    columns = [f for f in df_schema.fields if f.name not in spec]
    empty = spark.createDataFrame([], T.StructType(columns))
    empty.write.mode("overwrite").parquet(_partition_folder(path, spec))


def _earlier_partitions(path: str, schema: T.StructType, runs: DataFrame) -> list[tuple[dt.date, str]]:
    """(ingestion date, run) partitions that hold an earlier write of ``runs``: none for new runs, few for a retry."""
    spark = runs.sparkSession
    if not dataset_exists(spark, path):
        return []
    partitions = spark.read.schema(schema).option("basePath", path).parquet(path).select(INGESTION_DATE_COLUMN, RUN_COLUMN)
    return [tuple(r) for r in partitions.distinct().join(runs.select(RUN_COLUMN).distinct(), RUN_COLUMN, "left_semi").select(
        INGESTION_DATE_COLUMN, RUN_COLUMN).collect()]


def _replace_runs(df: DataFrame, path: str, schema: T.StructType, runs: DataFrame) -> int:
    """Store ``df`` by (ingestion date, run) and clear what earlier writes of ``runs`` left elsewhere.

    Only partitions that existed before are looked for among the written ones,
    so what reaches the driver grows with the repeated runs, not with all runs.
    """
    earlier = _earlier_partitions(path, schema, runs)
    partition = F.struct(INGESTION_DATE_COLUMN, RUN_COLUMN)
    repeated = F.collect_set(F.when(F.col(RUN_COLUMN).isin([run for _, run in earlier]), partition))
    metrics = _overwrite_observed(
        df, path, schema, (INGESTION_DATE_COLUMN, RUN_COLUMN),
        [F.count(F.lit(1)).alias("rows"), repeated.alias("repeated")],
    )
    written = {tuple(p) for p in metrics.get("repeated", [])}
    for day, run in earlier:
        if (day, run) not in written:
            clear_partition(schema, df.sparkSession, path, {INGESTION_DATE_COLUMN: day, RUN_COLUMN: run})
    return int(metrics.get("rows", 0))


def write_runs(df: DataFrame, path: str, schema: T.StructType, runs: DataFrame | None = None) -> dict:
    """Store raw rows by (ingestion date, run); each run keeps only its last write.

    Within ``df`` a run present under two ingestion dates keeps the later
    write's rows; in the stored table the run's partitions under any other
    ingestion date are cleared.  No other run's partition is rewritten.
    ``runs`` names the runs of ``df`` in a column ``_run_id``; without it they
    are read from ``df``.
    """
    from metriclake.operators.versions import last_write_per_run

    return {"rows": _replace_runs(last_write_per_run(df), path, schema, df if runs is None else runs)}


def replace_run_partitions(df: DataFrame, path: str, schema: T.StructType, runs: DataFrame) -> int:
    """Replace everything stored for ``runs`` (column ``_run_id``, under any ingestion date) with ``df``.

    Used for quarantine: a run's earlier rows are cleared even when ``df``
    has none for it.  Returns the number of rows written.
    """
    return _replace_runs(df, path, schema, runs)


def replace_dates(df: DataFrame, path: str, schema: T.StructType, dates: Iterable[dt.date],
                  date_column: str = "event_date") -> dict:
    """Replace only the given date partitions; dates left without rows are cleared."""
    spark = df.sparkSession
    metrics = _overwrite_observed(
        df, path, schema, (date_column,),
        [F.count(F.lit(1)).alias("rows"), F.collect_set(F.col(date_column)).alias("dates")],
    )
    written = set(metrics.get("dates", []))
    cleared = sorted(d for d in set(dates) if d not in written)
    for day in cleared:
        clear_partition(schema, spark, path, {date_column: day})
    return {"rows": int(metrics.get("rows", 0)), "dates_written": len(written), "dates_cleared": len(cleared)}


def append(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to a log table in its fixed schema."""
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("append").parquet(path)

