"""Helpers shared by the operators: Arrow columns as Python values, and written intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import metriclake
from metriclake.session import new_workspace

PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(metriclake.__file__)))

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(df: DataFrame, run: Callable[[Batches], Batches], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` whose Python workers also look for this package where the session's own process found it."""
    environment = df.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([x for x in paths if x] + [PACKAGE_PARENT])
    return df.mapInArrow(run, schema)


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A text column of a batch as UTF-8 bytes, without decoding it."""
    return batch.column(name).cast(pa.large_binary()).to_pylist()


def slices(batch: pa.RecordBatch, rows: int = 64) -> Batches:
    """A batch in pieces of at most ``rows`` rows, so that Python holds few long texts at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def written(df: DataFrame, label: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor re-reads the files instead of
    computing every step before them again.  ``rows_at_once`` limits the rows
    that Python functions in ``df`` get in one batch, for rows that hold
    megabytes each.
    """
    return _written(df, new_workspace(df.sparkSession, label), rows_at_once)


def _written(df: DataFrame, path: str, rows_at_once: int | None = None) -> DataFrame:
    spark = df.sparkSession
    settings = {CLEAN_UP: "true"}  # nothing needs the shuffle files once the table is written
    if rows_at_once:
        settings[ROWS_AT_ONCE] = str(rows_at_once)
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """A function like :func:`written` whose tables are deleted when the block ends.

    What is read after the block must have been written by :func:`written`.
    """
    paths = []

    def write(df: DataFrame, label: str, rows_at_once: int | None = None) -> DataFrame:
        paths.append(new_workspace(spark, label))
        return _written(df, paths[-1], rows_at_once)

    try:
        yield write
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    while name.lower() in (column.lower() for column in df.columns):
        name += "_"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a number for each row, and the name of that column.

    The numbers follow the order of the input partitions, so they are the same
    each time a table of files is read; they are not for results of a shuffle.
    """
    name = free_name(df, "row")
    return df.withColumn(name, F.monotonically_increasing_id()), name

