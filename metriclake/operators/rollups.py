"""Hourly and daily regional measures over Silver, the volume pivot and ordered previews."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclake.functions.sums import steady_sum, sum_of_parts, sum_parts
from metriclake.schema import KEY_COLUMNS, RAW_PARTITIONS

MEASURE_COLUMNS = (
    "total_data_volume_mb",
    "average_signal_strength",
    "record_count",
    "distinct_tower_count",
)
HOURLY_KEY = ("region", "event_hour_utc")
DAILY_KEY = ("region", "event_date")


def measures() -> list[Column]:
    """Volume sum (NaN and Infinity propagate), mean signal, rows, exact distinct towers."""
    return [
        steady_sum(F.col("data_volume_mb")).alias("total_data_volume_mb"),
        F.avg("signal_strength").alias("average_signal_strength"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("tower_id").alias("distinct_tower_count"),
    ]


def hourly_rollup(silver: DataFrame) -> DataFrame:
    """One row per (region, UTC hour) of Silver; rows without an event time are excluded."""
    return (
        silver.where(F.col("event_hour_utc").isNotNull())
        .groupBy("region", "event_hour_utc", "event_date")
        .agg(*measures())
    )


def daily_rollup(silver: DataFrame) -> DataFrame:
    """One row per (region, UTC date), from Silver rows: distinct towers are per day."""
    return silver.where(F.col("event_date").isNotNull()).groupBy("region", "event_date").agg(*measures())


def fine_measures(silver: DataFrame) -> DataFrame:
    """Partial measures per (region, hour, date, tower): the common input of both grains.

    Its grouping columns cannot be pruned, so the hourly and daily rollups
    built from it share one computation of Silver and one shuffle.
    """
    return (
        silver.where(F.col("event_hour_utc").isNotNull())
        .groupBy("region", "event_hour_utc", "event_date", "tower_id")
        .agg(
            *sum_parts(F.col("data_volume_mb"), "_volume"),
            F.sum("signal_strength").alias("_signal_sum"),
            F.count("signal_strength").alias("_signal_count"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )


def _from_fine(fine: DataFrame, keys: Sequence[str], towers: Column) -> DataFrame:
    return fine.groupBy(*keys).agg(
        sum_of_parts("_volume").alias("total_data_volume_mb"),
        F.try_divide(F.sum("_signal_sum"), F.sum("_signal_count")).alias("average_signal_strength"),
        F.sum("_rows").alias("record_count"),
        towers.alias("distinct_tower_count"),
    )


def hourly_from_fine(fine: DataFrame) -> DataFrame:
    """Hourly measures from :func:`fine_measures` (one fine row per tower and hour)."""
    return _from_fine(fine, ("region", "event_hour_utc", "event_date"), F.count("tower_id"))


def daily_from_fine(fine: DataFrame) -> DataFrame:
    """Daily measures from :func:`fine_measures`; towers are counted distinct over the day."""
    return _from_fine(fine, ("region", "event_date"), F.count_distinct("tower_id"))


def _count_towers(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("region", "event_date").agg(F.count(F.lit(1)).alias(name))


def tower_availability(silver: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Per region and date: towers seen in the lookback, towers active that day, and silent ones.

    A total outage raises no anomaly because only hours with rows are scored;
    this counts the towers that went quiet, also on days without any row of
    the region, up to the last date of the table.  Each (region, tower, day) is
    expanded to the ``lookback_days`` following dates on which it is
    expected, so the work is bounded by ``lookback_days`` times the tower-day
    table and no pair of rows within a group is formed.
    """
    active = silver.where(F.col("event_date").isNotNull()).select("region", "tower_id", "event_date").distinct()
    last = active.agg(F.max("event_date").alias("_last"))
    expected = (
        active.select(
            "region",
            "tower_id",
            F.explode(F.sequence(F.date_add("event_date", 1), F.date_add("event_date", lookback_days))).alias(
                "event_date"
            ),
        )
        .distinct()
        .join(F.broadcast(last), F.col("event_date") <= F.col("_last"))  # one row
        .drop("_last")
    )
    silent = expected.join(active, ["region", "tower_id", "event_date"], "left_anti")
    return (
        _count_towers(active, "active_towers")
        .join(_count_towers(expected, "expected_towers"), ["region", "event_date"], "full")
        .join(_count_towers(silent, "silent_towers"), ["region", "event_date"], "left")
        .select(
            "region",
            "event_date",
            F.coalesce("expected_towers", F.lit(0)).alias("expected_towers"),
            F.coalesce("active_towers", F.lit(0)).alias("active_towers"),
            F.coalesce("silent_towers", F.lit(0)).alias("silent_towers"),
        )
    )


def stamp_updated(df: DataFrame, clock: dt.datetime) -> DataFrame:
    """Add ``_updated_timestamp_utc`` from the run clock."""
    from metriclake.functions.time import utc_literal

    return df.withColumn("_updated_timestamp_utc", utc_literal(clock))


def daily_volume_pivot(daily: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Region-by-date matrix of daily total volume, one column per event date.

    Pass ``dates`` to fix the columns and skip the distinct-date pass; the
    columns are the output's width, so the list must stay a reporting range.
    """
    grouped = daily.groupBy("region")
    if dates is not None:
        pivoted = grouped.pivot("event_date", list(dates))
    else:
        pivoted = grouped.pivot("event_date")
    return pivoted.agg(F.sum("total_data_volume_mb"))


# What tells the rows of each stored dataset apart, its time column last.
DATASET_KEYS = {
    "silver": ("region", "tower_id", "event_timestamp_utc"),
    "quarantine": ("region", "tower_id", "timestamp"),
    "gold_hourly": HOURLY_KEY,
    "gold_daily": DAILY_KEY,
    "anomalies": HOURLY_KEY,
    "run_log": ("stage", "started_timestamp_utc"),
    "quality_log": ("stage", "check_name", "check_timestamp_utc"),
    "manifest": ("processing_date", "run_id", "event_timestamp_utc"),
}


def natural_order(dataset: str) -> tuple[str, ...]:
    """Sort columns of a dataset: time first, then the rest of its key; raw rows as they are stored."""
    if dataset == "bronze":
        return *RAW_PARTITIONS, *(column.removesuffix("_trimmed") for column in KEY_COLUMNS)
    *others, time = DATASET_KEYS[dataset]
    return time, *others


def ordered_preview(df: DataFrame, dataset: str, n: int = 20) -> DataFrame:
    """First ``n`` rows in the dataset's natural order, ascending with NULLs first.

    Sort columns absent from ``df`` are ignored.  Spark plans this as a
    top-k (``TakeOrderedAndProject``), so only ``n`` rows per task move.
    """
    order = [F.col(c).asc_nulls_first() for c in natural_order(dataset) if c in df.columns]
    return df.orderBy(*order).limit(n) if order else df.limit(n)
