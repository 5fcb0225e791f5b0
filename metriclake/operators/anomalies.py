"""Seasonal median/MAD anomaly scoring of hourly regional measures.

The baseline of an hourly row on date d is the same region and UTC hour of
day on dates [d - lookback, d - 1].  All dates are scored by one range
window partitioned by (region, hour of day) and ordered by day number: the
frame collects at most ``lookback`` points, which are sorted to take the lower
median and then the lower median of absolute deviations.  A range frame is
used, not a row frame, so missing days shorten the baseline instead of
reaching further back.  The plan does not grow with the number of dates.

Only hours that have rows are scored, so a total outage raises no row, and
correcting a date does not by itself rescore later dates that use it as
history; :func:`dates_to_rescore` gives the dates that must be rescored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclake.functions import codes_where, hour_of_day, lower_median, robust_z
from metriclake.functions.stats import absolute_deviations
from metriclake.schema import ANOMALY_METRICS
from metriclake.settings import AnomalySettings

INSUFFICIENT_HISTORY = "INSUFFICIENT_HISTORY"
ANOMALY = "ANOMALY"
PASS = "PASS"
MAINTENANCE = "MAINTENANCE"

# Reason code per metric prefix and the direction that alerts.
REASONS = (
    ("volume", "data_volume_deviation", "both"),
    ("signal", "signal_strength_degradation", "low"),
    ("records", "record_count_drop", "low"),
    ("towers", "active_tower_drop", "low"),
)

_DAY = "_day_number"
_QUIET = "_under_maintenance"


def _baseline_window(lookback_days: int) -> Window:
    return (
        Window.partitionBy("region", "hour_of_day_utc")
        .orderBy(F.col(_DAY))
        .rangeBetween(-lookback_days, -1)
    )


def with_history(hourly: DataFrame, lookback_days: int = 28, usable: Column | None = None) -> DataFrame:
    """Attach ``hour_of_day_utc``, ``baseline_count`` and each metric's baseline array.

    Rows for which ``usable`` is not true are in no baseline (default: all are).
    """
    w = _baseline_window(lookback_days)
    df = hourly.withColumns(
        {"hour_of_day_utc": hour_of_day("event_hour_utc"), _DAY: F.unix_date("event_date")}
    )


    def point(value: Column) -> Column:
        return value if usable is None else F.when(usable, value)

    cols = {"baseline_count": F.count(point(F.lit(1))).over(w)}
    for prefix, metric in ANOMALY_METRICS.items():
        cols[f"_{prefix}_history"] = F.collect_list(point(F.col(metric))).over(w)
    return df.withColumns(cols)


def with_baseline(hourly: DataFrame, lookback_days: int = 28, usable: Column | None = None) -> DataFrame:
    """Add each metric's lower median and MAD; rows without history get count 0 and NULLs.

    Medians and MADs keep their metric's type.  Sorted baselines, medians and
    deviations are separate columns, each referenced more than once, so the
    optimizer keeps them as computed values instead of inlining and re-sorting.
    """
    df = with_history(hourly, lookback_days, usable)
    n = F.col("baseline_count")
    df = df.withColumns({f"_{p}_sorted": F.sort_array(f"_{p}_history") for p in ANOMALY_METRICS})
    df = df.withColumns(
        {f"{p}_median": F.when(n > 0, F.get(f"_{p}_sorted", ((n - 1) / 2).cast("int"))) for p in ANOMALY_METRICS}
    )
    df = df.withColumns(
        {f"_{p}_deviations": F.sort_array(absolute_deviations(F.col(f"_{p}_sorted"), F.col(f"{p}_median")))
         for p in ANOMALY_METRICS}
    )
    return df.withColumns(
        {f"{p}_mad": F.when(n > 0, F.get(f"_{p}_deviations", ((n - 1) / 2).cast("int"))) for p in ANOMALY_METRICS}
    )


def baseline_points(hourly: DataFrame, metric_prefix: str = "volume", lookback_days: int = 28) -> DataFrame:
    """One row per (target hour, baseline point) with the point's absolute deviation.

    The points are the frame of the baseline window, carried as (hour, value)
    pairs and exploded; each target has at most ``lookback`` of them.
    """
    metric = ANOMALY_METRICS[metric_prefix]
    w = _baseline_window(lookback_days)
    df = hourly.withColumns(
        {"hour_of_day_utc": hour_of_day("event_hour_utc"), _DAY: F.unix_date("event_date")}
    )
    df = df.withColumn(
        "_points", F.collect_list(F.struct(F.col("event_hour_utc").alias("h"), F.col(metric).alias("v"))).over(w)
    )
    df = df.withColumn(f"{metric_prefix}_median", lower_median(F.transform("_points", lambda p: p["v"])))
    return df.select(
        "region",
        "event_hour_utc",
        F.col(f"{metric_prefix}_median"),
        F.explode("_points").alias("_p"),
    ).select(
        "region",
        "event_hour_utc",
        F.col("_p.h").alias("baseline_hour_utc"),
        F.col("_p.v").alias(metric_prefix),
        F.col(f"{metric_prefix}_median"),
        F.abs(F.col("_p.v") - F.col(f"{metric_prefix}_median")).alias("abs_deviation"),
    )


def with_scores(baselined: DataFrame) -> DataFrame:
    """Add the four robust z-scores as doubles."""
    return baselined.withColumns(
        {
            f"{prefix}_robust_z": robust_z(
                F.col(metric), F.col(f"{prefix}_median"), F.col(f"{prefix}_mad")
            )
            for prefix, metric in ANOMALY_METRICS.items()
        }
    )


def breaches(threshold: float) -> list[tuple[str, Column]]:
    """Each reason code with the condition on the scores that raises it."""
    parts = []
    for prefix, code, direction in REASONS:
        z = F.col(f"{prefix}_robust_z")
        parts.append((code, F.abs(z) >= threshold if direction == "both" else z <= -threshold))
    return parts


def with_reasons(scored: DataFrame, threshold: float = 6.0) -> DataFrame:
    """List the metrics breaching the threshold in their alerting direction."""
    return scored.withColumn("anomaly_reasons", codes_where(breaches(threshold)))


def with_status(reasoned: DataFrame, min_history: int = 7) -> DataFrame:
    """INSUFFICIENT_HISTORY below the minimum history, else ANOMALY with any reason, else PASS."""
    return reasoned.withColumn(
        "anomaly_status",
        F.when(F.col("baseline_count") < min_history, F.lit(INSUFFICIENT_HISTORY))
        .when(F.size("anomaly_reasons") > 0, F.lit(ANOMALY))
        .otherwise(F.lit(PASS)),
    )


ANOMALY_COLUMNS = (
    "region",
    "event_hour_utc",
    "event_date",
    "total_data_volume_mb",
    "average_signal_strength",
    "record_count",
    "distinct_tower_count",
    "hour_of_day_utc",
    "baseline_count",
    *[f"{p}_{s}" for p in ANOMALY_METRICS for s in ("median", "mad", "robust_z")],
    "anomaly_reasons",
    "anomaly_status",
)


def score_hours(hourly: DataFrame, settings: AnomalySettings | None = None, maintenance: DataFrame | None = None) -> DataFrame:
    """Score every hourly row against its own seasonal baseline.

    ``maintenance`` has planned windows: ``region`` (NULL for all regions),
    ``start_utc`` and ``end_utc``, the end excluded.  Hours that a window touches
    are scored too, but are in no baseline, have no reasons and get the status
    MAINTENANCE.
    """
    settings = settings or AnomalySettings()
    usable = None
    if maintenance is not None:
        hourly, usable = _with_maintenance(hourly, maintenance), ~F.col(_QUIET)
    scored = (
        with_baseline(hourly, settings.lookback_days, usable)
        .transform(with_scores)
        .transform(lambda df: with_reasons(df, settings.threshold))
        .transform(lambda df: with_status(df, settings.min_history))
    )
    if maintenance is not None:
        scored = scored.withColumns({
            "anomaly_reasons": F.when(usable, F.col("anomaly_reasons")).otherwise(F.array().cast("array<string>")),
            "anomaly_status": F.when(usable, F.col("anomaly_status")).otherwise(MAINTENANCE),
        })
    return scored.select(*ANOMALY_COLUMNS)


def _with_maintenance(hourly: DataFrame, windows: DataFrame) -> DataFrame:
    """Mark the hours that a window touches; windows are spread over their hours, so that they join by equality."""
    last = F.col("end_utc") - F.expr("interval 1 microsecond")
    hours = windows.where("start_utc < end_utc").select(
        "region", F.explode(F.sequence(F.date_trunc("hour", "start_utc"), last, F.expr("interval 1 hour"))).alias("event_hour_utc")
    ).distinct()
    everywhere = hours.where("region is null").select("event_hour_utc", F.lit(True).alias("_everywhere"))
    here = hours.where("region is not null").withColumn("_here", F.lit(True))
    marked = hourly.join(everywhere, "event_hour_utc", "left").join(here, ["region", "event_hour_utc"], "left")
    return marked.withColumn(_QUIET, F.coalesce("_everywhere", "_here", F.lit(False))).drop("_everywhere", "_here")


def threshold_sweep(hourly: DataFrame, lookbacks: Sequence[int], thresholds: Sequence[int], min_history: int = 7) -> DataFrame:
    """How many hours each threshold would have flagged with each lookback, in all and per reason.

    One row for each lookback and threshold, also where nothing is flagged.  The
    hours are scored once for each lookback, and all thresholds are counted in
    one aggregation.
    """
    names = {"volume": "volume_hours", "signal": "signal_hours", "records": "record_hours", "towers": "tower_hours"}

    def counted(threshold: int) -> Column:
        conditions = [condition for _, condition in breaches(threshold)]
        flagged = reduce(or_, [F.coalesce(condition, F.lit(False)) for condition in conditions])
        per_reason = [F.count_if(c).alias(names[prefix]) for (prefix, _, _), c in zip(REASONS, conditions, strict=True)]
        return F.struct(F.lit(threshold).alias("threshold"), F.count_if(flagged).alias("anomalous_hours"), *per_reason)

    def swept(days: int) -> DataFrame:
        eligible = with_scores(with_baseline(hourly, days)).where(F.col("baseline_count") >= min_history)
        counts = eligible.agg(F.count(F.lit(1)).alias("eligible_hours"), *(counted(t).alias(f"at_{i}") for i, t in enumerate(thresholds)))
        return counts.select(F.lit(days).alias("lookback_days"), "eligible_hours", F.inline(F.array(*counts.columns[1:])))

    rows = reduce(DataFrame.unionByName, map(swept, lookbacks))
    return rows.select("lookback_days", "threshold", "eligible_hours", "anomalous_hours", *names.values())


def history_window_for(dates: DataFrame, lookback_days: int) -> DataFrame:
    """Every date whose hours can be baseline of a requested date, requested ones included."""
    return dates.select(
        F.explode(F.sequence(F.date_sub("event_date", lookback_days), F.col("event_date"))).alias("event_date")
    ).distinct()


def multi_date_anomalies(
    hourly: DataFrame, dates: DataFrame | list, settings: AnomalySettings | None = None
) -> DataFrame:
    """Score the hourly rows of the requested dates, each against its own baseline.

    ``dates`` is a frame with ``event_date`` or a list of dates; an empty list
    raises.  The history is pruned to the requested dates and their lookback
    before the window, and the result is filtered to the requested dates after it.
    """
    settings = settings or AnomalySettings()
    if isinstance(dates, list):
        if not dates:
            raise ValueError("no dates to score")
        dates = hourly.sparkSession.createDataFrame([(d,) for d in dates], "event_date date")
    wanted = dates.select("event_date").distinct()
    needed = history_window_for(wanted, settings.lookback_days)
    history = hourly.join(needed, "event_date", "left_semi")
    return score_hours(history, settings).join(wanted, "event_date", "left_semi")


def dates_to_rescore(changed: DataFrame, present: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Dates present whose scores can change: each changed date a and every d in [a, a + lookback]."""
    reach = changed.select(
        F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", lookback_days))).alias("event_date")
    ).distinct()
    return present.select("event_date").distinct().join(reach, "event_date", "left_semi")


def anomaly_summary(scored: DataFrame) -> DataFrame:
    """Per event date: evaluated, eligible and anomalous hours and the check status."""
    status = F.col("anomaly_status")
    return (
        scored.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("evaluated"),
            F.count_if(status.isin(PASS, ANOMALY)).alias("eligible"),
            F.count_if(status == ANOMALY).alias("anomalous"),
        )
        .withColumn(
            "status",
            F.when(F.col("eligible") == 0, F.lit(INSUFFICIENT_HISTORY))
            .when(F.col("anomalous") > 0, F.lit("WARN"))
            .otherwise(F.lit(PASS)),
        )
    )


def approximate_median(hourly: DataFrame, metric_prefix: str = "volume", lookback_days: int = 28,
                       accuracy: int = 10000) -> DataFrame:
    """Bounded-error seasonal median for very long lookbacks.

    ``percentile_approx`` keeps a fixed-size sketch per frame instead of the
    whole history, with rank error at most n / accuracy; for n up to
    ``accuracy`` points it is the exact lower median.
    """
    metric = ANOMALY_METRICS[metric_prefix]
    w = _baseline_window(lookback_days)
    df = hourly.withColumns(
        {"hour_of_day_utc": hour_of_day("event_hour_utc"), _DAY: F.unix_date("event_date")}
    )
    return df.select(
        "region",
        "event_hour_utc",
        F.count(F.lit(1)).over(w).alias("baseline_count"),
        F.percentile_approx(F.col(metric), 0.5, accuracy).over(w).alias(f"{metric_prefix}_median_approx"),
    )
