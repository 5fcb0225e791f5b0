"""Row validation: normalised event time, row rules, verdicts, gate and reports.

Every rule is a Column predicate evaluated on the executors.  A predicate that
evaluates to NULL does not fire.  Duplicate keys are judged within one run id
and every copy of a repeated key is rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclake.functions import codes_where, epoch_date, epoch_hour, epoch_timestamp, trim_spaces
from metriclake.schema import KEY_COLUMNS, RUN_COLUMN
from metriclake.session import dealt_out
from metriclake.settings import QualitySettings

# Hard-rule codes in evaluation order; a row's error list follows this order.
ERROR_CODES = (
    "invalid_file_name",
    "corrupt_csv_record",
    "tower_id_null",
    "tower_id_non_positive",
    "region_null_or_blank",
    "timestamp_null",
    "timestamp_unparseable",
    "signal_strength_null",
    "signal_strength_out_of_range",
    "data_volume_mb_null",
    "data_volume_mb_negative",
    "duplicate_business_key",
)
WARNING_CODE = "event_date_differs_from_filename_date"

INVALID = "INVALID"
VALID_WITH_WARNING = "VALID_WITH_WARNING"
VALID = "VALID"

DUPLICATE_COUNT = "_key_rows"


def normalize_event_time(df: DataFrame) -> DataFrame:
    """Add the trimmed region and the UTC event timestamp, hour and date."""
    return df.withColumns(
        {
            "region_trimmed": trim_spaces("region"),
            "event_timestamp_utc": epoch_timestamp("timestamp"),
            "event_hour_utc": epoch_hour("timestamp"),
            "event_date": epoch_date("timestamp"),
        }
    )


def key_is_valid() -> Column:
    """True when the key alone passes every rule, so some version could be valid.

    Keys failing this (NULL parts, non-positive tower, blank region, epoch out of
    range) fail in every version and can never reach Silver.
    """
    return (
        F.col("tower_id").isNotNull()
        & (F.col("tower_id") > 0)
        & F.col("region_trimmed").isNotNull()
        & (F.length("region_trimmed") > 0)
        & F.col("event_timestamp_utc").isNotNull()
    )


def local_rule_predicates(settings: QualitySettings) -> list[tuple[str, Column]]:
    """The eleven rules that depend on the row alone, in rule order."""
    signal = F.col("signal_strength")
    volume = F.col("data_volume_mb")
    return [
        ("invalid_file_name", ~F.col("_file_name_valid")),
        ("corrupt_csv_record", F.col("_corrupt_record").isNotNull()),
        ("tower_id_null", F.col("tower_id").isNull()),
        ("tower_id_non_positive", F.col("tower_id") <= 0),
        (
            "region_null_or_blank",
            F.col("region_trimmed").isNull() | (F.length("region_trimmed") == 0),
        ),
        ("timestamp_null", F.col("timestamp").isNull()),
        ("timestamp_unparseable", F.col("event_timestamp_utc").isNull()),
        ("signal_strength_null", signal.isNull()),
        (
            "signal_strength_out_of_range",
            F.isnan(signal) | (signal < settings.signal_min) | (signal > settings.signal_max),
        ),
        ("data_volume_mb_null", volume.isNull()),
        ("data_volume_mb_negative", volume < 0),
    ]


def duplicate_predicate() -> Column:
    return F.coalesce(F.col(DUPLICATE_COUNT) > 1, F.lit(False))


def warning_predicate() -> Column:
    return F.col("event_date") != F.col("_file_date")


def _fires(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def duplicate_keys(df: DataFrame, run_column: str = RUN_COLUMN) -> DataFrame:
    """Keys occurring more than once within a run, with their row count.

    Keys are dealt out before they are counted: nearly all are different, so a
    task that counted them where they are read would hold every key of its
    file.  A key with very many rows is only counted, which takes no memory.
    """
    keys = (run_column, *KEY_COLUMNS)
    return (
        dealt_out(df.select(*keys), *keys).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(DUPLICATE_COUNT))
        .where(F.col(DUPLICATE_COUNT) > 1)
    )


def with_duplicate_counts(df: DataFrame, run_column: str = RUN_COLUMN, repeated: DataFrame | None = None) -> DataFrame:
    """Attach each row's key count within its run (NULL when the key is unique).

    The repeated-key set is normally tiny, so adaptive execution broadcasts it
    at run time and the row side is never shuffled; when it is large the join
    falls back to a sort-merge join whose hot keys adaptive skew handling splits.
    NULL key parts compare equal.  ``repeated`` has the result of
    :func:`duplicate_keys` where it is stored already: Spark then knows its size
    beforehand and never shuffles the rows for a small one.
    """
    cols = [run_column, *KEY_COLUMNS]
    dups = (duplicate_keys(df, run_column) if repeated is None else repeated).select(
        *[F.col(c).alias(f"_dup_{c}") for c in cols], DUPLICATE_COUNT
    )
    cond = [df[c].eqNullSafe(dups[f"_dup_{c}"]) for c in cols]
    return df.join(dups, cond, "left").drop(*[f"_dup_{c}" for c in cols])


def _rules(settings: QualitySettings) -> list[tuple[str, Column]]:
    """The built-in rules in order, then those of the deployment."""
    rules = local_rule_predicates(settings)
    if settings.check_duplicates:
        rules.append(("duplicate_business_key", duplicate_predicate()))
    return rules + _caller_rules(settings)


def _caller_rules(settings: QualitySettings) -> list[tuple[str, Column]]:
    return [(code, F.expr(condition)) for code, condition in settings.extra_rules]


def fails_alone(settings: QualitySettings | None = None) -> Column:
    """True where any rule fires that depends on the row alone, so all but the one on repeated keys."""
    settings = settings or QualitySettings()
    return reduce(or_, [_fires(rule) for _, rule in local_rule_predicates(settings) + _caller_rules(settings)])


def with_flags(df: DataFrame, settings: QualitySettings | None = None) -> DataFrame:
    """Add ``_valid`` (no hard rule fires) and ``_warns`` (the warning fires) as booleans."""
    settings = settings or QualitySettings()
    any_error = reduce(or_, [_fires(rule) for _, rule in _rules(settings)])
    return df.withColumns({"_valid": ~any_error, "_warns": _fires(warning_predicate())})


def with_verdicts(df: DataFrame, settings: QualitySettings | None = None) -> DataFrame:
    """Add ``_quality_errors``, ``_quality_warnings`` and ``_quality_status`` (and the flags)."""
    settings = settings or QualitySettings()
    flagged = with_flags(df, settings)
    return flagged.withColumns(
        {
            "_quality_errors": codes_where(_rules(settings)),
            "_quality_warnings": codes_where([(WARNING_CODE, warning_predicate())]),
            "_quality_status": F.when(~F.col("_valid"), F.lit(INVALID))
            .when(F.col("_warns"), F.lit(VALID_WITH_WARNING))
            .otherwise(F.lit(VALID)),
        }
    )


def flagged_rows(raw: DataFrame, settings: QualitySettings | None = None) -> DataFrame:
    """Raw rows with event times, duplicate counts and the ``_valid``/``_warns`` flags only."""
    settings = settings or QualitySettings()
    return with_flags(_with_duplicates(normalize_event_time(raw), settings), settings)


def _with_duplicates(df: DataFrame, settings: QualitySettings, repeated: DataFrame | None = None) -> DataFrame:
    if settings.check_duplicates:
        return with_duplicate_counts(df, repeated=repeated)
    return df.withColumn(DUPLICATE_COUNT, F.lit(None).cast("long"))


def silver_candidate(
    raw: DataFrame, settings: QualitySettings | None = None, repeated: DataFrame | None = None
) -> DataFrame:
    """Validated candidate rows: raw columns plus event times, verdict lists and status.

    ``repeated`` has the keys repeated within a run where they are stored already (see :func:`with_duplicate_counts`).
    """
    settings = settings or QualitySettings()
    return with_verdicts(_with_duplicates(normalize_event_time(raw), settings, repeated), settings)


def rejected(candidate: DataFrame) -> DataFrame:
    """Rows failing any hard rule."""
    return candidate.where(~F.col("_valid"))


def accepted(candidate: DataFrame) -> DataFrame:
    """Rows passing every hard rule; warning-only rows stay accepted."""
    return candidate.where(F.col("_valid"))


def split_sides(candidate: DataFrame) -> DataFrame:
    """Label every candidate row QUARANTINE or ACCEPTED."""
    return candidate.withColumn(
        "side",
        F.when(~F.col("_valid"), F.lit("QUARANTINE")).otherwise(F.lit("ACCEPTED")),
    )


def quality_summary(candidate: DataFrame, run_column: str = RUN_COLUMN) -> DataFrame:
    """Per run: input, invalid, warning and date-mismatch counts and the invalid rate.

    Works on flagged rows (:func:`flagged_rows`) as well as on full candidates.
    """
    return (
        candidate.groupBy(run_column)
        .agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(~F.col("_valid")).alias("invalid_rows"),
            F.count_if(F.col("_warns")).alias("warning_rows"),
            F.count_if(_fires(warning_predicate())).alias("date_mismatch_rows"),
        )
        .withColumn(
            "invalid_rate",
            F.coalesce(
                F.try_divide(F.col("invalid_rows").cast("double"), F.col("input_rows")), F.lit(1.0)
            ),
        )
    )


def run_summary(raw: DataFrame, settings: QualitySettings | None = None) -> DataFrame:
    """:func:`quality_summary` of raw rows, without a verdict for each row.

    Rows are counted by run and key, where repeats show, and then by run, so
    only keys and two flags are shuffled and nothing is joined.
    """
    settings = settings or QualitySettings()
    flags = _fires(warning_predicate()).alias("_warns"), fails_alone(settings).alias("_fails")
    keys = (RUN_COLUMN, *KEY_COLUMNS)
    per_key = dealt_out(normalize_event_time(raw).select(*keys, *flags), *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_fails").alias("fails"), F.count_if("_warns").alias("warns")
    )
    repeated = (F.col("n") > 1) & settings.check_duplicates
    warnings = F.sum("warns")
    return per_key.groupBy(RUN_COLUMN).agg(
        F.sum("n").alias("input_rows"), F.sum(F.when(repeated, F.col("n")).otherwise(F.col("fails"))).alias("invalid_rows"),
        warnings.alias("warning_rows"), warnings.alias("date_mismatch_rows"),
    ).withColumn("invalid_rate", F.col("invalid_rows") / F.col("input_rows"))


def quality_gate(summary: DataFrame, settings: QualitySettings | None = None) -> DataFrame:
    """Gate verdict per run.  Thresholds are inclusive; FAIL blocks Silver."""
    settings = settings or QualitySettings()
    rate = F.col("invalid_rate")
    fail = rate >= settings.failure_rate
    warn = (rate >= settings.warning_rate) | (F.col("warning_rows") > 0)
    return summary.withColumns(
        {
            "status": F.when(fail, "FAIL").when(warn, "WARN").otherwise("PASS"),
            "severity": F.when(fail, "ERROR").when(warn, "WARNING").otherwise("INFO"),
            "handling": F.when(fail, "block_silver").otherwise("continue"),
        }
    )


def rule_change_impact(raw: DataFrame, rules: Mapping[str, Column], settings: QualitySettings | None = None) -> DataFrame:
    """What further row rules would change for every run, before they are adopted.

    ``rules`` gives each rule's name and the condition under which it fires
    (NULL: it does not).  Returns per run ``input_rows``, the invalid rows and
    gate result now and with the rules, whether the gate changes, and how many
    rows each rule fires on, in a column of its name.
    """
    settings = settings or QualitySettings()
    fires = {name: _fires(condition) for name, condition in rules.items()}
    rows = flagged_rows(raw, settings).withColumn("_valid_new", F.col("_valid") & ~reduce(or_, fires.values(), F.lit(False)))
    counts = rows.groupBy(RUN_COLUMN).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~F.col("_valid")).alias("invalid_now"),
        F.count_if(~F.col("_valid_new")).alias("invalid_new"),
        F.count_if("_warns").alias("warning_rows"),
        *(F.count_if(fired).alias(name) for name, fired in fires.items()),
    )
    for when in ("now", "new"):
        rated = counts.withColumn("invalid_rate", F.col(f"invalid_{when}") / F.col("input_rows"))
        counts = quality_gate(rated, settings).withColumnRenamed("status", f"gate_{when}").drop("severity", "handling")
    return counts.select(
        RUN_COLUMN, "input_rows", "invalid_now", "invalid_new", *fires, "gate_now", "gate_new",
        (F.col("gate_now") != F.col("gate_new")).alias("gate_changed"),
    )


def rule_counts(candidate: DataFrame, run_column: str = RUN_COLUMN) -> DataFrame:
    """Violations per run and rule, zero counts included, with a status per rule."""
    codes = list(ERROR_CODES) + [WARNING_CODE]
    counts = candidate.groupBy(run_column).agg(
        *[
            F.count_if(F.array_contains("_quality_errors", code)).alias(code)
            for code in ERROR_CODES
        ],
        F.count_if(F.array_contains("_quality_warnings", WARNING_CODE)).alias(WARNING_CODE),
    )
    long = counts.unpivot([run_column], codes, "rule", "violations")
    return long.withColumn(
        "status",
        F.when((F.col("rule") == WARNING_CODE) & (F.col("violations") > 0), "WARN")
        .when(F.col("violations") > 0, "FAIL")
        .otherwise("PASS"),
    )


def batch_profile(
    raw: DataFrame, settings: QualitySettings | None = None, run_column: str = RUN_COLUMN
) -> DataFrame:
    """Per run: rows, distinct regions and towers, NULLs, duplicate rows, range violations.

    Rows are dealt out by run and key and counted there, then by run, so no task
    ever holds a whole run, or the keys of a whole file.
    """
    settings = settings or QualitySettings()
    signal = F.col("signal_strength")
    per_key = (
        raw.withColumn("region_trimmed", trim_spaces("region"))
        .select(run_column, *KEY_COLUMNS, "signal_strength", "data_volume_mb")
        .transform(dealt_out, run_column, *KEY_COLUMNS)
        .groupBy(run_column, *KEY_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(signal.isNull()).alias("null_signal"),
            F.count_if(F.col("data_volume_mb").isNull()).alias("null_volume"),
            F.count_if(
                signal.isNotNull()
                & (F.isnan(signal) | (signal < settings.signal_min) | (signal > settings.signal_max))
            ).alias("signal_out_of_range"),
            F.count_if(F.col("data_volume_mb") < 0).alias("negative_volume"),
        )
    )
    n = F.col("n")
    return per_key.groupBy(run_column).agg(
        F.sum(n).alias("rows"),
        F.count_distinct("region_trimmed").alias("distinct_regions"),
        F.count_distinct("tower_id").alias("distinct_towers"),
        F.sum(F.when(F.col("tower_id").isNull(), n).otherwise(0)).alias("null_tower_id"),
        F.sum(F.when(F.col("region_trimmed").isNull(), n).otherwise(0)).alias("null_region"),
        F.sum(F.when(F.col("timestamp").isNull(), n).otherwise(0)).alias("null_timestamp"),
        F.sum("null_signal").alias("null_signal"),
        F.sum("null_volume").alias("null_volume"),
        F.sum(F.when(n > 1, n).otherwise(0)).alias("duplicate_rows"),
        F.sum("signal_out_of_range").alias("signal_out_of_range"),
        F.sum("negative_volume").alias("negative_volume"),
    )


def duplicates_in_run(raw: DataFrame, run_column: str = RUN_COLUMN) -> DataFrame:
    """Keys occurring more than once within a run, with the number of rows."""
    return (
        raw.withColumn("region_trimmed", trim_spaces("region"))
        .transform(lambda df: duplicate_keys(df, run_column))
        .select(
            run_column,
            F.col("region_trimmed").alias("region"),
            "tower_id",
            "timestamp",
            F.col(DUPLICATE_COUNT).alias("key_count"),
        )
    )


def rejects_by_source(candidate: DataFrame, run_column: str = RUN_COLUMN) -> DataFrame:
    """Rejected rows per source file and failed rule, with the run that read the file.

    A row failing several rules counts once under each.  The error lists are
    exploded only for rejected rows, and the counts combine map-side.
    """
    return (
        candidate.where(~F.col("_valid"))
        .select("_source_file", run_column, F.explode("_quality_errors").alias("rule"))
        .groupBy("_source_file", run_column, "rule")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
