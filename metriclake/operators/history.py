"""Several states of Silver from one pass over the raw history, and what changed between them.

A state is what Silver would hold if only some of the raw rows had arrived.
Repeated keys are judged among those rows alone, so a run that was stored again
later was still valid before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclake.functions.sums import steady_sum
from metriclake.operators.quality import fails_alone, key_is_valid, normalize_event_time
from metriclake.schema import KEY_COLUMNS, PROCESSED_COLUMN, RUN_COLUMN
from metriclake.session import dealt_out
from metriclake.settings import QualitySettings

MEASURES = ("data_volume_mb", "signal_strength")
ADDED, REMOVED, CHANGED = "ADDED", "REMOVED", "CHANGED"


def silver_states(raw: DataFrame, known: Mapping[str, Column], settings: QualitySettings | None = None) -> DataFrame:
    """Each key with its Silver row in several states, as one struct column per state.

    ``known`` says for each state which raw rows it has (``event_date`` may be
    used).  A struct holds ``data_volume_mb``, ``signal_strength`` and the run
    id; it is NULL where the state's Silver lacks the key.  Rows are dealt out by
    key once, however many states there are, then combined by run and by key.
    """
    settings = settings or QualitySettings()
    states = {name: f"_{name}" for name in known}
    row = F.when(~fails_alone(settings), F.struct(*MEASURES)).alias("_row")
    rows = normalize_event_time(raw).where(key_is_valid()).select(
        *KEY_COLUMNS, "event_date", RUN_COLUMN, PROCESSED_COLUMN, row, *(known[name].alias(has) for name, has in states.items())
    ).transform(dealt_out, *KEY_COLUMNS)
    row = F.when(F.col("_row").isNotNull(), F.struct(*(F.col(f"_row.{name}") for name in MEASURES), RUN_COLUMN))
    by_run = rows.groupBy(*KEY_COLUMNS, "event_date", RUN_COLUMN).agg(*(
        F.struct(
            F.count_if(F.col(has)).alias("rows"),
            F.max(F.when(F.col(has), F.col(PROCESSED_COLUMN))).alias("processed"),
            F.max_by(row, F.when(F.col(has), F.col(PROCESSED_COLUMN))).alias("row"),
        ).alias(name)
        for name, has in states.items()
    ))
    allowed = F.lit(1) if settings.check_duplicates else F.lit(None)

    def latest(name: str) -> Column:
        single = F.coalesce(F.col(f"{name}.rows") <= allowed, F.lit(True))
        version = F.when(F.col(f"{name}.rows") > 0, F.struct(f"{name}.processed", RUN_COLUMN))
        return F.max_by(F.when(single, F.col(f"{name}.row")), version).alias(name)

    return (
        by_run.groupBy(*KEY_COLUMNS, "event_date").agg(*map(latest, known)).withColumnRenamed("region_trimmed", "region")
    )


def _measures(state: str) -> Column:
    return F.struct(*(F.col(f"{state}.{name}") for name in MEASURES))


def _same(one: str, other: str) -> Column:
    """Both states have the key with equal measures (NaN equals NaN), or neither has it."""
    present = F.col(one).isNotNull()
    return (present == F.col(other).isNotNull()) & (~present | _measures(one).eqNullSafe(_measures(other)))


def silver_changes(raw: DataFrame, before: Column, after: Column) -> DataFrame:
    """Keys whose Silver measures differ between the rows known ``before`` and ``after``.

    ``change_type`` is ADDED, REMOVED or CHANGED.  A key sent again with equal
    measures is not a change.
    """
    states = silver_states(raw, {"before": before, "after": after}).where(~_same("before", "after"))
    kind = F.when(F.col("before").isNull(), ADDED).when(F.col("after").isNull(), REMOVED).otherwise(CHANGED)
    names = (("volume", "data_volume_mb"), ("signal", "signal_strength"), ("run_id", RUN_COLUMN))
    return states.select(
        "region", "tower_id", "timestamp", "event_date", kind.alias("change_type"),
        *(F.col(f"{state}.{column}").alias(f"{state}_{name}") for name, column in names for state in ("before", "after")),
    )


def settling(raw: DataFrame, days: Sequence[int]) -> DataFrame:
    """Per event date and number of days after it: its totals as known then, and whether they were final.

    A date is settled if Silver held the same keys with the same measures as it
    does with all rows.  Dates without rows in the final state are left out.
    """
    known = {f"after_{n}": F.col("_ingestion_date") <= F.date_add("event_date", n) for n in days}
    states = silver_states(raw, {**known, "final": F.lit(True)})
    totals = states.groupBy("event_date").agg(F.count("final").alias("final_rows"), *(
        F.struct(
            F.lit(n).alias("days_after"),
            F.count(name).alias("record_count"),
            steady_sum(F.col(f"{name}.data_volume_mb")).alias("total_data_volume_mb"),
            F.bool_and(_same(name, "final")).alias("settled"),
        ).alias(name)
        for n, name in zip(days, known, strict=True)
    ))
    return totals.where("final_rows > 0").select("event_date", F.inline(F.array(*known)))
