"""Column expressions shared by the operators: time, text and robust statistics."""

from metriclake.functions.codes import codes_where
from metriclake.functions.stats import lower_median, median_absolute_deviation, robust_z
from metriclake.functions.text import trim_spaces
from metriclake.functions.time import (
    MAX_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    epoch_date,
    epoch_hour,
    epoch_timestamp,
    hour_of_day,
    timestamp_at,
)

__all__ = [
    "codes_where",
    "MAX_EPOCH_SECONDS",
    "MIN_EPOCH_SECONDS",
    "epoch_date",
    "epoch_hour",
    "epoch_timestamp",
    "hour_of_day",
    "lower_median",
    "median_absolute_deviation",
    "robust_z",
    "timestamp_at",
    "trim_spaces",
]