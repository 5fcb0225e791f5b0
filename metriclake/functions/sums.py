"""Sums of doubles that do not depend on the order of the rows.

Adding doubles in another order gives another last digit, and over many rows a
visible difference.  Here each value is split into whole numbers that Spark
adds exactly, so the same rows always give the same sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMIT = 2.0**31  # values from here on, NaN and infinities are added as doubles
STEP = 2.0**30


def sum_parts(value: Column, name: str) -> list[Column]:
    """Aggregates that hold the sum of ``value`` in parts; add parts up with :func:`sum_of_parts`."""
    usual = F.abs(value) < LIMIT
    scaled = (value - F.floor(value)) * STEP
    parts = (
        F.when(usual, F.floor(value)),
        F.when(usual, F.floor(scaled)),
        F.when(usual, F.floor((scaled - F.floor(scaled)) * STEP)),
        F.when(~usual, value),
    )
    return [F.sum(part).alias(f"{name}_{i}") for i, part in enumerate(parts)]


def sum_of_parts(name: str) -> Column:
    """The sum over all rows of the parts that :func:`sum_parts` named ``name``."""
    return _joined([F.sum(f"{name}_{i}") for i in range(4)])


def steady_sum(value: Column) -> Column:
    """The sum of a column of doubles; NULL without values, and NaN and infinities propagate."""
    return _joined(sum_parts(value, "part"))


def _joined(parts: list[Column]) -> Column:
    whole, high, low, other = parts
    usual = whole + (high + low / STEP) / STEP
    return F.when(other.isNull(), usual).when(whole.isNull(), other).otherwise(usual + other)
