"""Exact robust statistics over short arrays, and the guarded robust z-score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_MAD_SCORE = 1e12
ZERO_GAP = 1e-9
Z_SCALE = 0.6745


def _lower_middle(sorted_values: Column, n: Column) -> Column:
    # Sorted element (n + 1) div 2, counting from 1; NULL for an empty array.
    return F.when(n > 0, F.get(sorted_values, ((n - F.lit(1)) / F.lit(2)).cast("int")))


def lower_median(values: Column) -> Column:
    """Lower median of an array without NULLs; NaN sorts above all numbers.

    ``sort_array`` runs in generated code (``array_sort`` takes an
    interpreted comparator).
    """
    return _lower_middle(F.sort_array(values), F.size(values))


def absolute_deviations(values: Column, median: Column) -> Column:
    """``|x - median|`` for every element, with the median evaluated once per array.

    The median rides along in a zipped array, so the optimizer cannot inline
    its expression into the per-element lambda.
    """
    pairs = F.arrays_zip(values.alias("x"), F.array_repeat(median, F.size(values)).alias("m"))
    return F.transform(pairs, lambda p: F.abs(p["x"] - p["m"]))


def median_absolute_deviation(values: Column, median: Column) -> Column:
    """Lower median of ``|x - median|`` over an array without NULLs."""
    return lower_median(absolute_deviations(values, median))


def robust_z(value: Column, median: Column, mad: Column) -> Column:
    """``0.6745 (x - median) / MAD`` with a guarded zero MAD.

    With MAD 0, a gap of at most 1e-9 scores 0 and any other gap scores 1e12
    with the gap's sign.  With no baseline (NULL median) the score is NULL.
    """
    gap = value.cast("double") - median.cast("double")
    return (
        F.when(median.isNull(), F.lit(None).cast("double"))
        .when(mad > 0, F.lit(Z_SCALE) * gap / mad.cast("double"))
        .when(F.abs(gap) <= F.lit(ZERO_GAP), F.lit(0.0))
        .when(gap > 0, F.lit(ZERO_MAD_SCORE))
        .otherwise(F.lit(-ZERO_MAD_SCORE))
    )
