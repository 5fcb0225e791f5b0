"""Lists of codes for the conditions that hold, in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def codes_where(pairs: Sequence[tuple[str, Column]]) -> Column:
    """Array of the codes whose condition is true, in the given order.

    A condition that is NULL does not fire.  Built by concatenating one-element
    arrays, which stays inside generated code, rather than filtering an array
    with a lambda, which is interpreted row by row.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(code))).otherwise(empty) for code, cond in pairs])
