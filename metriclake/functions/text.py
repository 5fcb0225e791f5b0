"""Text normalisation used for business keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, no-break spaces, case and Unicode form are kept, so regions that
    differ in them stay distinct keys.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c)
