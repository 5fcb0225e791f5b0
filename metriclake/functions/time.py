"""Epoch-second conversions that never raise and never depend on the session zone.

Event times arrive as epoch seconds.  Values outside years 1 to 9999 (epochs
in milliseconds, the largest long) become NULL instead of overflowing, and the
hour bucket and date are computed arithmetically in UTC, so a repeated
daylight-saving hour in the session zone cannot shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z as epoch seconds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_HOUR = 3600
_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(epoch: Column) -> Column:
    return epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_timestamp(epoch: Column | str) -> Column:
    """Timestamp of an epoch second, NULL when outside years 1-9999."""
    e = _col(epoch)
    return F.when(_in_range(e), F.timestamp_seconds(e))


def epoch_hour(epoch: Column | str) -> Column:
    """Start of the UTC hour containing an epoch second."""
    e = _col(epoch)
    return F.when(_in_range(e), F.timestamp_seconds(e - F.pmod(e, F.lit(_HOUR))))


def epoch_date(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch second."""
    e = _col(epoch)
    days = ((e - F.pmod(e, F.lit(_DAY))) / F.lit(_DAY)).cast("int")
    return F.when(_in_range(e), F.date_from_unix_date(days))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    seconds = F.unix_seconds(_col(ts))
    return (F.pmod(seconds, F.lit(_DAY)) / F.lit(_HOUR)).cast("int")


def timestamp_at(day: Column | str, seconds_after_midnight: int) -> Column:
    """UTC instant a fixed number of seconds after midnight of a date."""
    d = F.unix_date(_col(day)).cast("long")
    return F.timestamp_seconds(d * F.lit(_DAY) + F.lit(seconds_after_midnight))


def utc_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware or UTC-naive Python datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
