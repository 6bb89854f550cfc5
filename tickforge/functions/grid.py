"""Time buckets on a fixed grid since the Unix epoch.

All bucketing is integer arithmetic on epoch microseconds, so it does not
depend on the session time zone: a UTC day is always ``[k*86400s, (k+1)*86400s)``.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UNITS = {
    "microsecond": 1, "millisecond": 1000, "second": MICROS_PER_SECOND,
    "minute": MICROS_PER_MINUTE, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY,
}


def period_micros(period: str | int | dt.timedelta) -> int:
    """A period given as ``"5 minutes"``, a ``timedelta`` or microseconds."""
    if isinstance(period, dt.timedelta):
        us = period // dt.timedelta(microseconds=1)
    elif isinstance(period, int):
        us = period
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", period.lower())
        if not m or m.group(2) not in _UNITS:
            raise ValueError(f"cannot read period {period!r}")
        us = int(m.group(1)) * _UNITS[m.group(2)]
    if us <= 0:
        raise ValueError("a period must be positive")
    return us


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def bucket_start_micros(ts: Column | str, period_us: int) -> Column:
    """Epoch microseconds at the start of the grid bucket holding ``ts``."""
    us = micros(ts)
    return us - F.pmod(us, F.lit(period_us))


def bucket_start(ts: Column | str, period_us: int) -> Column:
    """Start of the grid bucket holding ``ts``, as a timestamp."""
    return F.timestamp_micros(bucket_start_micros(ts, period_us))


def bucket_end(ts: Column | str, period_us: int) -> Column:
    """End of the grid bucket holding ``ts``: the bucket's ``as_of``."""
    return F.timestamp_micros(bucket_start_micros(ts, period_us) + F.lit(period_us))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    days = (bucket_start_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_start(ts: Column | str) -> Column:
    """00:00 UTC of the instant's day, as a timestamp."""
    return bucket_start(ts, MICROS_PER_DAY)


def to_micros(value: dt.datetime) -> int:
    """Epoch microseconds of a Python datetime; naive values are read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return delta // dt.timedelta(microseconds=1)


def instant_literal(value: dt.datetime | int) -> Column:
    """A timestamp literal built from epoch microseconds (time-zone free)."""
    us = value if isinstance(value, int) else to_micros(value)
    return F.timestamp_micros(F.lit(us))
