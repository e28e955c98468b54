"""Date and time expressions that do not depend on the session time zone.

Stored timestamps are instants. Their UTC calendar date and hour are derived from epoch microseconds, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_MINUTE = 60_000_000


def as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(as_date(value))


def day_start_micros(value: str | _dt.date) -> int:
    """Epoch microseconds of 00:00 UTC on the given date."""
    return (as_date(value) - _dt.date(1970, 1, 1)).days * _US_PER_DAY


def day_start(value: str | _dt.date, days_offset: int = 0) -> Column:
    """The instant 00:00 UTC of ``value + days_offset`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(day_start_micros(value) + days_offset * _US_PER_DAY))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(us / _US_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour (0..23) of an instant."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.floor(F.pmod(us, F.lit(_US_PER_DAY)) / _US_PER_HOUR).cast("int")


def whole_minutes_between(start: str | Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (negative when start is later)."""
    s = F.unix_micros(F.col(start) if isinstance(start, str) else start)
    return ((F.unix_micros(end) - s) / _US_PER_MINUTE).cast("long")
