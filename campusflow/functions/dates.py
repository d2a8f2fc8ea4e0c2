"""Date parameters and the half-open timestamp ranges built from them.

All bounds are computed once on the driver and enter the plan as
``TIMESTAMP_NTZ`` literals, so Parquet scans can push them down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_AS_OF = "2024-09-01 00:00:00"


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def midnight(value) -> dt.datetime:
    """Midnight at the start of the calendar day of ``value``."""
    day = to_date(value)
    return dt.datetime(day.year, day.month, day.day)


def ts_lit(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast(T.TimestampNTZType())


def date_lit(value) -> Column:
    return F.lit(to_date(value).isoformat()).cast(T.DateType())


def day_bounds(start_date, end_date) -> tuple[dt.datetime, dt.datetime]:
    """``[start 00:00, day after end 00:00)``; a start after the end is an error."""
    lo, hi = to_date(start_date), to_date(end_date)
    if lo > hi:
        raise ValueError(f"start_date {lo} is after end_date {hi}")
    return midnight(lo), midnight(hi + dt.timedelta(days=1))


def in_day_range(col: Column, start_date, end_date) -> Column:
    """Rows whose timestamp lies in the inclusive range of calendar days; nulls are out."""
    lo, hi = day_bounds(start_date, end_date)
    return (col >= ts_lit(lo)) & (col < ts_lit(hi))


def fractional_days(start: Column, end: Column) -> Column:
    """``end - start`` in days, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0)


EPOCH = "1970-01-01 00:00:00"


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ``, free of any time zone."""
    return F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), col)
