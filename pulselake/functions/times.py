"""UTC calendar arithmetic.

Spark's ``to_date``, ``date_trunc`` and ``timestamp_diff`` depend on the session time zone. These
helpers use epoch offsets instead, so a job returns the same results in every session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

NANOS_PER_MICRO = 1000


def micros(length: timedelta) -> int:
    return length // MICROSECOND


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers exactly, truncating toward zero. ``/`` would cast to double and lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` containing ``timestamp``, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / (width // SECOND))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    return F.timestamp_seconds(bucket_index.cast("long") * (width // SECOND))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(slot(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(slot(timestamp, HOUR), 24).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return time_bucket_start(F.unix_date(day), DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def dates_in_interval(start: Column | str, end: Column | str) -> Column:
    """Return the UTC dates that overlap the non-empty half-open interval ``[start, end)``."""
    return F.sequence(utc_date(start), utc_date(shift_timestamp(end, -MICROSECOND)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration, regardless of clock changes such as DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def elapsed_micros(
    start: Column | str = "start_time", end: Column | str = "end_time"
) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_minutes(
    start: Column | str = "start_time", end: Column | str = "end_time"
) -> Column:
    """Return the whole minutes from ``start`` to ``end``, truncating toward zero even for negative durations."""
    return integer_divide(elapsed_micros(start, end), micros(MINUTE))


def duration_hours(
    start: Column | str = "start_time", end: Column | str = "end_time"
) -> Column:
    """Return a point's duration in hours, first truncated to whole minutes to match the reports."""
    return elapsed_minutes(start, end) / 60


def nanos_to_timestamp(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncated to microseconds."""
    return F.timestamp_micros(integer_divide(nanos, NANOS_PER_MICRO))


def date_to_nanos(day: Column | str) -> Column:
    """Convert a date to epoch nanoseconds at UTC midnight."""
    return F.unix_micros(utc_midnight(day)) * NANOS_PER_MICRO
