"""Timestamp arithmetic that is independent of the session time zone.

Durations are integer microseconds, the resolution of Spark's timestamps.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The fleet's reports use standard time all year, so that every local day has 24 hours.
LOCAL_OFFSET_HOURS = -5

DEMAND_SLOTS = 48

_EPOCH_WEEKDAY = 4
_SATURDAY = 6


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, rejecting naive datetimes, which would use the host time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return lit(dt)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(time: Column | str, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period containing `time`."""
    return floor_div(unix_micros(time), period_micros)


def period_start(index: Column, period_micros: int) -> Column:
    """Return the start of the period with the given index; the inverse of `period_index`."""
    return timestamp_micros(index.cast("long") * period_micros)


def floor_time(time: Column | str, period_micros: Column | int) -> Column:
    """Round `time` down to the start of its epoch-aligned period."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def shift_time(time: Column | str, offset_micros: Column | int) -> Column:
    """Add `offset_micros` to `time`."""
    return timestamp_micros(unix_micros(time) + offset_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return micros_between(start, end) / SECOND


def utc_date(time: Column | str) -> Column:
    """Return the calendar date of `time` in UTC."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def format_utc_timestamp(time: Column | str) -> Column:
    """Format `time` as warehouse loaders expect: `2024-03-09 05:00:00.000000 UTC`."""
    # Unlike date_format, the CSV writer takes its time zone from an option instead of the session.
    options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'", "timeZone": "UTC"}
    return to_csv(struct(time), options)


def local_hour(time: Column | str) -> Column:
    """Return the local hour of the day, 0 to 23."""
    return pmod(period_index(time, HOUR) + LOCAL_OFFSET_HOURS, lit(24)).cast("int")


def local_weekday(time: Column | str) -> Column:
    """Return the local day of the week, 1 for Monday to 7 for Sunday."""
    epoch_days = period_index(shift_time(time, LOCAL_OFFSET_HOURS * HOUR), DAY)
    return (pmod(epoch_days + (_EPOCH_WEEKDAY - 1), lit(7)) + 1).cast("int")


def demand_slot(time: Column | str) -> Column:
    """Bucket local hours with similar demand: 0 to 23 on weekdays, 24 to 47 on weekends."""
    return local_hour(time) + when(local_weekday(time) >= _SATURDAY, 24).otherwise(0)
