"""Epoch-aligned periods and UTC days.

Everything is integer arithmetic on epoch microseconds, so no result depends on the session's
time zone.
"""

from datetime import timedelta
from time import time_ns

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    java_method,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    weekday,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def format_interval(span: timedelta) -> str:
    """The span as windows and triggers want it."""
    return f"{span // MILLISECOND} milliseconds"


def current_time_micros() -> int:
    """The application's own time in epoch microseconds."""
    return time_ns() // 1000


def processing_time() -> Column:
    """The time at which a row is worked on; ``current_timestamp`` is one for a whole query."""
    millis = java_method(lit("java.lang.System"), lit("currentTimeMillis"))
    return timestamp_millis(millis.cast("bigint"))


def floor_div(number: Column, divisor: int) -> Column:
    """Integer division that rounds down, exact for every bigint."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def period_index(time: Column | str, length: timedelta) -> Column:
    """How many whole periods lie between the epoch and ``time``."""
    return floor_div(unix_micros(time), to_micros(length))


def period_start(time: Column | str, length: timedelta) -> Column:
    """The start of the period that holds ``time``; a period includes its start, not its end."""
    since_epoch = unix_micros(time)
    return timestamp_micros(since_epoch - pmod(since_epoch, lit(to_micros(length))))


def add_duration(time: Column | str, span: timedelta) -> Column:
    return timestamp_micros(unix_micros(time) + to_micros(span))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    return unix_micros(later) - unix_micros(earlier)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The hour of the UTC day, 0 to 23."""
    return pmod(period_index(time, HOUR), lit(24))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return date_sub(day, weekday(day))
