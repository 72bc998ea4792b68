"""Calendar arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session
time zone, which shifts times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The network's local time is India Standard Time, which has no daylight saving.
LOCAL_OFFSET = timedelta(hours=5, minutes=30)
LOCAL_OFFSET_TEXT = "+05:30"
UTC_OFFSET_TEXT = "+00:00"

_SUNDAY = 6


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: date) -> Column:
    """Convert a Python date or datetime to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def interval_literal(duration: timedelta) -> Column:
    """Convert a Python timedelta to an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def day_of(timestamp: Column | str) -> Column:
    """Return the timestamp's date, aliased as ``day``."""
    return F.to_date(timestamp).alias("day")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def days_in_month(day: Column | str) -> Column:
    return F.dayofmonth(F.last_day(day))


def is_sunday(timestamp: Column | str) -> Column:
    return F.weekday(F.to_date(timestamp)) == _SUNDAY


def open_days_in_month(first_day: Column | str) -> Column:
    """Count the days, excluding Sundays, in the month that starts on ``first_day``."""
    days = days_in_month(first_day)
    return (days - F.floor((days + F.weekday(first_day)) / 7)).cast("int")


def after_last_midnight_of_month(timestamp: Column | str) -> Column:
    """Return whether the timestamp is strictly after 00:00 on the last day of its month."""
    return _to_column(timestamp) > F.last_day(F.to_date(timestamp)).cast(
        "timestamp_ntz"
    )


def floor_minutes(timestamp: Column | str, minutes: int) -> Column:
    """Round the timestamp down to a multiple of ``minutes`` within its hour."""
    minute = F.minute(timestamp)
    since_midnight = F.make_dt_interval(
        F.lit(0), F.hour(timestamp), minute - minute % minutes
    )
    return F.to_date(timestamp).cast("timestamp_ntz") + since_midnight


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def microseconds_since(origin: datetime, timestamp: Column | str) -> Column:
    return F.call_function(
        "div",
        _to_column(timestamp) - timestamp_literal(origin),
        interval_literal(timedelta(microseconds=1)),
    )


def local_time(utc_timestamp: Column | str) -> Column:
    return _to_column(utc_timestamp) + interval_literal(LOCAL_OFFSET)


def local_day(utc_timestamp: Column | str) -> Column:
    return F.to_date(local_time(utc_timestamp))


def format_iso_timestamp(timestamp: Column | str, offset: str) -> Column:
    """Format the timestamp as ISO 8601 without fractional seconds, followed by ``offset``."""
    whole_seconds = F.substring_index(_to_column(timestamp).cast("string"), ".", 1)
    return F.concat(F.replace(whole_seconds, F.lit(" "), F.lit("T")), F.lit(offset))


def format_duration(seconds: Column | str) -> Column:
    """Format whole seconds as H:MM:SS with unbounded hours. Return null for null or negative input."""
    seconds = _to_column(seconds)
    parts = F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60
    return F.when(seconds >= 0, F.format_string("%d:%02d:%02d", *parts))
