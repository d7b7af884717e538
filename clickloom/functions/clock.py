"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``unix_timestamp`` and ``date_trunc`` first convert to the session time zone, which shifts timestamps near
a DST transition. These expressions measure from a fixed origin instead, so results are time zone independent.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
MICROSECOND = timedelta(microseconds=1)

# Early enough that even a lookback from the sentinel date 0001-01-01 stays after the origin.
_ORIGIN = "-9999-01-01"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _origin_timestamp() -> Column:
    return F.lit(_ORIGIN).cast("timestamp_ntz")


def timestamp_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime, or from a date at midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Build a date literal. ``lit`` fails on years before 1000, which occur in sentinel dates."""
    return F.lit(value.isoformat()).cast("date")


def interval_since_origin(timestamp: Column | str) -> Column:
    """Return the interval since the origin. Unlike a timestamp, it can be negated to reverse a sort order."""
    return _to_column(timestamp) - _origin_timestamp()


def seconds_since_origin(timestamp: Column | str) -> Column:
    """Return the seconds since the origin, truncated to an integer."""
    return interval_since_origin(timestamp).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(20,6)").cast("double")


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains a timestamp."""
    seconds = width.total_seconds()
    if seconds < 1 or seconds != int(seconds):
        raise ValueError(
            f"a time span must be a positive whole number of seconds, got {width}"
        )
    return F.call_function("div", seconds_since_origin(timestamp), F.lit(int(seconds)))


def slot_start(bucket_index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket; the inverse of ``time_bucket_index``."""
    return _origin_timestamp() + F.lit(width) * _to_column(bucket_index)


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket, such as the hour."""
    return slot_start(time_bucket_index(timestamp, width), width)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month of a timestamp or date."""
    return F.trunc(F.to_date(timestamp), "month")


def year_month(timestamp: Column | str) -> Column:
    """Return the month of a timestamp or date as a ``yyyyMM`` integer, such as 202403."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def expand_dates(dates: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Expand each date to include ``before`` preceding and ``after`` following days, within the valid date range."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
