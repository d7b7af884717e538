"""Strict string parsers that return null for malformed input instead of raising an error.

Spark's casts are too lenient for input validation: they accept ``NaN`` and ``1d`` as numbers and a bare year
as a timestamp. Strings must therefore match a regex before they are cast.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.clock import MICROSECOND, timestamp_literal

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_DATE_TIME = r"^([0-9]{4}|[+-][0-9]{4,6})-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit decimal integer, with optional sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def is_decimal(text: Column) -> Column:
    """Check for a decimal number of any size, with optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL)


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a finite double."""
    number = text.try_cast("double")
    return F.when(is_decimal(text) & (F.abs(number) < float("inf")), number)


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, with ``T`` or a space as the separator.

    Optional fractional seconds are truncated to microseconds. Values ending in ``Z`` or an offset are converted to UTC.
    """
    utc_ts = timestamp_literal(date(1970, 1, 1)) + F.lit(MICROSECOND) * F.unix_micros(
        text.try_cast("timestamp_ltz")
    )
    return F.when(text.rlike(_DATE_TIME + r"\z"), text.try_cast("timestamp_ntz")).when(
        text.rlike(_DATE_TIME + _ZONE + r"\z"), utc_ts
    )


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes in a path. Unlike in a query string, plus signs are preserved."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
