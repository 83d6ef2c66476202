"""UTC date and timestamp expressions, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    replace,
    unix_micros,
    when,
)

DAY = timedelta(days=1)

_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)\z"
_STANDARD_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}"
)
_LENIENT_TIMESTAMP_PATTERN = rf"^(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?{_UTC_OFFSET_PATTERN}"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the session and system time zones."""
    return lit(as_utc(dt).isoformat()).cast("timestamp")


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with `Z` or a UTC offset; return null for any other text.

    Separators and seconds are optional, and a comma is accepted as the decimal separator.
    """
    extended_format = regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$70$8"
    )
    normalized = when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN),
        replace(extended_format, lit(":."), lit(":00.")),
    )
    return normalized.try_cast("timestamp")


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_to_units(unit: timedelta, microseconds: Column) -> Column:
    """Convert microseconds to whole `unit`s by exact floor division (toward negative infinity)."""
    unit_micros = lit(to_microseconds(unit))
    return call_function(
        "div", microseconds - pmod(microseconds, unit_micros), unit_micros
    )


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date as days since 1970-01-01."""
    return floor_to_units(DAY, unix_micros(timestamp)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(utc_epoch_day(timestamp))
