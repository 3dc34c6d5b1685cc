"""Date and time functions that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    floor,
    hour,
    lit,
    month,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.types import DataType, TimestampType

from stowage.functions.text import full_match

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# String formats accepted by TIME and DATETIME columns.
_TIME_PATTERN = r"([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](\.[0-9]{1,6})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def utc_timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from an ISO datetime string interpreted as UTC."""
    return lit(datetime.fromisoformat(text).replace(tzinfo=timezone.utc))


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO datetime string."""
    return lit(text).cast("timestamp_ntz")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))


def period_number(value: Column, value_type: DataType, period: str) -> Column:
    """Return a date or timestamp's offset from the epoch in HOUR, DAY, MONTH or YEAR periods."""
    is_instant = isinstance(value_type, TimestampType)
    if period == "HOUR" and is_instant:
        return floor(unix_seconds(value) / SECONDS_PER_HOUR)
    date = utc_date(value) if is_instant else value.cast("date")
    if period in ("HOUR", "DAY"):
        days = unix_date(date).cast("long")
        return days if period == "DAY" else days * 24 + hour(value)
    years = year(date).cast("long") - 1970
    return years if period == "YEAR" else years * 12 + month(date) - 1


def period_start_date(offset: Column, period: str) -> Column:
    """Return the start date of the period at ``offset`` from the epoch."""
    if period in ("HOUR", "DAY"):
        return date_from_unix_date(offset if period == "DAY" else floor(offset / 24))
    months = offset if period == "MONTH" else offset * 12
    return add_months(date_from_unix_date(lit(0)), months.cast("int"))


def period_start(offset: Column, period: str) -> Column:
    """Return the start timestamp of the period at ``offset`` from the epoch."""
    if period == "HOUR":
        return timestamp_seconds(offset * SECONDS_PER_HOUR)
    days = unix_date(period_start_date(offset, period)).cast("long")
    return timestamp_seconds(days * SECONDS_PER_DAY)


def truncate(value: Column, value_type: DataType, period: str) -> Column:
    """Truncate a date, timestamp or ``timestamp_ntz`` to ``period``, preserving its type."""
    offset = period_number(value, value_type, period)
    if isinstance(value_type, TimestampType):
        return period_start(offset, period)
    if period == "HOUR":
        return timestamp_add("HOUR", offset, timestamp_ntz_literal("1970-01-01")).cast(
            value_type
        )
    return period_start_date(offset, period).cast(value_type)


def parse_time(text: Column) -> Column:
    """Parse ``H:M:S[.ffffff]`` as microseconds since midnight, returning null if invalid."""
    timestamp_text = concat(lit("1970-01-01 "), text, lit("Z"))
    return when(
        full_match(text, _TIME_PATTERN),
        unix_micros(timestamp_text.try_cast("timestamp")),
    )


def parse_datetime(text: Column) -> Column:
    """Parse ``Y-M-D[( |T)H:M:S[.ffffff]]`` as a ``timestamp_ntz``, returning null if invalid."""
    return when(
        full_match(text, f"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?"),
        text.try_cast("timestamp_ntz"),
    )


def format_time(micros: Column) -> Column:
    """Format microseconds since midnight as ``HH:MM:SS.ffffff``, returning null if out of range."""
    valid_micros = when(micros.between(0, MICROS_PER_DAY - 1), micros)
    return _format_time_of_day(
        timestamp_add("MICROSECOND", valid_micros, timestamp_ntz_literal("1970-01-01"))
    )


def format_datetime(value: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DDTHH:MM:SS.ffffff``."""
    return concat(
        value.cast("date").cast("string"), lit("T"), _format_time_of_day(value)
    )


def _format_time_of_day(value: Column) -> Column:
    # Avoid date_format: it converts via the session time zone and shifts times in a DST gap.
    time_text = substring_index(value.cast("string"), " ", -1)
    return concat(
        time_text.substr(1, 8), lit("."), rpad(time_text.substr(10, 6), 6, "0")
    )
