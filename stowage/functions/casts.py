"""Strict string casts that return null for malformed input and never raise.

Spark's built-in casts are lenient: they accept exponents, ``yes``, ``NaN`` and partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, when

from stowage.functions.text import full_match

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def to_integer(text: Column) -> Column:
    return _cast_if_matches(text, _INTEGER_PATTERN, "long")


def to_double(text: Column) -> Column:
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal rounded to ``scale`` places, returning null on overflow."""
    return _cast_if_matches(text, _NUMBER_PATTERN, f"decimal({precision},{scale})")


def to_boolean(text: Column) -> Column:
    return _cast_if_matches(text, "(?i)true|false", "boolean")


def to_date(text: Column) -> Column:
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def to_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS]`` as a UTC timestamp."""
    utc_text = concat(text, when(text.contains(" "), "Z").otherwise(" 00:00:00Z"))
    return when(
        full_match(text, f"{_DATE_PATTERN}( {_TIME_PATTERN})?"),
        utc_text.try_cast("timestamp"),
    )


def _cast_if_matches(text: Column, pattern: str, target_type: str) -> Column:
    return when(full_match(text, pattern), text.try_cast(target_type))
