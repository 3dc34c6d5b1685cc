"""Parse ``TYPE:value`` query parameters. Values are passed to Spark as literals, never raw SQL."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Mapping
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from stowage.errors import InvalidOption
from stowage.functions.columns import quoted
from stowage.options import ReadOptions

# Match quoted text and comments first, so that parameter markers inside them are skipped.
_QUOTED = (
    r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
)
_QUOTED_OR_PARAMETER = re.compile(rf"{_QUOTED}|@(\w+)", re.DOTALL)
_QUOTED_OR_MARKER = re.compile(
    rf"{_QUOTED}|(?i:\bIDENTIFIER)\s*\(\s*:(\w+)\s*\)|(?<![:\w]):(\w+)", re.DOTALL
)


def _parse_boolean(text: str) -> Column:
    return lit(bool(("false", "true").index(text.lower())))


def _parse_integer(text: str) -> Column:
    if not -(2**63) <= int(text) < 2**63:
        raise ValueError("out of range")
    return expr(f"{int(text)}L")


def _parse_decimal(text: str) -> Column:
    if not Decimal(text).is_finite():
        raise ValueError("not a number")
    return lit(Decimal(text))


def _parse_time(text: str) -> Column:
    since_midnight = datetime.combine(date.min, time.fromisoformat(text)) - datetime.min
    return expr(f"{since_midnight // timedelta(microseconds=1)}L")


def _parse_timestamp(text: str) -> Column:
    parsed = datetime.fromisoformat(text)
    return expr(
        f"TIMESTAMP '{parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)}'"
    )


def _json_literal(text: str) -> Column:
    json.loads(text)
    return lit(text)


# SQL literals are always formatted from the parsed value, never from the raw input.
_LITERAL_PARSERS = {
    "BOOL": _parse_boolean,
    "INT64": _parse_integer,
    "FLOAT64": lambda text: lit(float(text)),
    "NUMERIC": _parse_decimal,
    "BIGNUMERIC": _parse_decimal,
    "STRING": lit,
    "BYTES": lambda text: lit(base64.b64decode(text, validate=True)),
    "DATE": lambda text: expr(f"DATE '{date.fromisoformat(text)}'"),
    "TIME": _parse_time,
    "DATETIME": lambda text: expr(f"TIMESTAMP_NTZ '{datetime.fromisoformat(text)}'"),
    "TIMESTAMP": _parse_timestamp,
    "JSON": _json_literal,
    "GEOGRAPHY": lit,
}


def parse_parameter(parameter: str) -> Column:
    """Parse a ``TYPE:value`` parameter into a literal, splitting on the first colon only."""
    type_name, colon, text = parameter.partition(":")
    parser = _LITERAL_PARSERS.get(type_name.strip().upper())
    if not colon or parser is None:
        types = ", ".join(_LITERAL_PARSERS)
        raise InvalidOption(
            f"Parameter {parameter!r} is not TYPE:value with a type among {types}"
        )
    try:
        return parser(text)
    except (ValueError, TypeError, ArithmeticError) as error:
        raise InvalidOption(
            f"Parameter value {text!r} is not a valid {type_name}"
        ) from error


def build_sql_args(options: ReadOptions) -> dict[str, Column] | list[Column]:
    """Convert the query parameters in ``options`` to ``args`` for ``spark.sql``."""
    named = options.named_parameters
    positional = options.positional_parameters
    if named and positional:
        raise InvalidOption("A query takes named or positional parameters, not both")
    if not positional:
        if not all(re.fullmatch(r"\w+", name) for name in named):
            raise InvalidOption(
                f"Parameter names must be plain words, unlike {sorted(named)}"
            )
        return {name.lower(): parse_parameter(value) for name, value in named.items()}
    by_position = {str(position): value for position, value in positional.items()}
    expected = [str(position) for position in range(1, len(positional) + 1)]
    if set(by_position) != set(expected):
        raise InvalidOption(
            f"Positions must run from 1 without gaps, unlike {list(positional)}"
        )
    return [parse_parameter(by_position[position]) for position in expected]


def convert_parameter_markers(query: str) -> str:
    """Rewrite ``@name`` markers as Spark's ``:name``, lowercased for case-insensitive matching."""
    return _QUOTED_OR_PARAMETER.sub(
        lambda m: f":{m[1].lower()}" if m[1] else m[0], query
    )


def substitute_parameters(script: str, values: Mapping[str, str]) -> str:
    """Replace ``:name`` with a string literal and ``IDENTIFIER(:name)`` with an identifier."""

    def replace_marker(match: re.Match) -> str:
        marker = match[1] or match[2]
        if marker is None:
            return match[0]
        if marker not in values:
            raise InvalidOption(f"The script needs a value for :{marker}")
        if match[1]:
            return ".".join(map(quoted, values[marker].split(".")))
        return "'" + values[marker].replace("\\", "\\\\").replace("'", "\\'") + "'"

    return _QUOTED_OR_MARKER.sub(replace_marker, script)
