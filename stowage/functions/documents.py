"""Typed extraction of JSON fields without type coercion."""

from __future__ import annotations

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is a single complete JSON value with no trailing content."""
    wrapped, sentinel = _wrap_with_sentinel(text)
    return get_json_object(wrapped, "$[1]").eqNullSafe(sentinel)


def parse_document(text: Column) -> Column:
    """Parse a JSON string for the accessors below, which take paths such as ``$.a.b``.

    All lookups return null unless the input is exactly one valid JSON value. Spark variants do not
    support duplicate keys, so documents containing them are kept as strings and parsed per field.
    """
    wrapped, sentinel = _wrap_with_sentinel(text)
    parsed = try_parse_json(wrapped)
    is_complete = try_variant_get(parsed, "$[1]", "string") == sentinel
    is_valid = (
        get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == sentinel
    )
    return struct(
        when(is_complete, variant_get(parsed, "$[0]", "variant")).alias("variant"),
        when(parsed.isNull() & is_valid, text).alias("text"),
    )


def string_at(document: Column, path: str) -> Column:
    """Return the decoded JSON string at ``path``, or null for any other type."""
    return _get_if_type(document, path, "STRING")


def integer_at(document: Column, path: str) -> Column:
    """Return the 64-bit integer (no decimal point or exponent) at ``path``, otherwise null."""
    return _get_if_type(document, path, "BIGINT")


def length_at(document: Column, path: str) -> Column:
    """Return the length of the array at ``path``, or null for any other type."""
    return coalesce(
        array_size(try_variant_get(document["variant"], path, "array<variant>")),
        array_size(_parse_member(document, path, ArrayType(StringType()))),
    )


def _get_if_type(document: Column, path: str, expected_type: str) -> Column:
    value = coalesce(
        try_variant_get(document["variant"], path, "variant"),
        _parse_member(document, path, VariantType()),
    )
    return when(
        schema_of_variant(value) == expected_type,
        try_variant_get(value, "$", expected_type),
    )


def _parse_member(document: Column, path: str, member_type: DataType) -> Column:
    keys = path.split(".")[1:]
    schema = reduce(
        lambda acc, key: StructType().add(key, acc), keys[::-1], member_type
    )
    return reduce(
        getitem, keys, from_json(document["text"], schema, _STRICT_JSON_OPTIONS)
    )


def _wrap_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Wrap ``text`` in a JSON array, followed by a sentinel that it cannot contain. This forces
    Spark to parse the entire input instead of stopping after the first value."""
    sentinel = xxhash64(text).cast("string")
    return concat(lit("["), text, lit(","), sentinel, lit("]")), sentinel
