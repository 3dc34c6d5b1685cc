"""Column expressions that validate a table's row-level constraints."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    exists,
    get,
    length,
    lit,
    map_entries,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stowage.catalog.types import MAX_LENGTH_KEY, map_entries_type, find_field
from stowage.functions.columns import top_level
from stowage.functions.nested import convert

#: An error message, and a predicate that is true for values that violate the rule.
ValidationRule = tuple[str, Callable[[Column], Column]]


def rejection_reason(source: StructType, target: StructType) -> Column:
    """Return the first validation error for a row of schema ``source``, or null if it is valid."""
    return coalesce(*rejection_reasons(source, target), lit(None).cast("string"))


def rejection_reasons(source: StructType, target: StructType) -> list[Column]:
    """Return one error message column per rule, which is null for rows that pass.

    Required fields must be non-null, strings must not exceed their declared length, and strings
    written to a TIME or DATETIME column must parse as that type.
    """
    return [
        when(is_invalid(top_level(source_field.name)), message)
        for source_field, target_field in _match_fields(source, target)
        for message, is_invalid in _field_rules(
            source_field, target_field, target_field.name
        )
    ]


def _match_fields(
    source: StructType, target: StructType
) -> list[tuple[StructField, ...]]:
    pairs = [(find_field(source, field.name), field) for field in target]
    return [
        (source_field, field)
        for source_field, field in pairs
        if source_field is not None
    ]


def _field_rules(
    source: StructField, target: StructField, path: str
) -> Iterator[ValidationRule]:
    if not target.nullable:
        is_array, expects_array = (
            isinstance(f.dataType, ArrayType) for f in (source, target)
        )
        yield (
            f"the required column {path} is null",
            lambda value: (
                get(value, 0) if is_array and not expects_array else value
            ).isNull(),
        )
    yield from _value_rules(
        source.dataType, target.dataType, target.metadata.get(MAX_LENGTH_KEY), path
    )


def _value_rules(
    source: DataType, target: DataType, max_length: int | None, path: str
) -> Iterator[ValidationRule]:
    match source, target:
        case StructType(), StructType():
            for source_field, target_field in _match_fields(source, target):
                for rule in _field_rules(
                    source_field, target_field, f"{path}.{target_field.name}"
                ):
                    yield _apply_to_struct_field(rule, source_field.name)
        case ArrayType(), ArrayType():
            rules = _value_rules(
                source.elementType, target.elementType, max_length, path
            )
            yield from (_apply_to_elements(rule, lambda value: value) for rule in rules)
        case MapType(), ArrayType():
            rules = _value_rules(
                map_entries_type(source).elementType, target.elementType, None, path
            )
            yield from (_apply_to_elements(rule, map_entries) for rule in rules)
        case ArrayType(), _:
            yield f"{path} has more than one value", lambda value: array_size(value) > 1
            rules = _value_rules(source.elementType, target, max_length, path)
            yield from (_apply_to_elements(rule, lambda value: value) for rule in rules)
        case _, ArrayType():
            yield from _value_rules(source, target.elementType, max_length, path)
        case StringType(), LongType() | TimestampNTZType():
            type_label = "time of day" if target == LongType() else "date and time"
            yield (
                f"{path} is not a valid {type_label}",
                lambda text: text.isNotNull()
                & convert(text, source, target, is_time=True).isNull(),
            )
        case _ if max_length is not None:
            yield f"{path} is longer than {max_length}", lambda value: length(
                value
            ) > max_length


def _apply_to_struct_field(rule: ValidationRule, name: str) -> ValidationRule:
    message, is_invalid = rule
    return message, lambda struct: struct.isNotNull() & is_invalid(
        struct.getField(name)
    )


def _apply_to_elements(
    rule: ValidationRule, to_array: Callable[[Column], Column]
) -> ValidationRule:
    message, is_invalid = rule
    return message, lambda value: exists(to_array(value), is_invalid)
