"""Conform DataFrames to a target schema, recursively matching fields by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    get,
    lit,
    map_entries,
    map_from_entries,
    raise_error,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

from stowage.catalog.types import SQL_TYPE_KEY, map_entries_type, find_field
from stowage.functions import temporal
from stowage.functions.columns import evaluate_once, top_level

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``."""
    if df.schema == schema:
        return df
    return df.select(*conform_fields(top_level, df.schema, schema))


def conform_fields(
    get_field: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    """Build one expression per ``target`` field, using null for fields missing from ``source``."""
    columns = []
    for target_field in target:
        source_field = find_field(source, target_field.name)
        if source_field is None:
            value = lit(None).cast(target_field.dataType)
        else:
            is_time = "TIME" in (
                source_field.metadata.get(SQL_TYPE_KEY),
                target_field.metadata.get(SQL_TYPE_KEY),
            )
            value = convert(
                get_field(source_field.name),
                source_field.dataType,
                target_field.dataType,
                is_time,
            )
        columns.append(value.alias(target_field.name, metadata=target_field.metadata))
    return columns


def convert(
    value: Column, source: DataType, target: DataType, is_time: bool = False
) -> Column:
    """Convert ``value`` to type ``target``. If ``is_time`` is set, integers represent TIME values.

    Narrowing an integer keeps its low-order bits. Values that need no conversion are returned
    unchanged to preserve predicate pushdown and nested schema pruning.
    """
    if source.simpleString() == target.simpleString():
        return value
    match source, target:
        case StructType(), StructType():
            fields = conform_fields(value.getField, source, target)
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(elementType=from_type), ArrayType(elementType=to_type):
            return transform(
                value, lambda element: convert(element, from_type, to_type, is_time)
            )
        case MapType(), ArrayType() | MapType():
            return convert(map_entries(value), map_entries_type(source), target)
        case ArrayType(), MapType():
            return entries_to_map(convert(value, source, map_entries_type(target)))
        case AtomicType() | StructType(), ArrayType(elementType=to_type):
            return when(
                value.isNotNull(), array(convert(value, source, to_type, is_time))
            )
        case ArrayType(elementType=from_type), AtomicType() | StructType():
            size_check = when(
                array_size(value) > 1, raise_error("A list has several values")
            )
            return convert(
                size_check.otherwise(get(value, 0)), from_type, target, is_time
            )
        case IntegralType(), IntegralType() if target in _INTEGER_BITS:
            shift = 64 - _INTEGER_BITS[target]
            return shiftright(shiftleft(value.cast("long"), shift), shift).cast(target)
        case StringType(), LongType() if is_time:
            return temporal.parse_time(value)
        case LongType(), StringType() if is_time:
            return temporal.format_time(value)
        case StringType(), TimestampNTZType():
            return temporal.parse_datetime(value)
        case TimestampNTZType(), StringType():
            return temporal.format_datetime(value)
    return value.cast(target)


def entries_to_map(entries: Column) -> Column:
    """Build a map from key-value structs, dropping null keys and keeping the last value per key."""

    def deduplicate_keys(sorted_keys: Column) -> Column:
        unique_keys = F.filter(
            sorted_keys,
            lambda item, i: item.key.isNotNull()
            & ~item.key.eqNullSafe(get(sorted_keys, i + 1).key),
        )
        return transform(unique_keys, lambda item: entries[item.position])

    indexed_keys = transform(
        entries, lambda e, i: struct(e.key.alias("key"), i.alias("position"))
    )
    return map_from_entries(evaluate_once(sort_array(indexed_keys), deduplicate_keys))
