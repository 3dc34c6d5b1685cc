"""Schema compatibility checks and schema evolution for writes, run before any data is read."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stowage.catalog.types import DESCRIPTION_KEYS, SQL_TYPE_KEY, find_field
from stowage.errors import SchemaMismatch
from stowage.options import WriteOptions


def evolve_schema(
    source: StructType,
    target: StructType,
    options: WriteOptions,
    path: tuple[str, ...] = (),
) -> StructType:
    """Return the table schema after a write with schema ``source``, given in storage types.

    The result is ``target`` with the source's descriptions, and with fields added or made nullable
    where the options allow it. Fields are matched by name, and the source may omit nullable ones.
    Raises ``SchemaMismatch`` if the schemas are incompatible.
    """
    added = [field for field in source if find_field(target, field.name) is None]
    if added and not options.allow_field_addition:
        message = "is not in the table; set allowFieldAddition to add it"
        raise SchemaMismatch((*path, added[0].name), message)
    evolved = [
        _evolve_field(
            find_field(source, field.name), field, options, (*path, field.name)
        )
        for field in target
    ]
    return StructType(
        evolved + [StructField(f.name, f.dataType, True, f.metadata) for f in added]
    )


def _evolve_field(
    source: StructField | None,
    target: StructField,
    options: WriteOptions,
    path: tuple[str, ...],
) -> StructField:
    relaxed = options.allow_field_relaxation and (source is None or source.nullable)
    nullable = target.nullable or relaxed
    if source is None:
        if not nullable:
            raise SchemaMismatch(
                path, "is required by the table but missing from the source"
            )
        return StructField(target.name, target.dataType, True, target.metadata)
    is_time = target.metadata.get(SQL_TYPE_KEY) == "TIME"
    data_type = _evolve_type(source.dataType, target.dataType, is_time, options, path)
    descriptions = {
        key: text for key, text in source.metadata.items() if key in DESCRIPTION_KEYS
    }
    return StructField(target.name, data_type, nullable, target.metadata | descriptions)


def _evolve_type(
    source: DataType,
    target: DataType,
    is_time: bool,
    options: WriteOptions,
    path: tuple[str, ...],
) -> DataType:
    match source, target:
        case StructType(), StructType():
            return evolve_schema(source, target, options, path)
        case ArrayType(), ArrayType():
            element_type = _evolve_type(
                source.elementType, target.elementType, is_time, options, path
            )
            return ArrayType(element_type)
        case ArrayType(), _ if not options.enable_mode_check_for_schema_fields:
            return _evolve_type(source.elementType, target, is_time, options, path)
        case _, ArrayType() if not options.enable_mode_check_for_schema_fields:
            return ArrayType(
                _evolve_type(source, target.elementType, is_time, options, path)
            )
        case DecimalType(), DecimalType():
            integer_digits_fit = (
                source.precision - source.scale <= target.precision - target.scale
            )
            is_compatible = integer_digits_fit and source.scale <= target.scale
        case StringType(), LongType():
            is_compatible = is_time
        case StringType(), TimestampNTZType():
            is_compatible = True
        case _:
            is_compatible = source == target
    if not is_compatible:
        message = f"is {source.simpleString()} in the source but {target.simpleString()} in the table"
        raise SchemaMismatch(path, message)
    return target
