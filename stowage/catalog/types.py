"""Table column types and their mapping to Spark types.

Tables have one integer and one floating-point type, and store maps as arrays of key-value
structs. JSON, GEOGRAPHY and TIME have no native Spark type, so they are annotated in the field
metadata. JSON and GEOGRAPHY are stored as strings, and TIME as microseconds since midnight.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    UserDefinedType,
    VarcharType,
)

from stowage.errors import InvalidOption, UnsupportedType
from stowage.options import Options

SQL_TYPE_KEY = "sqlType"
MAX_LENGTH_KEY = "maxLength"
DESCRIPTION_KEYS = ("description", "comment")
MAX_NESTING = 15
MAX_DECIMAL_DIGITS = 38

WIDE_DECIMAL_HINT = (
    f"Spark's decimals hold {MAX_DECIMAL_DIGITS} digits. If the values fit, declare a narrower "
    "precision and scale, or set bigNumericDefaultPrecision and bigNumericDefaultScale"
)

# Default precision and scale for each decimal type when a column declares neither.
_DECIMAL_DEFAULTS = {"NUMERIC": (38, 9), "BIGNUMERIC": (76, 38)}

# Non-decimal scalar types by SQL type name, including legacy aliases.
SCALAR_TYPES = {
    "BOOL": BooleanType(),
    "BOOLEAN": BooleanType(),
    "INT64": LongType(),
    "INTEGER": LongType(),
    "FLOAT64": DoubleType(),
    "FLOAT": DoubleType(),
    "STRING": StringType(),
    "BYTES": BinaryType(),
    "DATE": DateType(),
    "TIME": LongType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampType(),
    "JSON": StringType(),
    "GEOGRAPHY": StringType(),
}
_ANNOTATED_TYPES = ("TIME", "JSON", "GEOGRAPHY")

SchemaSpec = StructType | str | Sequence[Mapping]


def parse_schema(schema_spec: SchemaSpec, options: Options = Options()) -> StructType:
    """Build a Spark schema from a StructType, a DDL string or a list of field declarations.

    A declaration has ``name`` and ``type`` and may have ``mode`` (NULLABLE, REQUIRED or
    REPEATED), ``description``, ``precision``, ``scale``, ``maxLength`` and, for a struct,
    ``fields``.
    """
    if isinstance(schema_spec, StructType):
        return schema_spec
    if isinstance(schema_spec, str):
        return StructType.fromDDL(schema_spec)
    return StructType([_parse_field(field, options) for field in schema_spec])


def _parse_field(field: Mapping, options: Options) -> StructField:
    if not {"name", "type"} <= field.keys():
        raise InvalidOption(f"A column needs a name and a type, unlike {dict(field)}")
    name = field["name"]
    sql_type = field["type"].upper()
    mode = field.get("mode", "NULLABLE").upper()
    if mode not in ("NULLABLE", "REQUIRED", "REPEATED"):
        raise UnsupportedType(f"Column {name} has the unknown mode {mode}")
    if sql_type in ("STRUCT", "RECORD"):
        data_type = parse_schema(field["fields"], options)
    elif sql_type in _DECIMAL_DEFAULTS:
        data_type = _parse_decimal_type(field, options)
    elif sql_type in SCALAR_TYPES:
        data_type = SCALAR_TYPES[sql_type]
    else:
        raise UnsupportedType(f"Column {name} has the unsupported type {sql_type}")

    metadata = (
        _description_metadata(field["description"]) if "description" in field else {}
    )
    if sql_type in _ANNOTATED_TYPES:
        metadata[SQL_TYPE_KEY] = sql_type
    if MAX_LENGTH_KEY in field:
        metadata[MAX_LENGTH_KEY] = int(field[MAX_LENGTH_KEY])
    data_type = ArrayType(data_type) if mode == "REPEATED" else data_type
    return StructField(name, data_type, mode != "REQUIRED", metadata)


def _parse_decimal_type(field: Mapping, options: Options) -> DecimalType:
    """Parse a decimal type. An omitted precision or scale keeps the default integer digit count."""
    sql_type = field["type"].upper()
    precision, scale = _DECIMAL_DEFAULTS[sql_type]
    if sql_type == "BIGNUMERIC":
        precision = options.big_numeric_default_precision or precision
        if options.big_numeric_default_scale is not None:
            scale = options.big_numeric_default_scale
    integer_digits = precision - scale
    scale = int(
        field.get(
            "scale", max(0, int(field.get("precision", precision)) - integer_digits)
        )
    )
    precision = int(field.get("precision", integer_digits + scale))
    error_prefix = f"Column {field['name']} is {sql_type}({precision},{scale})"
    if precision > MAX_DECIMAL_DIGITS:
        raise UnsupportedType(f"{error_prefix}. {WIDE_DECIMAL_HINT}")
    if not 0 <= scale <= precision:
        raise UnsupportedType(
            f"{error_prefix}, but a scale must lie between 0 and the precision"
        )
    return DecimalType(precision, scale)


def to_storage_schema(schema: StructType) -> StructType:
    """Convert a DataFrame schema to the storage schema of a table created from it."""
    return _map_fields(
        schema, lambda field: _to_storage_type(field.dataType, field.name, depth=1)
    )


def _to_storage_type(data_type: DataType, column: str, depth: int) -> DataType:
    match data_type:
        case IntegralType():
            return LongType()
        case FloatType():
            return DoubleType()
        case StringType() | CharType() | VarcharType():
            return StringType()
        case ArrayType():
            return ArrayType(_to_storage_type(data_type.elementType, column, depth))
        case MapType():
            return _to_storage_type(map_entries_type(data_type), column, depth)
        case StructType() if depth >= MAX_NESTING:
            raise UnsupportedType(
                f"Column {column} is nested more than {MAX_NESTING} levels deep"
            )
        case StructType():
            return _map_fields(
                data_type, lambda f: _to_storage_type(f.dataType, column, depth + 1)
            )
        case DecimalType() | UserDefinedType():
            return data_type
        case _ if data_type in SCALAR_TYPES.values():
            return data_type
    raise UnsupportedType(
        f"Column {column} has the unsupported type {data_type.simpleString()}"
    )


def map_entries_type(map_type: MapType) -> ArrayType:
    """Convert a map type to an array of structs with a non-nullable key and a nullable value."""
    entry = (
        StructType()
        .add("key", map_type.keyType, False)
        .add("value", map_type.valueType)
    )
    return ArrayType(entry)


def restore_map_types(data_type: DataType) -> DataType:
    """Recursively convert arrays of key-value structs in ``data_type`` back to maps."""
    match data_type:
        case ArrayType(elementType=StructType() as entry) if _is_map_entry(entry):
            return MapType(
                entry["key"].dataType, restore_map_types(entry["value"].dataType)
            )
        case ArrayType():
            return ArrayType(
                restore_map_types(data_type.elementType), data_type.containsNull
            )
        case StructType():
            return _map_fields(
                data_type, lambda field: restore_map_types(field.dataType)
            )
    return data_type


def _is_map_entry(struct: StructType) -> bool:
    return sorted(struct.names) == ["key", "value"]


def _map_fields(
    struct: StructType, convert_type: Callable[[StructField], DataType]
) -> StructType:
    return StructType(
        [StructField(f.name, convert_type(f), f.nullable, f.metadata) for f in struct]
    )


def find_field(struct: StructType, name: str) -> StructField | None:
    """Return the field named ``name``, or None. Matching is case-insensitive, as in Spark SQL."""
    return next((field for field in struct if field.name.lower() == name.lower()), None)


def with_required(schema: StructType, *columns: str) -> StructType:
    """Return ``schema`` with ``columns`` non-nullable, to create a table that enforces NOT NULL."""
    required = {schema[column].name for column in columns}
    return StructType(
        [
            StructField(
                f.name, f.dataType, f.nullable and f.name not in required, f.metadata
            )
            for f in schema
        ]
    )


def with_descriptions(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Add descriptions to column metadata. Tables created from the result preserve them."""
    for column, description in descriptions.items():
        df = df.withMetadata(
            column, df.schema[column].metadata | _description_metadata(description)
        )
    return df


def mark_as(df: DataFrame, column: str, sql_type: str) -> DataFrame:
    """Tag a column as JSON, GEOGRAPHY or TIME. Tables created from the result preserve the tag."""
    field = df.schema[column]
    if sql_type not in _ANNOTATED_TYPES or field.dataType != SCALAR_TYPES[sql_type]:
        raise UnsupportedType(
            f"The {field.dataType.simpleString()} {column} cannot be {sql_type}"
        )
    return df.withMetadata(column, field.metadata | {SQL_TYPE_KEY: sql_type})


def _description_metadata(description: str) -> dict:
    return dict.fromkeys(DESCRIPTION_KEYS, description)
