"""Creation and evolution of table definitions on write."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql.types import AtomicType, StructType

from stowage.catalog.names import TableName
from stowage.catalog.partitioning import (
    PARTITION_COLUMN,
    PARTITION_START,
    PSEUDO_COLUMN_TYPES,
    TimePartitioning,
    parse_partitioning,
)
from stowage.catalog.table import BATCH_COLUMN, Kind, Table
from stowage.catalog.types import find_field, to_storage_schema
from stowage.errors import InvalidOption, OperationNotAllowed, SchemaMismatch
from stowage.functions.columns import RESERVED_PREFIX
from stowage.options import WriteOptions
from stowage.sinks.schema import evolve_schema


def build_table_definition(
    name: TableName, source_schema: StructType, options: WriteOptions
) -> Table:
    """Define an empty table for ``source_schema``, partitioned and clustered according to ``options``."""
    if name.is_wildcard:
        raise InvalidOption(f"{name} is a wildcard and cannot name a table")
    schema = _get_storage_schema(source_schema)
    partitioning = parse_partitioning(options, schema)
    table = Table(
        name,
        schema,
        partitioning=partitioning,
        clustering=_resolve_clustering_columns(schema, options),
    )
    return _with_settings(table, options)


def evolve_table(
    table: Table, source_schema: StructType, options: WriteOptions
) -> Table:
    """Return ``table`` evolved to accept ``source_schema``. Partitioning and clustering are unchanged."""
    require_writable(table)
    _require_same_layout(table, options)
    schema = evolve_schema(_get_storage_schema(source_schema), table.schema, options)
    return _with_settings(replace(table, schema=schema), options)


def _with_settings(table: Table, options: WriteOptions) -> Table:
    """Apply the metadata-only settings, which any write may change. Unspecified settings are preserved."""
    if options.partition_require_filter and table.partitioning is None:
        raise InvalidOption("Only a partitioned table can require a partition filter")
    if options.partition_expiration_ms and not isinstance(
        table.partitioning, TimePartitioning
    ):
        raise InvalidOption("Only time partitions can expire")
    settings = {
        "description": options.description,
        "labels": {**table.labels, **options.labels},
        "partition_expiration_ms": options.partition_expiration_ms,
        "require_partition_filter": options.partition_require_filter,
    }
    return replace(
        table, **{name: value for name, value in settings.items() if value is not None}
    )


def require_writable(table: Table) -> None:
    if table.kind is not Kind.TABLE:
        raise OperationNotAllowed(
            f"{table.name} is of kind {table.kind.value} and cannot be changed"
        )


def _get_storage_schema(source_schema: StructType) -> StructType:
    """Convert the source schema to storage types. Pseudo columns only assign partitions and are dropped."""
    fields = [
        f
        for f in source_schema
        if f.name.upper() not in (*PSEUDO_COLUMN_TYPES, PARTITION_START)
    ]
    if not fields:
        raise InvalidOption("A table needs at least one column")
    for name, count in Counter(field.name.lower() for field in fields).items():
        if name in (PARTITION_COLUMN, BATCH_COLUMN) or name.startswith(RESERVED_PREFIX):
            raise SchemaMismatch(
                (name,), "has a name that is reserved for the library's own use"
            )
        if count > 1:
            raise SchemaMismatch((name,), "occurs more than once in the source")
    return to_storage_schema(StructType(fields))


def _resolve_clustering_columns(
    schema: StructType, options: WriteOptions
) -> tuple[str, ...]:
    fields = {name: find_field(schema, name) for name in options.clustered_fields}
    for name, field in fields.items():
        if field is None or not isinstance(field.dataType, AtomicType):
            raise InvalidOption(
                f"Clustering needs top-level scalar columns, and {name} is not one"
            )
    return tuple(field.name for field in fields.values())


def _require_same_layout(table: Table, options: WriteOptions) -> None:
    """Validate that any partitioning and clustering options match the existing table."""
    field = options.partition_field and find_field(
        table.schema, options.partition_field
    )
    requested = {
        "field": field.name if field else options.partition_field,
        "period": options.partition_type,
        "start": options.partition_range_start,
        "end": options.partition_range_end,
        "interval": options.partition_range_interval,
    }
    for attribute, value in requested.items():
        if value is not None and value != getattr(table.partitioning, attribute, None):
            raise InvalidOption(
                f"The partition {attribute} {value} contradicts table {table.name}, "
                f"whose partitioning is {table.partitioning}"
            )
    if (
        options.clustered_fields
        and _resolve_clustering_columns(table.schema, options) != table.clustering
    ):
        raise InvalidOption(
            f"Table {table.name} is clustered by {list(table.clustering)}"
        )
