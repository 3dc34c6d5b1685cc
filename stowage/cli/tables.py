"""Commands that read, write, describe and maintain warehouse tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame

from stowage.catalog.table import ExternalFiles, Table
from stowage.cli.arguments import (
    EXPORT,
    FORMAT,
    OPTIONS,
    Arguments,
    CommandGroup,
    argument,
    open_warehouse,
    key_value_argument,
    read_source,
    schema,
)
from stowage.operators.selection import latest_per_key
from stowage.sources.files import read_embedded_schema
from stowage.streaming.landing import stream_files

FILE_OPTIONS = key_value_argument("--file-option", "an option of Spark's file reader")

command = CommandGroup()


@command("table", "path", FORMAT, schema(), FILE_OPTIONS, OPTIONS)
def attach(arguments: Arguments) -> None:
    """Register existing files as an external table without copying them."""
    files = ExternalFiles(arguments.path, arguments.format, dict(arguments.file_option))
    warehouse = open_warehouse(arguments)
    options = dict(arguments.option)
    _print_table_version(
        warehouse.create_external_table(
            arguments.table, files, arguments.schema, **options
        )
    )


@command("source", OPTIONS, *EXPORT)
def read(arguments: Arguments) -> DataFrame:
    """Show or export a table, view or SQL query result."""
    return open_warehouse(arguments).read(arguments.source, **dict(arguments.option))


@command(
    "source",
    "table",
    argument("--mode", default="error", help="append, overwrite, ignore or error"),
    OPTIONS,
)
def write(arguments: Arguments) -> None:
    """Write a table, view or SQL query result to a target table."""
    warehouse = open_warehouse(arguments)
    source_df = read_source(warehouse, arguments.source)
    _print_table_version(
        warehouse.write(
            source_df, arguments.table, arguments.mode, **dict(arguments.option)
        )
    )


@command(
    "source",
    "table",
    argument(
        "--key", action="append", required=True, help="a key column; may be repeated"
    ),
    argument(
        "--latest-by",
        metavar="COLUMN",
        help="first keep only each key's latest source row",
    ),
    OPTIONS,
)
def merge(arguments: Arguments) -> None:
    """Upsert source rows into a table by key, replacing matched rows and inserting the rest."""
    warehouse = open_warehouse(arguments)
    source_df = read_source(warehouse, arguments.source)
    if arguments.latest_by is not None:
        source_df = latest_per_key(source_df, arguments.key, arguments.latest_by)
    _print_table_version(
        warehouse.merge(
            source_df, arguments.table, arguments.key, **dict(arguments.option)
        )
    )


@command("folder", "table", "checkpoint", FORMAT, schema(), FILE_OPTIONS, OPTIONS)
def stream(arguments: Arguments) -> None:
    """Append the files that have arrived in a folder since the last run with this checkpoint."""
    warehouse = open_warehouse(arguments)
    options = dict(arguments.option)
    files = ExternalFiles(
        arguments.folder, arguments.format, dict(arguments.file_option)
    )
    source_schema = arguments.schema or read_embedded_schema(warehouse.spark, files)
    stream_df = stream_files(warehouse.spark, files, source_schema)
    warehouse.sink(arguments.table, arguments.checkpoint, **options).catch_up(stream_df)


@command("view", "query", argument("--materialized", action="store_true"))
def create_view(arguments: Arguments) -> None:
    """Create a view from a query."""
    warehouse = open_warehouse(arguments)
    _print_table_version(
        warehouse.create_view(arguments.view, arguments.query, arguments.materialized)
    )


@command("table", "snapshot", argument("--as-of-ms", type=int))
def snapshot(arguments: Arguments) -> None:
    """Create a named snapshot of a table's current or earlier state."""
    warehouse = open_warehouse(arguments)
    _print_table_version(
        warehouse.snapshot(arguments.table, arguments.snapshot, arguments.as_of_ms)
    )


@command("table", "snapshot", *EXPORT)
def changes(arguments: Arguments) -> DataFrame:
    """Show the rows that differ between a table and a snapshot."""
    return open_warehouse(arguments).changes(arguments.table, since=arguments.snapshot)


@command("table", argument("as_of_ms", type=int))
def restore(arguments: Arguments) -> None:
    """Restore a table to its state as of a timestamp, in epoch milliseconds."""
    _print_table_version(
        open_warehouse(arguments).restore(arguments.table, arguments.as_of_ms)
    )


@command("table")
def drop(arguments: Arguments) -> None:
    """Drop a table from the catalog without deleting its files."""
    print(
        "Dropped"
        if open_warehouse(arguments).drop(arguments.table)
        else "Nothing was changed"
    )


@command(
    "table", argument("--now-ms", type=int, help="the present, in epoch milliseconds")
)
def maintain(arguments: Arguments) -> None:
    """Expire and compact a table's partitions, or refresh a materialized view."""
    warehouse = open_warehouse(arguments)
    table = warehouse.table(arguments.table)
    if table.partition_expiration_ms is not None:
        _print_table_version(
            warehouse.expire_partitions(arguments.table, arguments.now_ms)
        )
    run_maintenance = (
        warehouse.compact if table.query is None else warehouse.refresh_view
    )
    _print_table_version(run_maintenance(arguments.table))


@command(argument("since_ms", type=int), *EXPORT)
def unused_folders(arguments: Arguments) -> DataFrame:
    """List data folders that have been unreferenced since a timestamp, in epoch milliseconds."""
    return open_warehouse(arguments).unused_folders(arguments.since_ms)


@command("namespace", argument("--comment"))
def create_namespace(arguments: Arguments) -> None:
    """Create an empty namespace."""
    open_warehouse(arguments).catalog.create_namespace(
        arguments.namespace, arguments.comment
    )


@command(
    "namespace",
    argument("--cascade", action="store_true", help="drop its tables as well"),
)
def drop_namespace(arguments: Arguments) -> None:
    """Drop a namespace."""
    open_warehouse(arguments).catalog.drop_namespace(
        arguments.namespace, arguments.cascade
    )


@command()
def tables(arguments: Arguments) -> None:
    """List the tables in all namespaces."""
    catalog = open_warehouse(arguments).catalog
    for namespace in catalog.namespaces():
        for table in catalog.tables(namespace):
            print(
                f"{namespace}.{table.name.table}\t{table.kind.value}\tversion {table.version}"
            )


@command("table")
def describe(arguments: Arguments) -> DataFrame | None:
    """Show a table's schema, layout, size and partitions."""
    warehouse = open_warehouse(arguments)
    table = warehouse.table(arguments.table)
    properties = {
        "kind": table.kind.value,
        "description": table.description,
        "labels": table.labels,
        "partitioning": table.partitioning,
        "clustering": table.clustering,
        "query": table.query,
        "size": None if table.query else warehouse.statistics(arguments.table),
        "columns": table.schema.treeString(),
    }
    print("\n".join(f"{name}: {value}" for name, value in properties.items() if value))
    if table.partitioning is None:
        return None
    return warehouse.partitions(arguments.table).orderBy(
        "partition_id", ascending=False
    )


@command("table", *EXPORT)
def history(arguments: Arguments) -> DataFrame:
    """Show the latest commits to a table."""
    return (
        open_warehouse(arguments)
        .history(arguments.table)
        .orderBy("version", ascending=False)
    )


@command(argument("table", nargs="?"), *EXPORT)
def lineage(arguments: Arguments) -> DataFrame:
    """Show the input lineage of writes to one table or to all tables."""
    return open_warehouse(arguments).lineage(arguments.table)


@command(
    argument("file", type=Path),
    key_value_argument("--set", "the value of a :NAME marker"),
    OPTIONS,
)
def script(arguments: Arguments) -> None:
    """Run a SQL script of CREATE, INSERT and DROP statements against the warehouse."""
    statements = arguments.file.read_text(encoding="utf-8")
    open_warehouse(arguments).run_script(
        statements, dict(arguments.set), **dict(arguments.option)
    )


def _print_table_version(table: Table | None) -> None:
    print(f"{table.name}: version {table.version}" if table else "Nothing was changed")
