"""The entry point of the library."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stowage.catalog import versions
from stowage.catalog.registry import Catalog
from stowage.catalog.table import CommitInfo, ExternalFiles, Kind, Table
from stowage.catalog.types import SchemaSpec, parse_schema
from stowage.errors import AlreadyExists, OperationNotAllowed
from stowage.formats import require_format
from stowage.options import (
    SETTING_PREFIX,
    Options,
    ReadOptions,
    StreamOptions,
    WriteOptions,
)
from stowage.scripts import run_script
from stowage.sinks import maintenance, retention, views
from stowage.sinks.definitions import build_table_definition
from stowage.sinks.merge import merge_into
from stowage.sinks.validation import rejection_reason
from stowage.sinks.writer import write_table
from stowage.sources import metadata
from stowage.sources.changes import get_changed_rows
from stowage.sources.files import read_embedded_schema, qualify_paths
from stowage.sources.reader import Reader
from stowage.streaming.sink import TableSink

DEFAULT_PROJECT = "main"


class Warehouse:
    """Named, versioned Parquet tables under ``root``, read and written as DataFrames.

    ``project`` and ``dataset`` are the defaults for unqualified table names. Options are described
    in :mod:`stowage.options`; namespaces are managed through ``catalog``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        project: str | None = None,
        dataset: str | None = None,
    ):
        self.spark = spark
        project = project or spark.conf.get(f"{SETTING_PREFIX}project", DEFAULT_PROJECT)
        dataset = dataset or spark.conf.get(f"{SETTING_PREFIX}dataset", None)
        self.catalog = Catalog(spark, root, project, dataset)
        self._reader = Reader(self.catalog)

    # Reading

    def read(self, source: str | None = None, **options: Any) -> DataFrame:
        """Read a table, a view, all tables matching ``prefix*``, or the result of a SQL query.

        The DataFrame is pinned to the version that was current when it was created.
        """
        return self._reader.read(source, ReadOptions.parse(self.spark, options))

    def sql(self, query: str, **options: Any) -> DataFrame:
        """Return a lazy, uncached DataFrame for a SQL query over the warehouse's tables."""
        default_options = {"views_enabled": True, "cache_expiration_time_in_minutes": 0}
        return self.read(query=query, **default_options | options)

    def count(self, table: str, **options: Any) -> int:
        """Count the rows that :meth:`read` would return. Without a filter, no rows are scanned."""
        read_options = ReadOptions.parse(self.spark, options)
        return self._reader.count(self.catalog.name(table, read_options), read_options)

    def changes(self, table: str, since: str | int) -> DataFrame:
        """Return the rows whose occurrence count changed since a named snapshot or a timestamp."""
        baseline = (
            self.table(since) if isinstance(since, str) else self.table(table, since)
        )
        return get_changed_rows(self.catalog, baseline, self.table(table))

    # Writing

    def write(
        self, df: DataFrame, table: str, mode: str = "error", **options: Any
    ) -> Table | None:
        """Write ``df`` in a single commit. ``mode`` is append, overwrite, ignore or error.

        Returns the new table version, or None if the save mode caused the write to be skipped.
        """
        write_options = WriteOptions.parse(self.spark, options | {"mode": mode})
        return write_table(
            self.catalog, df, self.catalog.name(table, write_options), write_options
        )

    def screen(self, df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that are valid for ``table`` and rows that would fail a write."""
        is_invalid = rejection_reason(df.schema, self.table(table).schema).isNotNull()
        return df.filter(~is_invalid), df.filter(is_invalid)

    def merge(
        self, df: DataFrame, table: str, keys: Sequence[str], **options: Any
    ) -> Table:
        """Upsert ``df`` into ``table``: replace rows that match on ``keys`` and insert the rest."""
        write_options = WriteOptions.parse(self.spark, options)
        target = self.catalog.get(self.catalog.name(table, write_options))
        return merge_into(self.catalog, df, target, keys, write_options)

    def write_stream(
        self,
        stream_df: DataFrame,
        table: str,
        checkpoint: str | None = None,
        output_mode: str = "append",
        **options: Any,
    ) -> DataStreamWriter:
        """Return an exactly-once writer for ``table``. The caller sets a trigger and starts it."""
        return self.sink(table, checkpoint, output_mode, **options).writer(stream_df)

    def sink(
        self,
        table: str,
        checkpoint: str | None,
        output_mode: str = "append",
        **options: Any,
    ) -> TableSink:
        """Return the sink used by :meth:`write_stream`, to call from a custom ``foreachBatch``."""
        stream_options = StreamOptions.parse(self.spark, options)
        name = self.catalog.name(table, stream_options)
        return TableSink(self.catalog, name, checkpoint, output_mode, stream_options)

    def run_script(
        self, script: str, values: Mapping[str, str] | None = None, **options: Any
    ) -> None:
        """Run CREATE, INSERT and DROP statements on the warehouse, stopping at the first failure.

        Each statement ends with a semicolon and is committed separately. ``values`` are bound to
        the script's ``:name`` parameters and are always quoted; use ``IDENTIFIER(:name)`` to bind
        an identifier. Options apply to every write.
        """
        run_script(self, script, values or {}, options)

    # DDL

    def create_table(self, table: str, schema: SchemaSpec, **options: Any) -> Table:
        """Create an empty table. Accepts the same layout options as :meth:`write`."""
        write_options = WriteOptions.parse(self.spark, options)
        name = self.catalog.name(table, write_options)
        return self.catalog.create(
            build_table_definition(
                name, parse_schema(schema, write_options), write_options
            )
        )

    def create_external_table(
        self,
        table: str,
        files: ExternalFiles | str,
        schema: SchemaSpec | None = None,
        **options: Any,
    ) -> Table:
        """Name files without copying them. CSV and JSON files need a declared schema."""
        parsed_options = Options.parse(self.spark, options)
        files = qualify_paths(
            self.spark, ExternalFiles(files) if isinstance(files, str) else files
        )
        require_format(self.spark, files.format)
        schema = (
            read_embedded_schema(self.spark, files)
            if schema is None
            else parse_schema(schema, parsed_options)
        )
        name = self.catalog.name(table, parsed_options)
        return self.catalog.create(Table(name, schema, Kind.EXTERNAL, files=files))

    def create_alias(self, alias: str, table: str) -> Table:
        """Create a read/write alias for a table. Dropping the alias does not drop the table."""
        target = self.table(table)
        commit_info = CommitInfo("create", inputs=(str(target.name),))
        name = self.catalog.name(alias)
        alias_table = Table(
            name, target.schema, Kind.ALIAS, target=target.name, event=commit_info
        )
        return self.catalog.create(alias_table)

    def create_view(self, view: str, query: str, materialized: bool = False) -> Table:
        """Create a view. A materialized view stores its result and serves it until it is stale."""
        name = self.catalog.name(view)
        if self.catalog.find(name):
            raise AlreadyExists(f"Table {name} already exists")
        if materialized:
            return views.materialize_view(self.catalog, name, query, previous=None)
        return views.define_view(self.catalog, name, query)

    def refresh_view(self, view: str) -> Table:
        """Recompute a materialized view and store the result."""
        current = self.table(view)
        if current.kind is not Kind.MATERIALIZED_VIEW:
            raise OperationNotAllowed(f"{current.name} is not a materialized view")
        return views.materialize_view(
            self.catalog, current.name, current.query, previous=current
        )

    def snapshot(self, table: str, snapshot: str, as_of_ms: int | None = None) -> Table:
        """Create a named, read-only snapshot of a table's current or earlier version."""
        source = self.table(table, as_of_ms)
        name = self.catalog.name(snapshot)
        return maintenance.copy_table(self.catalog, source, name, Kind.SNAPSHOT)

    def copy(self, table: str, target: str, as_of_ms: int | None = None) -> Table:
        """Create an independent table as a zero-copy clone of a table or snapshot."""
        source = self.table(table, as_of_ms)
        name = self.catalog.name(target)
        return maintenance.copy_table(self.catalog, source, name, Kind.TABLE)

    def drop(self, table: str) -> bool:
        """Drop a table from the catalog and return whether it existed. No files are deleted."""
        return self.catalog.drop(self.catalog.name(table))

    # Maintenance

    def expire_partitions(self, table: str, now_ms: int | None = None) -> Table | None:
        """Permanently drop expired partitions. Reads already exclude them."""
        now_ms = versions.now_ms() if now_ms is None else now_ms
        return retention.expire_partitions(self.catalog, self.table(table).name, now_ms)

    def free_expired(self, table: str | None = None, now_ms: int | None = None) -> int:
        """Delete expired query results and a table's expired partitions. Return the bytes freed.

        Only data written by this instance is deleted, and never data referenced by a snapshot or
        copy. Time travel reads may fail afterwards. :meth:`unused_folders` lists the remaining
        unused data.
        """
        now_ms = versions.now_ms() if now_ms is None else now_ms
        freed_bytes = (
            retention.free_expired(self.catalog, self.table(table), now_ms)
            if table
            else 0
        )
        return freed_bytes + self._reader.kept.free_expired()

    def compact(self, table: str, small_bytes: int = 2**27) -> Table | None:
        """Compact the small files left by writes of less than ``small_bytes`` per partition."""
        return maintenance.compact(self.catalog, self.table(table), small_bytes)

    def restore(self, table: str, as_of_ms: int) -> Table:
        """Restore a table to an earlier version, even after it was dropped. No data is moved."""
        return maintenance.restore(self.catalog, self.table(table, as_of_ms))

    def unused_folders(self, since_ms: int) -> DataFrame:
        """List the data directories unreferenced since ``since_ms``, for external cleanup."""
        return metadata.unused_folders(self.catalog, since_ms)

    # Metadata

    def exists(self, table: str) -> bool:
        return self.catalog.find(self.catalog.name(table)) is not None

    def table(self, table: str, as_of_ms: int | None = None) -> Table:
        """Return a table's current definition, or its definition as of ``as_of_ms``."""
        return self.catalog.get(self.catalog.name(table), as_of_ms)

    def statistics(self, table: str) -> metadata.Statistics:
        """Return the exact count and stored size of unexpired rows without reading any columns."""
        return metadata.statistics(
            self.catalog, self.table(table).unexpired(versions.now_ms())
        )

    def footprint(self, table: str) -> metadata.Statistics:
        """Return the row count and size of all table files, including replaced and expired ones."""
        return metadata.footprint(self.catalog, self.table(table))

    def partitions(self, table: str, *aggregates: Column) -> DataFrame:
        """Return one row per stored partition, with its row count and any extra ``aggregates``."""
        return metadata.summarize_partitions(
            self.catalog, self.table(table), *aggregates
        )

    def history(self, table: str | None = None) -> DataFrame:
        """Return one row per commit to ``table``, or to any table in the project if omitted."""
        table_names = (
            [self.catalog.name(table)] if table else self.catalog.names_ever_used()
        )
        return metadata.history(self.catalog, table_names)

    def lineage(self, table: str | None = None) -> DataFrame:
        """Return one row per direct input of each commit to ``table``, or any table if omitted."""
        return metadata.lineage(self.history(table))
