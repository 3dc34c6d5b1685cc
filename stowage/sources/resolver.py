"""Resolve table names, views, wildcards and SQL queries to DataFrames."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stowage.catalog.names import TableName
from stowage.catalog.partitioning import PARTITION_START
from stowage.catalog.registry import Catalog
from stowage.catalog.table import Kind, Table
from stowage.catalog.versions import now_ms
from stowage.errors import InvalidOption, NotFound
from stowage.functions.columns import top_level
from stowage.functions.nested import conform_to_schema
from stowage.operators.sets import union_by_name
from stowage.options import ReadOptions
from stowage.plans import lineage
from stowage.plans.pruning import TablePlaceholders
from stowage.sources.files import files_fingerprint
from stowage.sources.queries import run_query
from stowage.sources.scan import Scan

#: Pseudo column added to wildcard reads, holding the part of each table name matched by ``*``.
TABLE_SUFFIX = "_TABLE_SUFFIX"


class Resolver:
    """Resolves the sources of a single read, pinning each table to one version."""

    def __init__(self, catalog: Catalog, options: ReadOptions = ReadOptions()):
        self._catalog = catalog
        self._as_of_ms = options.snapshot_time_millis
        candidate_times = options.present_time_millis, self._as_of_ms, now_ms()
        #: Reference time for evaluating partition expiration.
        self.present_ms = next(
            time_ms for time_ms in candidate_times if time_ms is not None
        )
        self._find = cache(partial(catalog.find, as_of_ms=self._as_of_ms))
        self._list = cache(catalog.tables)
        self._state = cache(self._state_of)

    def table(self, table: Table, scan: Scan, with_start: bool = False) -> DataFrame:
        """Read a table's or view's unexpired rows, tagged with its name and version for lineage."""
        if table.query is None:
            df = scan(table.unexpired(self.present_ms), with_start)
        elif table.kind is Kind.VIEW:
            df = self.view(table.name, table.query, scan)
        elif (
            self.states(plan_df := self.outline(table.name, table.query))
            == table.built_from
        ):
            df = lineage.tag(
                scan(table, False), lineage.get_dependency_versions(plan_df)
            )
        else:
            # The materialized view is stale, so fall back to its query.
            df = conform_to_schema(
                self.view(table.name, table.query, scan), table.schema
            )
        return lineage.tag(df, {str(table.name): table.version})

    def states(self, df: DataFrame) -> dict[str, str]:
        """Map each table ``df`` depends on to a fingerprint that changes whenever its data does."""
        versions = lineage.get_dependency_versions(df)
        return {
            name: f"{version}{self._state(name)}" for name, version in versions.items()
        }

    def _state_of(self, name: str) -> str:
        """Fingerprint external files or expired partitions, which can change without a commit."""
        table = self._find(self._catalog.name(name))
        if table is not None and table.files is not None:
            return f" files {files_fingerprint(self._catalog.spark, table.files)}"
        expired = table and table.expired(table.partitions, self.present_ms)
        return f" less {len(expired)}" if expired else ""

    def wildcard(
        self, pattern: TableName, scan: Scan, with_start: bool = False
    ) -> DataFrame:
        """Union all tables matching ``prefix*``, excluding views and aliases."""
        if self._as_of_ms is not None:
            raise InvalidOption("A wildcard read cannot take a snapshot time")
        prefix = pattern.table.removesuffix("*")
        # The suffix is a literal per table, so Spark can prune tables excluded by a filter.
        table_dfs = [
            self.table(table, scan, with_start).withColumn(
                TABLE_SUFFIX, lit(table.name.table.removeprefix(prefix))
            )
            for table in self._list(pattern.dataset, pattern.project, prefix)
            if table.query is None and table.target is None
        ]
        if not table_dfs:
            raise NotFound(f"No table matches {pattern}")
        df = union_by_name(table_dfs)
        return df.select(*map(top_level, df.drop(TABLE_SUFFIX).columns), TABLE_SUFFIX)

    def query(self, sql: str, options: ReadOptions, scan: Scan) -> DataFrame:
        """Return a lazy DataFrame for a SQL query, reading tables with their stored types."""
        with_start = options.with_partition_start or PARTITION_START in sql.upper()

        def resolve_table(identifier: str) -> DataFrame | None:
            try:
                name = self._catalog.name(identifier, options)
            except InvalidOption:
                return None
            if name.is_wildcard:
                return self.wildcard(name, scan, with_start)
            table = self._find(name)
            return None if table is None else self.table(table, scan, with_start)

        return run_query(self._catalog.spark, sql, options, resolve_table)

    def view(self, name: TableName, sql: str, scan: Scan) -> DataFrame:
        """Resolve a view's query. Unqualified table names refer to the view's own dataset."""
        return self.query(sql, ReadOptions(name.project, name.dataset), scan)

    def outline(self, name: TableName, sql: str) -> DataFrame:
        """Resolve a view's query against placeholders. Use only for its schema and dependencies."""
        return self.view(name, sql, TablePlaceholders(self._catalog.spark).of)
