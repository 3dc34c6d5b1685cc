"""Build a DataFrame from a table name or SQL query and the read options."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from stowage.catalog.names import TableName, is_query
from stowage.catalog.registry import Catalog
from stowage.catalog.table import Table
from stowage.catalog.types import parse_schema, find_field, restore_map_types
from stowage.errors import InvalidOption, OperationNotAllowed, SchemaMismatch
from stowage.functions.columns import top_level
from stowage.functions.nested import conform_to_schema
from stowage.operators.joins import membership_filter
from stowage.options import ReadOptions
from stowage.plans.pruning import find_partitions_for_values
from stowage.sources.metadata import statistics
from stowage.sources.queries import QueryResultCache
from stowage.sources.resolver import Resolver
from stowage.sources.scan import Scan, scan, build_with_pruned_scans


class Reader:
    """Applies read options and caches query results across reads."""

    def __init__(self, catalog: Catalog):
        self._catalog = catalog
        self.kept = QueryResultCache()

    def read(self, source: str | None, options: ReadOptions) -> DataFrame:
        if (source is None) == (options.query is None):
            raise InvalidOption(
                "A read takes either a table or query, or the query option"
            )
        if source is None or is_query(source):
            df = self._query(source or options.query, options)
        else:
            df = self._named(self._catalog.name(source, options), options)
        df = _apply_read_schema(df, options)
        return _adjust_partition_count(
            df, options.preferred_min_parallelism, options.max_parallelism
        )

    def count(self, name: TableName, options: ReadOptions) -> int:
        """Count the rows a read would return. A single table requires no partition filter here."""
        if name.is_wildcard:
            return self._named(name, options).count()
        table = self._catalog.get(name, options.snapshot_time_millis)
        if table.query is None and not options.restricts_rows:
            as_of_ms = Resolver(self._catalog, options).present_ms
            return statistics(self._catalog, table.unexpired(as_of_ms)).row_count
        return self._table(
            replace(table, require_partition_filter=False), options
        ).count()

    def _query(self, query: str, options: ReadOptions) -> DataFrame:
        _require_views_enabled(options, "a query")
        resolver = Resolver(self._catalog, options)
        df = build_with_pruned_scans(
            self._catalog, partial(resolver.query, query, options)
        )
        if options.cache_expiration_time_in_minutes:
            # Cache the unfiltered result so that reads with different filters can reuse it.
            df = self.kept.serve(query, options, df, resolver.states(df))
        return _build_row_filter(options)(df)

    def _named(self, name: TableName, options: ReadOptions) -> DataFrame:
        if not name.is_wildcard:
            return self._table(
                self._catalog.get(name, options.snapshot_time_millis), options
            )
        resolver = Resolver(self._catalog, options)
        build_df = partial(
            resolver.wildcard, name, with_start=options.with_partition_start
        )
        return self._filtered(build_df, options)

    def _table(self, table: Table, options: ReadOptions) -> DataFrame:
        if table.query is not None:
            _require_views_enabled(options, f"the view {table.name}")
        for values_df in _get_partition_filter_dfs(table, options):
            pruned_table = table.only(find_partitions_for_values(table, values_df))
            table = replace(pruned_table, require_partition_filter=False)
        resolver = Resolver(self._catalog, options)
        build_df = partial(
            resolver.table, table, with_start=options.with_partition_start
        )
        if table.query or table.require_partition_filter or options.restricts_rows:
            return self._filtered(build_df, options)
        return build_df(partial(scan, self._catalog))

    def _filtered(
        self, build_df: Callable[[Scan], DataFrame], options: ReadOptions
    ) -> DataFrame:
        row_filter = _build_row_filter(options)
        return build_with_pruned_scans(
            self._catalog, lambda scan_table: row_filter(build_df(scan_table))
        )


def _require_views_enabled(options: ReadOptions, description: str) -> None:
    if not options.views_enabled:
        raise OperationNotAllowed(
            f"Views are disabled. To read {description}, set the option viewsEnabled to true"
        )


def _get_partition_filter_dfs(
    table: Table, options: ReadOptions
) -> Iterator[DataFrame]:
    """Yield the DataFrames in ``options`` whose values are used for partition pruning."""
    if options.partitions_of is not None:
        yield options.partitions_of
    if options.matching is not None and table.partitioning is not None:
        (name,) = options.matching.columns
        field = find_field(table.schema, name)
        if field is not None and field.name == table.partitioning.field:
            yield options.matching.select(
                top_level(name).try_cast(field.dataType).alias(name)
            )


def _build_row_filter(options: ReadOptions) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that applies the ``filter`` and ``matching`` options."""
    matching_filter = (
        None if options.matching is None else membership_filter(options.matching)
    )

    def apply_filters(df: DataFrame) -> DataFrame:
        df = df if options.filter is None else df.filter(options.filter)
        return df if matching_filter is None else matching_filter(df)

    return apply_filters


def _apply_read_schema(df: DataFrame, options: ReadOptions) -> DataFrame:
    """Conform ``df`` to the user's schema, or else convert key-value arrays to maps if enabled."""
    if options.schema is None:
        return (
            conform_to_schema(df, restore_map_types(df.schema))
            if options.allow_map_type_conversion
            else df
        )
    schema = parse_schema(options.schema, options)
    for field in schema:
        if find_field(df.schema, field.name) is None:
            raise SchemaMismatch((field.name,), "is asked for but is not in the table")
    return conform_to_schema(df, schema)


def _adjust_partition_count(
    df: DataFrame, min_partitions: int | None, max_partitions: int | None
) -> DataFrame:
    """Bound the partition count. Coalescing avoids a shuffle; splitting or rebalancing needs one."""
    if min_partitions is not None:
        min_partitions = min(min_partitions, max_partitions or min_partitions)
        if (
            min_partitions == max_partitions
            or df.rdd.getNumPartitions() < min_partitions
        ):
            return df.repartition(min_partitions)
    return df if max_partitions is None else df.coalesce(max_partitions)
