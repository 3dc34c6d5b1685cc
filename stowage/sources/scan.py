"""Read a table version as a plain Parquet scan over the directories it references."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from stowage.catalog.partitioning import (
    PARTITION_COLUMN,
    PARTITION_START,
    TimePartitioning,
)
from stowage.catalog.registry import Catalog
from stowage.catalog.table import BATCH_COLUMN, Table
from stowage.functions.nested import conform_to_schema
from stowage.plans.pruning import TablePlaceholders
from stowage.sources.files import batched_listing, direct_listing, read_files

#: Reads a table. The flag controls whether the partition start column is included.
Scan = Callable[[Table, bool], DataFrame]

# Above this limit, the tables are likely wildcard shards, most of which a filter will prune.
_MAX_TABLES_WITHOUT_PRUNING = 4


def build_with_pruned_scans(
    catalog: Catalog, build_df: Callable[[Scan], DataFrame]
) -> DataFrame:
    """Call ``build_df`` with a scan that lists only the tables and partitions that may be needed.

    ``build_df`` is called twice, first as a dry run, unless it reads only a few unpartitioned tables.
    """
    placeholders = TablePlaceholders(catalog.spark)
    unpruned_scans = {}

    def dry_run_scan(table: Table, with_start: bool) -> DataFrame:
        if table.name not in unpruned_scans:
            if (
                table.partitioning is not None
                or len(unpruned_scans) >= _MAX_TABLES_WITHOUT_PRUNING
            ):
                return placeholders.of(table, with_start)
            unpruned_scans[table.name] = scan(catalog, table)
        return unpruned_scans[table.name]

    def final_scan(table: Table, with_start: bool) -> DataFrame:
        if table.name in unpruned_scans:
            return unpruned_scans[table.name]
        return scan(catalog, pruned_tables[table.name], with_start)

    dry_run_df = build_df(dry_run_scan)
    if not placeholders:
        return dry_run_df
    pruned_tables = placeholders.narrowed(dry_run_df)
    return build_df(final_scan)


def scan(catalog: Catalog, table: Table, with_start: bool = False) -> DataFrame:
    """Read ``table`` with its stored types and append its pseudo columns."""
    if table.files is not None:
        return read_files(catalog.spark, table.files, table.schema)
    df = scan_with_partition_columns(catalog, table).drop(BATCH_COLUMN)
    partitioning = table.partitioning
    if partitioning is None:
        return df
    derived_columns = partitioning.pseudo_columns
    field = partitioning.field and table.schema[partitioning.field]
    if (
        field
        and field.dataType == DateType()
        and partitioning == TimePartitioning(field.name, "DAY")
    ):
        # The partition value fully determines the date, so Spark can prune on later filters and joins.
        partition_date = date_from_unix_date(PARTITION_COLUMN)
        derived_columns = {
            field.name: partition_date.alias(field.name, metadata=field.metadata)
        }
    if with_start:
        derived_columns[PARTITION_START] = partitioning.first_value(
            col(PARTITION_COLUMN)
        )
    return df.withColumns(derived_columns).drop(PARTITION_COLUMN)


def scan_with_partition_columns(catalog: Catalog, table: Table) -> DataFrame:
    """Read the stored columns, the batch column and, if partitioned, the partition number."""
    spark = catalog.spark
    partition_fields = [StructField(BATCH_COLUMN, StringType())]
    if table.partitioning is not None:
        partition_fields.append(StructField(PARTITION_COLUMN, LongType()))
    schema = StructType([*table.schema, *partition_fields])

    # A table copy shares the source's directories but writes new data under another base path.
    paths_by_base = defaultdict(list)
    for batch in table.batches:
        paths = (
            [batch.folder]
            if batch.is_whole
            else [segment.folder for segment in batch.segments]
        )
        paths_by_base[batch.folder.rpartition("/")[0]] += paths
    listing_context = direct_listing if catalog.storage.is_mounted else batched_listing
    with listing_context(spark):
        scans = [
            spark.read.schema(schema)
            .option("basePath", f"{catalog.root}/{base_path}")
            .parquet(*(f"{catalog.root}/{path}" for path in paths))
            for base_path, paths in paths_by_base.items()
        ]
    return (
        reduce(DataFrame.union, scans)
        if scans
        else conform_to_schema(spark.range(0).select(), schema)
    )
