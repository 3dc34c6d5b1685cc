"""Table statistics and metadata: sizes, partitions, history, lineage and unused folders."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    max_by,
    transform,
)

from stowage.catalog.names import TableName
from stowage.catalog.partitioning import PARTITION_COLUMN
from stowage.catalog.registry import DATA_FOLDER, Catalog
from stowage.catalog.table import NULL_FOLDER, Table
from stowage.errors import OperationNotAllowed
from stowage.plans.inspection import scanned_bytes
from stowage.sources.files import batched_listing
from stowage.sources.scan import scan, scan_with_partition_columns

_RECORD_SCHEMA = """
    name struct<project: string, dataset: string, table: string>,
    version long,
    commit_time_ms long,
    event struct<operation: string, save_mode: string, write_method: string, format: string,
                 row_count: long, byte_count: long, file_count: long, inputs: array<string>,
                 job_labels: map<string, string>>,
    batches array<struct<folder: string, partitions: array<long>>>,
    added array<struct<folder: string, partitions: array<long>>>,
    removed array<struct<folder: string, partitions: array<long>>>
"""


class Statistics(NamedTuple):
    row_count: int
    size_bytes: int


def statistics(catalog: Catalog, table: Table) -> Statistics:
    """Return the exact row count and size in bytes, without reading any column data.

    Counts come from table metadata, falling back to file footers for partially referenced batches
    and external files.
    """
    require_materialized(table)
    full_batches = [batch for batch in table.batches if batch.is_whole]
    row_count = sum(b.row_count for b in full_batches)
    size = sum(b.byte_count for b in full_batches)
    uncounted = replace(
        table, batches=tuple(b for b in table.batches if not b.is_whole)
    )
    if uncounted.batches or uncounted.files:
        uncounted_df = scan(catalog, uncounted)
        row_count = row_count + uncounted_df.count()
        size = size + scanned_bytes(uncounted_df)
    return Statistics(row_count, size)


def footprint(catalog: Catalog, table: Table) -> Statistics:
    """Return the row count and size of all files written to the table, referenced or not."""
    folder = f"{catalog.root}/{table.name.folder}/{DATA_FOLDER}"
    if not catalog.storage.exists(folder):
        return Statistics(0, 0)
    with batched_listing(catalog.spark):
        df = catalog.spark.read.schema(table.schema).parquet(
            folder, recursiveFileLookup=True
        )
    return Statistics(df.count(), catalog.storage.usage(folder)[0])


def summarize_partitions(
    catalog: Catalog, table: Table, *aggregates: Column
) -> DataFrame:
    """Return ``partition_id``, ``row_count`` and the given aggregates for each stored partition."""
    if table.partitioning is None:
        raise OperationNotAllowed(f"Table {table.name} is not partitioned")
    per_partition = scan_with_partition_columns(catalog, table).groupBy(
        PARTITION_COLUMN
    )
    summary_df = per_partition.agg(count("*").alias("row_count"), *aggregates)
    partition_id = table.partitioning.partition_id(col(PARTITION_COLUMN)).alias(
        "partition_id"
    )
    return summary_df.select(partition_id, "*").drop(PARTITION_COLUMN)


def history(catalog: Catalog, names: list[TableName]) -> DataFrame:
    """Return one row per commit to these tables, with its time, operation, metrics and inputs."""
    return _read_table_records(catalog, names).select(
        "name.*", "version", "commit_time_ms", "event.*"
    )


def lineage(commits_df: DataFrame) -> DataFrame:
    """Return one row per direct input of each commit returned by :func:`history`."""
    return commits_df.select(
        explode("inputs").alias("input_table"),
        concat_ws(".", "project", "dataset", "table").alias("output_table"),
        col("row_count").alias("output_rows"),
        "version",
        "commit_time_ms",
    )


def unused_folders(catalog: Catalog, since_ms: int) -> DataFrame:
    """Return the data folders that no table, snapshot or copy has referenced since ``since_ms``.

    Deleting them reclaims storage and only breaks time travel to earlier timestamps.
    """
    names = [
        name
        for project in catalog.projects()
        for name in catalog.names_ever_used(project)
    ]

    def explode_batches(column: str, in_use: Column) -> DataFrame:
        return commits_df.select(
            "name", "version", in_use.alias("in_use"), inline(column)
        )

    def format_partition_folder(partition: Column) -> Column:
        name = coalesce(partition.cast("string"), lit(NULL_FOLDER))
        return concat(lit(f"{PARTITION_COLUMN}="), name)

    # Per table, the latest commit that references a folder shows if it was used since the cutoff.
    commits_df = _read_table_records(catalog, names)
    references_df = (
        explode_batches("batches", lit(True))
        .union(explode_batches("added", lit(True)))
        .union(explode_batches("removed", col("commit_time_ms") > since_ms))
        .withColumn(
            "subfolder", explode_outer(transform("partitions", format_partition_folder))
        )
        .withColumn("folder", concat_ws("/", lit(catalog.root), "folder", "subfolder"))
    )
    usage_df = references_df.groupBy("folder", "name").agg(
        max_by("in_use", "version").alias("in_use")
    )
    folders_df = usage_df.groupBy("folder").agg(bool_or("in_use").alias("in_use"))
    return folders_df.filter(~col("in_use")).select("folder")


def _read_table_records(catalog: Catalog, names: list[TableName]) -> DataFrame:
    folders = [catalog.versions(name).folder for name in names]
    with batched_listing(catalog.spark):
        reader = catalog.spark.read.schema(_RECORD_SCHEMA)
        return reader.json(list(filter(catalog.storage.exists, folders)))


def require_materialized(table: Table) -> None:
    if table.query is not None:
        raise OperationNotAllowed(
            f"{table.name} is a view and has no stored rows of its own"
        )
