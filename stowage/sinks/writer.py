"""Write a DataFrame to a table in a single commit, according to the save mode."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stowage.catalog.names import TableName
from stowage.catalog.partitioning import TimePartitioning
from stowage.catalog.registry import Catalog
from stowage.catalog.table import CommitInfo, Table
from stowage.errors import (
    AlreadyExists,
    ConcurrentModification,
    InvalidOption,
    NotFound,
)
from stowage.options import WriteOptions
from stowage.plans.lineage import get_direct_inputs
from stowage.sinks.batches import PendingBatch
from stowage.sinks.definitions import evolve_table, build_table_definition
from stowage.sinks.staging import staged


class MicroBatchId(NamedTuple):
    """Identifies a streaming micro-batch so that replayed writes are idempotent."""

    stream_id: str
    number: int


def write_table(
    catalog: Catalog,
    df: DataFrame,
    name: TableName,
    options: WriteOptions,
    micro_batch: MicroBatchId | None = None,
) -> Table | None:
    """Write ``df`` and return the table's new version, or None if the write was skipped.

    An overwrite only drops the metadata references to the old data folders, so its cost depends
    only on the source, and the source may read from the same table.
    """
    if df.isStreaming:
        raise InvalidOption(f"Use write_stream to write a stream to table {name}")
    plan = _WritePlan(name, df.schema, options, micro_batch)
    planned_table = plan.applied_to(catalog.find(name))
    if planned_table is None:
        return None
    target_partition = plan.named_partition(planned_table)
    at_least_once = options.write_at_least_once and options.mode != "overwrite"
    with staged(df, options) as staged_df:
        batch = PendingBatch(
            catalog, planned_table, staged_df, target_partition, at_least_once
        )

    def get_commit_base(current: Table | None) -> Table | None:
        table = plan.applied_to(current)
        if table is None:
            return None
        if _get_layout(table) != _get_layout(planned_table):
            raise ConcurrentModification(
                f"The definition of table {name} changed during the write"
            )
        return plan.without_replaced_rows(table, set(batch.partitions))

    file_format = (
        options.intermediate_format if options.write_method == "indirect" else "parquet"
    )
    commit_info = CommitInfo(
        "write",
        options.mode,
        options.write_method,
        file_format,
        inputs=tuple(get_direct_inputs(df)),
        job_labels=options.job_labels,
    )
    return batch.commit(commit_info, get_commit_base)


@dataclass(frozen=True)
class _WritePlan:
    """The changes a write makes to a table, evaluated before the job and again at commit time."""

    name: TableName
    source: StructType
    options: WriteOptions
    micro_batch: MicroBatchId | None

    def applied_to(self, current: Table | None) -> Table | None:
        """Return the table with its post-write definition, or None if the write is skipped."""
        if current is None:
            if self.options.create_disposition == "CREATE_NEVER":
                raise NotFound(
                    f"Table {self.name} was not found, and the write may not create it"
                )
            table = build_table_definition(self.name, self.source, self.options)
        elif self.options.mode == "ignore":
            return None
        elif self.options.mode in ("error", "errorifexists"):
            raise AlreadyExists(
                f"Table {self.name} already exists; append to it or overwrite it"
            )
        else:
            table = evolve_table(current, self.source, self.options)

        if self.micro_batch is None:
            return table
        stream_id, batch_id = self.micro_batch
        if batch_id <= table.streams.get(stream_id, -1):
            return None
        return replace(table, streams={**table.streams, stream_id: batch_id})

    def named_partition(self, table: Table) -> int | None:
        if self.options.date_partition is None:
            return None
        if not isinstance(table.partitioning, TimePartitioning):
            raise InvalidOption(
                f"Table {self.name} has no time partitions for datePartition"
            )
        return table.partitioning.number_named(self.options.date_partition)

    def without_replaced_rows(self, table: Table, written_partitions: set) -> Table:
        if self.options.mode != "overwrite":
            return table
        if self.options.date_partition is not None:
            return table.without({self.named_partition(table)})
        if (
            self.options.partition_overwrite_mode == "DYNAMIC"
            and table.partitioning is not None
        ):
            # The null partition covers no time period, so a dynamic overwrite never replaces it.
            return table.without(written_partitions - {None})
        return replace(table, batches=())


def _get_layout(table: Table) -> tuple:
    return table.schema, table.partitioning, table.clustering
