"""The Spark write job: cast, validate, repartition and write rows to a new batch directory."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from stowage.catalog.partitioning import PARTITION_COLUMN, PSEUDO_COLUMN_TYPES
from stowage.catalog.registry import DATA_FOLDER, Catalog
from stowage.catalog.table import BATCH_COLUMN, Batch, CommitInfo, Table
from stowage.catalog.types import find_field
from stowage.catalog.versions import now_ms
from stowage.errors import ConstraintViolation, StowageError
from stowage.functions.columns import RESERVED_PREFIX, top_level
from stowage.functions.nested import conform_fields, convert
from stowage.session import (
    default_setting,
    standard_timestamps,
    shuffle_partition_count,
)
from stowage.sinks.validation import rejection_reasons
from stowage.storage import ManagedPath

# Shuffle partitions per task. Over-partitioning lets AQE coalesce them into evenly sized tasks.
_COMPRESSION_RATIO = 4

# Opening files has overhead, so even a small write benefits from running in parallel.
_MIN_PARTITION_SIZE_SETTING = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "16k",
)

_REJECTION_PREFIX = "A row is refused because "
_REJECTION_ERROR_PATTERN = re.compile(
    rf"\[USER_RAISED_EXCEPTION] ({_REJECTION_PREFIX}.*?) SQLSTATE"
)
_SALT_COLUMN = f"{RESERVED_PREFIX}scatter"


class PendingBatch:
    """A batch of rows staged for ``table``, invisible to readers until committed.

    The constructor runs the write job. On failure or a constraint violation, the directory is removed.
    """

    def __init__(
        self,
        catalog: Catalog,
        table: Table,
        df: DataFrame,
        target_partition: int | None = None,
        at_least_once: bool = False,
    ):
        self._catalog = catalog
        self._table = table
        data_dir = f"{catalog.root}/{table.name.folder}/{DATA_FOLDER}"
        self._folder = ManagedPath(catalog.storage, data_dir, prefix=f"{BATCH_COLUMN}=")
        try:
            prepared_df = _prepare_rows(df, table, target_partition)
            options = catalog.storage.parquet_options | _committer_options(
                at_least_once
            )
            self.row_count = _write_rows(prepared_df, table, self._folder.path, options)
            self.byte_count, self.file_count = catalog.storage.usage(self._folder.path)
            self._entries = self._folder.entries() if table.partitioning else {}
            self.partitions = Batch.partitions_among(self._entries)
        except BaseException:
            self._folder.remove()
            raise
        if not self.row_count:
            self._folder.remove()
            self.byte_count = self.file_count = 0

    def commit(
        self,
        commit_info: CommitInfo,
        resolve_base: Callable[[Table | None], Table | None],
    ) -> Table | None:
        """Commit ``resolve_base(current version)`` plus this batch as the table's next version.

        If ``resolve_base`` raises a StowageError or returns None, the batch is deleted without committing.
        """
        relative_path = self._folder.path.removeprefix(f"{self._catalog.root}/")
        batch = Batch(relative_path, self.partitions, self.row_count, self.byte_count)
        new_batches = (batch,) if self.row_count else ()
        commit_info = replace(
            commit_info,
            row_count=self.row_count,
            byte_count=self.byte_count,
            file_count=self.file_count,
        )

        def append_batch(current: Table | None) -> Table | None:
            base_table = resolve_base(current)
            return base_table and replace(
                base_table, batches=base_table.batches + new_batches, event=commit_info
            )

        # Clean up only on StowageError. After any other error the commit may have succeeded.
        try:
            committed = self._catalog.commit(self._table.name, append_batch)
        except StowageError:
            self._folder.remove()
            raise
        if committed is None:
            self._folder.remove()
        elif new_batches and committed.partition_expiration_ms is not None:
            owned_dirs = self._catalog.own_folders[
                committed.name, committed.partitioning
            ]
            owned_dirs |= {
                segment: self._entries[segment.folder.rpartition("/")[2]]
                for segment in batch.segments
            }
        return committed


def _prepare_rows(
    df: DataFrame, table: Table, target_partition: int | None
) -> DataFrame:
    """Conform ``df`` to the table schema and add the partition column. An invalid row fails its task."""
    columns = conform_fields(top_level, df.schema, table.schema)
    reasons = rejection_reasons(df.schema, table.schema)
    if table.partitioning is not None:
        partition_id = _partition_number(df, table, target_partition).cast("long")
        columns.append(partition_id.alias(PARTITION_COLUMN))
        if target_partition is not None:
            is_outside_partition = ~partition_id.eqNullSafe(target_partition)
            reasons.append(
                when(is_outside_partition, "it lies outside the named partition")
            )
    if reasons:
        # Validate in a projection: unlike a filter, it is never evaluated on rows the source query drops.
        reason = coalesce(*reasons)
        first_field = table.schema[0]
        raise_if_invalid = when(
            reason.isNotNull(), raise_error(concat(lit(_REJECTION_PREFIX), reason))
        )
        columns[0] = raise_if_invalid.otherwise(columns[0]).alias(
            first_field.name, metadata=first_field.metadata
        )
    return df.select(*columns)


def _partition_number(
    df: DataFrame, table: Table, target_partition: int | None
) -> Column:
    partitioning = table.partitioning
    if partitioning.field is not None:
        source_field = find_field(df.schema, partitioning.field)
        target_type = table.schema[partitioning.field].dataType
        value = (
            convert(top_level(source_field.name), source_field.dataType, target_type)
            if source_field
            else lit(None)
        )
        return partitioning.number(value.cast(target_type), target_type)
    # Ingestion-time partitioning: prefer pseudo columns, then the target partition, then the current time.
    explicit_ids = [
        partitioning.number(col(name).cast(data_type), data_type)
        for name, data_type in PSEUDO_COLUMN_TYPES.items()
        if find_field(df.schema, name)
    ]
    default_id = (
        partitioning.number_at(now_ms() * 1000)
        if target_partition is None
        else target_partition
    )
    return coalesce(*explicit_ids, lit(default_id))


def _committer_options(at_least_once: bool) -> dict[str, str]:
    """Return Hadoop FileOutputCommitter options. Version 2 moves files on task commit, version 1 on job commit."""
    return {
        "mapreduce.fileoutputcommitter.algorithm.version": (
            "2" if at_least_once else "1"
        ),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }


def _write_rows(
    prepared_df: DataFrame, table: Table, path: str, options: dict[str, str]
) -> int:
    """Write the rows and return the row count. The first invalid row fails the job."""
    # Observe after the last shuffle, where Spark counts a retried task only once.
    observation = Observation()
    spark = prepared_df.sparkSession
    df = _repartition_for_write(prepared_df, table).observe(
        observation, count("*").alias("rows")
    )
    partition_columns = [PARTITION_COLUMN] if table.partitioning else []
    if table.clustering:
        df = df.sortWithinPartitions(
            *partition_columns, *map(top_level, table.clustering)
        )

    try:
        with standard_timestamps(spark), default_setting(
            spark, *_MIN_PARTITION_SIZE_SETTING
        ):
            df.write.options(**options).partitionBy(*partition_columns).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if rejection_match := _REJECTION_ERROR_PATTERN.search(str(error)):
            raise ConstraintViolation(
                f"Nothing was written to {table.name}. {rejection_match[1]}"
            ) from None
        raise
    return observation.get["rows"]


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Repartition ``df`` to avoid small files and skew from hot keys."""
    if table.clustering:
        keys = [PARTITION_COLUMN] if table.partitioning else []
        keys += map(top_level, table.clustering)
        # The salt lets range boundaries split rows with equal clustering values. Including the
        # input partition ID in the hash allows even identical rows to be split.
        salt = xxhash64(*map(top_level, table.schema.names), spark_partition_id())
        return (
            df.withColumn(_SALT_COLUMN, salt)
            .repartitionByRange(*keys, _SALT_COLUMN)
            .drop(_SALT_COLUMN)
        )
    if table.partitioning is None:
        return df
    # AQE splits skewed partitions across tasks and coalesces small ones.
    return df.hint(
        "rebalance",
        _COMPRESSION_RATIO * shuffle_partition_count(df.sparkSession),
        PARTITION_COLUMN,
    )
