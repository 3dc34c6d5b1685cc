"""Upserts by merge key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from stowage.catalog.partitioning import PARTITION_COLUMN
from stowage.catalog.registry import Catalog
from stowage.catalog.table import BATCH_COLUMN, CommitInfo, Segment, Table
from stowage.catalog.types import find_field
from stowage.errors import ConcurrentModification, InvalidOption, ConstraintViolation
from stowage.functions.columns import not_null, quoted
from stowage.functions.nested import conform_to_schema
from stowage.operators.joins import skew_safe_join
from stowage.options import WriteOptions
from stowage.plans.lineage import get_direct_inputs
from stowage.session import materialize
from stowage.sinks.batches import PendingBatch
from stowage.sinks.definitions import evolve_table
from stowage.sinks.validation import rejection_reason
from stowage.sources.scan import scan, scan_with_partition_columns


def merge_into(
    catalog: Catalog,
    source_df: DataFrame,
    target: Table,
    keys: Sequence[str],
    options: WriteOptions,
) -> Table:
    """Upsert ``source_df`` into ``target``: delete rows with matching keys and insert all source rows.

    Both happen in one commit. Keys containing a null never match, and any other duplicate key in
    the source is rejected. Matches are found by scanning only the key columns, and only the
    segments that contain a match are rewritten.
    """
    table = evolve_table(target, source_df.schema, options)
    if not keys or any(find_field(source_df.schema, key) is None for key in keys):
        raise InvalidOption(
            f"A merge needs key columns that the source has, unlike {list(keys)}"
        )
    # Materialize the source: it is read several times, and every read must see the same rows.
    updates_df = _validate_and_cast(materialize(source_df), table)
    _require_unique_keys(updates_df, table, keys)

    matched_segments = _find_matching_segments(catalog, table, updates_df, keys)
    unmatched_df = skew_safe_join(
        scan(catalog, table.keeping(matched_segments)), updates_df, keys, "anti"
    )
    batch = PendingBatch(
        catalog, table, unmatched_df.unionByName(updates_df, allowMissingColumns=True)
    )

    def resolve_base(current: Table | None) -> Table:
        if current is None or current.version != target.version:
            raise ConcurrentModification(
                f"Table {table.name} was changed during the merge"
            )
        return table.keeping(table.segments - matched_segments)

    inputs = tuple(get_direct_inputs(source_df))
    commit_info = CommitInfo(
        "merge", format="parquet", inputs=inputs, job_labels=options.job_labels
    )
    return batch.commit(commit_info, resolve_base)


def _validate_and_cast(source_df: DataFrame, table: Table) -> DataFrame:
    """Cast ``source_df`` to the table schema, validating first because casting would mask invalid strings."""
    reasons_df = source_df.select(
        rejection_reason(source_df.schema, table.schema).alias("reason")
    ).dropna()
    if violation := reasons_df.first():
        raise ConstraintViolation(
            f"Table {table.name} refuses the merge: in one row {violation.reason}"
        )
    return conform_to_schema(source_df, table.schema)


def _require_unique_keys(
    updates_df: DataFrame, table: Table, keys: Sequence[str]
) -> None:
    grouped_by_key = updates_df.filter(not_null(*keys)).groupBy(
        struct(*map(quoted, keys)).alias("key")
    )
    if duplicate := grouped_by_key.count().filter(col("count") > 1).first():
        raise ConstraintViolation(
            f"Table {table.name} refuses the merge: the source has {duplicate['count']} rows with "
            f"the key {duplicate.key.asDict()}"
        )


def _find_matching_segments(
    catalog: Catalog, table: Table, updates_df: DataFrame, keys: Sequence[str]
) -> set[Segment]:
    """Return the segments that contain a key from ``updates_df``.

    At most one row per segment is collected, so the result is bounded by the size of the table metadata.
    """
    segment_columns = [BATCH_COLUMN, PARTITION_COLUMN]
    target_df = scan_with_partition_columns(catalog, table)
    if table.partitioning is None:
        target_df = target_df.withColumn(PARTITION_COLUMN, lit(None).cast("long"))
    matched_df = skew_safe_join(
        target_df.select(*map(quoted, keys), *segment_columns), updates_df, keys, "semi"
    )
    matched_segment_ids = set(
        map(tuple, matched_df.select(*segment_columns).distinct().collect())
    )
    return {
        segment
        for batch in table.batches
        for segment in batch.segments
        if (batch.id, segment.partition) in matched_segment_ids
    }
