"""Row-level diffs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowage.catalog.registry import Catalog
from stowage.catalog.table import Table
from stowage.functions.nested import conform_to_schema
from stowage.operators.sets import count_row_occurrences
from stowage.sources.metadata import require_materialized
from stowage.sources.scan import scan


def get_changed_rows(catalog: Catalog, old: Table, new: Table) -> DataFrame:
    """Return distinct rows whose ``old_copies`` and ``new_copies`` differ, in ``new``'s schema.

    Identical rows fall in the same partition, so partitions where both tables reference the same
    folders are skipped. The cost of a snapshot diff thus scales with the changes, not table size.
    """
    require_materialized(old)
    require_materialized(new)
    if new.partitioning is not None and new.partitioning == old.partitioning:
        changed_partitions = {
            segment.partition for segment in old.segments ^ new.segments
        }
        old, new = old.only(changed_partitions), new.only(changed_partitions)
    new_df = scan(catalog, new)
    old_df = conform_to_schema(scan(catalog, old), new_df.schema)
    counts_df = count_row_occurrences(old_copies=old_df, new_copies=new_df)
    return counts_df.filter(col("old_copies") != col("new_copies"))
