"""Table maintenance: copies, snapshots, restores and compaction."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from stowage.catalog.names import TableName
from stowage.catalog.registry import Catalog
from stowage.catalog.table import CommitInfo, Kind, Segment, Table
from stowage.errors import ConcurrentModification, OperationNotAllowed
from stowage.session import run_concurrently
from stowage.sinks.batches import PendingBatch
from stowage.sinks.definitions import require_writable
from stowage.sources.scan import scan


def copy_table(catalog: Catalog, source: Table, name: TableName, kind: Kind) -> Table:
    """Create a table or snapshot as a shallow clone that shares the data files of ``source``."""
    if source.kind not in (Kind.TABLE, Kind.SNAPSHOT):
        raise OperationNotAllowed(
            f"{source.name} has no stored rows to share; write a read of it instead"
        )
    operation = "snapshot" if kind is Kind.SNAPSHOT else "copy"
    commit_info = CommitInfo(operation, inputs=(str(source.name),))
    return catalog.create(
        replace(source, name=name, kind=kind, streams={}, event=commit_info)
    )


def restore(catalog: Catalog, target_version: Table) -> Table:
    """Restore the data and definition of an earlier version as a new commit, preserving history."""

    def apply_restore(current: Table | None) -> Table:
        # Keep the current streaming progress so that committed micro-batches cannot be replayed.
        return replace(
            target_version,
            streams=(current or target_version).streams,
            event=CommitInfo("restore"),
        )

    return catalog.commit(target_version.name, apply_restore)


def compact(catalog: Catalog, table: Table, small_bytes: int) -> Table | None:
    """Compact each partition's segments smaller than ``small_bytes``, such as those from streaming writes.

    Large segments are not rewritten, so the cost scales with the small writes, not the table size.
    Concurrent appends are allowed. Returns the new version, or None if there was nothing to compact.
    """
    require_writable(table)

    def get_size_bytes(segment: Segment) -> int:
        return catalog.storage.usage(f"{catalog.root}/{segment.folder}")[0]

    candidates = list(_find_segments_to_compact(table.segments))
    sizes = zip(candidates, run_concurrently(catalog.spark, get_size_bytes, candidates))
    small_segments = _find_segments_to_compact(
        {segment for segment, size_bytes in sizes if size_bytes < small_bytes}
    )
    if not small_segments:
        return None
    df = scan(catalog, table.keeping(small_segments))
    if table.partitioning is None and not table.clustering:
        df = df.hint("rebalance")

    def resolve_base(current: Table | None) -> Table:
        if current is None or not small_segments <= current.segments:
            raise ConcurrentModification(
                f"Rows of table {table.name} were replaced during compaction"
            )
        return current.keeping(current.segments - small_segments)

    return PendingBatch(catalog, table, df).commit(
        CommitInfo("compact", format="parquet"), resolve_base
    )


def _find_segments_to_compact(segments: set[Segment]) -> set[Segment]:
    segments_per_partition = Counter(segment.partition for segment in segments)
    return {
        segment for segment in segments if segments_per_partition[segment.partition] > 1
    }
