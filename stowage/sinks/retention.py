"""Partition expiration and storage cleanup."""

from __future__ import annotations

from dataclasses import replace

from stowage.catalog.names import TableName
from stowage.catalog.registry import Catalog
from stowage.catalog.table import CommitInfo, Table
from stowage.errors import OperationNotAllowed, NotFound
from stowage.sinks.definitions import require_writable


def expire_partitions(catalog: Catalog, name: TableName, now_ms: int) -> Table | None:
    """Remove partitions expired as of ``now_ms`` from the table metadata. Reads already exclude them.

    Returns the new version, or None if no partition has expired.
    """

    def drop_expired(table: Table | None) -> Table | None:
        if table is None:
            raise NotFound(f"Table {name} was not found")
        require_writable(table)
        if table.partition_expiration_ms is None:
            raise OperationNotAllowed(f"Table {name} has no partition expiration")
        expired_partitions = table.expired(table.partitions, now_ms)
        return (
            replace(table.without(expired_partitions), event=CommitInfo("expire"))
            if expired_partitions
            else None
        )

    return catalog.commit(name, drop_expired)


def free_expired(catalog: Catalog, table: Table, now_ms: int) -> int:
    """Expire partitions, delete their directories and return the number of bytes freed.

    Directories still referenced by a snapshot or copy are retained. Only directories written through
    this catalog instance are deleted: a path is never deleted based on table metadata alone.
    """
    expire_partitions(catalog, table.name, now_ms)
    owned_dirs = catalog.own_folders[table.name, table.partitioning]
    expired_partitions = table.expired(
        {segment.partition for segment in list(owned_dirs)}, now_ms
    )
    unreferenced_segments = {
        segment
        for segment in list(owned_dirs)
        if segment.partition in expired_partitions
    }
    for catalog_table in catalog.all_tables():
        unreferenced_segments -= catalog_table.segments
    return sum(owned_dirs.pop(segment).free() for segment in unreferenced_segments)
