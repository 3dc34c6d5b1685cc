"""Create views and refresh materialized views."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from stowage.catalog.names import TableName
from stowage.catalog.registry import Catalog
from stowage.catalog.table import CommitInfo, Kind, Table
from stowage.errors import ConcurrentModification
from stowage.options import WriteOptions
from stowage.plans import lineage
from stowage.sinks.batches import PendingBatch
from stowage.sinks.definitions import build_table_definition
from stowage.sources.resolver import Resolver
from stowage.sources.scan import build_with_pruned_scans


def define_view(catalog: Catalog, name: TableName, query: str) -> Table:
    """Validate ``query`` and register it as a view in the catalog."""
    outline_df = Resolver(catalog).outline(name, query)
    commit_info = CommitInfo(
        "create", inputs=tuple(lineage.get_direct_inputs(outline_df))
    )
    return catalog.create(
        Table(name, outline_df.schema, Kind.VIEW, query=query, event=commit_info)
    )


def materialize_view(
    catalog: Catalog, name: TableName, query: str, previous: Table | None
) -> Table:
    """Store the result of ``query`` as a materialized view, replacing ``previous``."""
    resolver = Resolver(catalog)
    # Capture input states before listing files, so a file added in between counts as a change.
    input_states = resolver.states(resolver.outline(name, query))
    df = build_with_pruned_scans(catalog, partial(resolver.view, name, query))
    view = replace(
        build_table_definition(name, df.schema, WriteOptions()),
        kind=Kind.MATERIALIZED_VIEW,
        query=query,
        built_from=input_states,
    )

    def get_commit_base(current: Table | None) -> Table:
        if current != previous:
            raise ConcurrentModification(
                f"{name} was changed while its rows were computed"
            )
        return view

    commit_info = CommitInfo(
        "refresh", format="parquet", inputs=tuple(lineage.get_direct_inputs(df))
    )
    return PendingBatch(catalog, view, df).commit(commit_info, get_commit_base)
