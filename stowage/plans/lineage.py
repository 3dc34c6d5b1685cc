"""Table-level lineage for DataFrames.

Each read aliases its DataFrame with the table's name and version. The alias survives downstream
DataFrame and SQL transformations, and the optimizer removes it, so it has no runtime cost.
"""

from __future__ import annotations

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from stowage.plans.inspection import analyzed_plan, items, scanned_files, walk

_LINEAGE_PREFIX = "stowage:"


def tag(df: DataFrame, versions: dict[str, int]) -> DataFrame:
    """Tag ``df`` with the names and versions of its source tables."""
    return df.alias(_LINEAGE_PREFIX + json.dumps(versions))


def get_direct_inputs(df: DataFrame) -> dict[str, int]:
    """Map the tables ``df`` reads directly to their versions. Raw files are keyed by root path."""
    inputs: dict[str, int] = {}
    for node in walk(
        analyzed_plan(df), stop_at=lambda node: _get_node_versions(node) is not None
    ):
        inputs |= _get_node_versions(node) or {}
        if (file_index := scanned_files(node)) is not None:
            inputs |= {path.toString(): 0 for path in items(file_index.rootPaths())}
    return dict(sorted(inputs.items()))


def get_dependency_versions(df: DataFrame) -> dict[str, int]:
    """Return the version of every table that ``df`` depends on, including through views."""
    versions: dict[str, int] = {}
    for node in walk(analyzed_plan(df)):
        versions |= _get_node_versions(node) or {}
    return dict(sorted(versions.items()))


def _get_node_versions(node: JavaObject) -> dict[str, int] | None:
    if node.nodeName() == "SubqueryAlias" and (alias := node.alias()).startswith(
        _LINEAGE_PREFIX
    ):
        return json.loads(alias.removeprefix(_LINEAGE_PREFIX))
    return None
