"""Registry of the namespaces and tables under a warehouse root."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache, partial
from urllib.parse import unquote

from pyspark.sql import SparkSession

from stowage.catalog.names import (
    TableName,
    dataset_folder,
    is_dataset_name,
    project_folder,
)
from stowage.catalog.table import CommitInfo, Segment, Table
from stowage.errors import AlreadyExists, OperationNotAllowed, NotFound
from stowage.options import Options
from stowage.storage import ManagedPath, Storage

VERSIONS_FOLDER, DATA_FOLDER = "versions", "data"

_log = logging.getLogger(__name__)


def _is_live(record: dict | None) -> bool:
    return record is not None and not record.get("dropped")


def _table(record: dict | None) -> Table | None:
    return Table.from_record(record) if _is_live(record) else None
