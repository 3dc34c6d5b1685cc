"""Warehouse-style tables on plain Parquet, read and written with PySpark."""

from stowage.catalog.table import ExternalFiles, Kind, Table
from stowage.catalog.types import mark_as, with_descriptions, with_required
from stowage.warehouse import Warehouse

__all__ = [
    "ExternalFiles",
    "Kind",
    "Table",
    "Warehouse",
    "mark_as",
    "with_descriptions",
    "with_required",
]
