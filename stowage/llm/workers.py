"""Helpers for running this package's Python code on executors in size-limited batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from stowage.session import create_scratch_folder
from stowage.storage import Storage

_LIBRARY_DIR = Path(__file__).parents[1]

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library source to current and future executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        # A library loaded from an archive was already distributed with the application.
        if sc.applicationId in _shipped_app_ids or not _LIBRARY_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in _LIBRARY_DIR.rglob("*.py"):
                entry_name = source_file.relative_to(_LIBRARY_DIR.parent).as_posix()
                archive.writestr(entry_name, source_file.read_bytes())
        path = f"{create_scratch_folder(spark)}/{_LIBRARY_DIR.name}-source.zip"
        Storage(spark, path).publish(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    batch_bytes: int = 2**20,
) -> Column:
    """Apply ``func`` to ``values`` in batches of at most ``batch_bytes``, or of a single value."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_by_bytes(batch, batch_bytes):
                yield func(chunk)
                # Workers are reused across tasks, and Arrow would otherwise retain its peak memory.
                pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(values)


def _split_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if len(values) <= 1 or values.nbytes <= max_bytes:
        yield values
    else:
        middle = len(values) // 2
        yield from _split_by_bytes(values[:middle], max_bytes)
        yield from _split_by_bytes(values[middle:], max_bytes)
