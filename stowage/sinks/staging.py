"""Indirect writes: rows are first staged as files, which are then loaded into the table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from stowage.formats import require_format
from stowage.options import WriteOptions
from stowage.session import create_scratch_folder
from stowage.storage import ManagedPath, Storage


@contextmanager
def staged(rows: DataFrame, options: WriteOptions) -> Iterator[DataFrame]:
    """Yield the DataFrame to load: ``rows`` for a direct write, otherwise a staged copy.

    The copy is written to a new subfolder of the staging folder. That subfolder is removed on exit,
    even after a failure, unless the staging folder is persistent.
    """
    if options.write_method == "direct":
        yield rows
        return
    spark = rows.sparkSession
    file_format = require_format(spark, options.intermediate_format)
    staging_root = options.persistent_staging_folder or options.temporary_staging_folder
    storage = Storage(spark, staging_root or create_scratch_folder(spark))
    folder = ManagedPath(storage, storage.root, prefix="staged-")
    try:
        rows.write.format(file_format).save(folder.path)
        yield spark.read.load(folder.path, file_format, rows.schema)
    finally:
        if options.persistent_staging_folder is None:
            folder.remove()
