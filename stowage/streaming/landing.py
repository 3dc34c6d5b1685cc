"""Streaming sources for landing directories. Each file is ingested once, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.catalog.table import ExternalFiles
from stowage.catalog.types import SchemaSpec, parse_schema
from stowage.formats import READ_OPTIONS, require_format
from stowage.storage import Storage


def stream_files(
    spark: SparkSession,
    files: ExternalFiles,
    schema: SchemaSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The files that arrive in a folder, as a stream of rows of the declared schema."""
    file_format = require_format(spark, files.format)
    options = (
        READ_OPTIONS.get(file_format, {})
        | dict(files.options)
        | _build_rate_limit_options(files_per_batch)
    )
    path = _resolve_stream_path(spark, files.path)
    return spark.readStream.load(path, file_format, parse_schema(schema), **options)


def stream_documents(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the full text of each file arriving in a directory as a ``body`` column.

    A path ending in ``.parquet`` is read as an archive of such files, with one ``body`` per row.
    """
    if path.endswith(".parquet"):
        return stream_files(spark, ExternalFiles(path), "body string", files_per_batch)
    reader = spark.readStream.options(**_build_rate_limit_options(files_per_batch))
    return reader.text(_resolve_stream_path(spark, path), wholetext=True).toDF("body")


def _build_rate_limit_options(files_per_batch: int | None) -> dict:
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to a glob, since Spark only streams from directories and globs."""
    storage = Storage(spark, path)
    parent, _, name = storage.root.rpartition("/")
    return f"{parent}/{{{name}}}" if storage.is_file(storage.root) else path
