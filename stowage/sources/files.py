"""Read external files that are not managed by the warehouse."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from stowage.catalog.table import ExternalFiles
from stowage.catalog.types import WIDE_DECIMAL_HINT, SchemaSpec, parse_schema
from stowage.errors import InvalidOption, UnsupportedType
from stowage.formats import READ_OPTIONS, require_format
from stowage.functions.columns import quoted
from stowage.session import default_setting
from stowage.storage import Storage


def read_files(
    spark: SparkSession, files: ExternalFiles, schema: SchemaSpec
) -> DataFrame:
    """The files' rows in the declared schema. ``name=value`` subfolders supply columns too."""
    schema = parse_schema(schema)
    file_format = require_format(spark, files.format)
    options = READ_OPTIONS.get(file_format, {}) | dict(files.options)
    with batched_listing(spark):
        df = spark.read.load(files.path, file_format, schema, **options)
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def files_fingerprint(spark: SparkSession, files: ExternalFiles) -> int:
    """Hash the paths, sizes and modification times of the files without opening them."""
    with batched_listing(spark):
        files_df = spark.read.load(files.path, "binaryFile", recursiveFileLookup=True)
    return (
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def qualify_paths(spark: SparkSession, files: ExternalFiles) -> ExternalFiles:
    """Return ``files`` with a fully qualified path, independent of the working directory."""
    return replace(files, path=Storage(spark, files.path).root)


def read_embedded_schema(spark: SparkSession, files: ExternalFiles) -> StructType:
    """Read the schema of self-describing files. CSV and JSON schemas are never inferred."""
    file_format = require_format(spark, files.format)
    if file_format in ("csv", "json"):
        raise InvalidOption(
            f"The {file_format} files in {files.path} need a declared schema"
        )
    try:
        with batched_listing(spark):
            return spark.read.load(files.path, file_format, **files.options).schema
    except (PySparkException, Py4JJavaError) as error:
        if "DECIMAL_PRECISION_EXCEEDS_MAX_PRECISION" not in str(error):
            raise
        message = f"A decimal column in {files.path} is too wide. {WIDE_DECIMAL_HINT}"
        raise UnsupportedType(message) from error


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing to one wave of tasks. By default Spark starts one task per folder."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_setting(spark, config_key, spark.sparkContext.defaultParallelism)


def direct_listing(spark: SparkSession) -> AbstractContextManager:
    """List up to 4096 folders on the driver, for storage where that is faster than a Spark job."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    return default_setting(spark, config_key, 4096)
