"""Supported file formats and the read/write options needed for lossless round trips."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from stowage.errors import InvalidOption

FORMATS = ("parquet", "orc", "avro", "csv", "json")

#: Spark's text formats truncate timestamps to milliseconds by default.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# CSV quotes are escaped by doubling (RFC 4180). Null is an empty field; an empty string is "".
_CSV_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

WRITE_OPTIONS = {
    "csv": {
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Force quoting when a line starts with a BOM so that readers do not strip it.
        "comment": "\N{BYTE ORDER MARK}",
        **_CSV_ESCAPE_OPTIONS,
        **TIMESTAMP_FORMAT_OPTIONS,
    },
    "json": TIMESTAMP_FORMAT_OPTIONS,
}

# Spark maps empty CSV fields to nullValue, then nullValue to null. The default would also turn ""
# into null, so this sentinel uses a Unicode noncharacter that should not occur in real data.
_CSV_NULL = {"nullValue": "\ufdd0null"}
#: Fields with embedded newlines also need ``multiLine``, which makes files non-splittable.
READ_OPTIONS = {"csv": {**_CSV_NULL, **_CSV_ESCAPE_OPTIONS}}


def require_format(spark: SparkSession, file_format: str) -> str:
    """Validate that the session can read and write the format, and return its lowercase name."""
    file_format = file_format.lower()
    if file_format not in FORMATS:
        raise InvalidOption(
            f"Unknown file format {file_format!r}: use one of {', '.join(FORMATS)}"
        )
    if file_format == "avro":
        try:
            spark.read.format("avro").schema("probe int").load([])
        except AnalysisException as error:
            package = f"org.apache.spark:spark-avro_2.13:{spark.version}"
            raise InvalidOption(
                f"Avro support is not installed: add {package}"
            ) from error
    return file_format
