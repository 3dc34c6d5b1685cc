"""Records of a declared schema from JSON documents that hold an object or an array of them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stowage.catalog.table import ExternalFiles
from stowage.catalog.types import SchemaSpec
from stowage.functions.documents import is_single_json_value
from stowage.sources.files import read_files
from stowage.storage import ManagedPath, Storage

# The record separator of RFC 7464. No valid JSON text contains it.
_RECORD_SEPARATOR = "\x1e"
_INVALID_JSON = "!"
_STRICT_JSON_OPTIONS = {
    "lineSep": _RECORD_SEPARATOR,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@contextmanager
def json_records(
    documents: DataFrame, schema: SchemaSpec, staging_folder: str
) -> Iterator[DataFrame]:
    """Parse the ``body`` column of ``documents`` into a DataFrame valid inside the ``with`` block.

    Blank documents are skipped. Any other document that is not an object or an array of objects
    produces one all-null row. Fields of the wrong type become null, but string columns keep any
    value verbatim. ``from_json`` would re-serialize such values while Spark's file reader does not,
    so the documents are staged as a few large files, which are removed on exit.
    """
    spark = documents.sparkSession
    body = col("body")
    # The reader stops after a document's first value and would silently ignore trailing content.
    validated_body = when(
        is_single_json_value(body) & ~body.contains(_RECORD_SEPARATOR), body
    ).otherwise(_INVALID_JSON)
    staged_df = documents.filter(body.rlike(r"[^ \t\r\n]")).select(validated_body)
    storage = Storage(spark, staging_folder)
    folder = ManagedPath(storage, storage.root, prefix="staged-")
    try:
        staged_df.write.text(folder.path, lineSep=_RECORD_SEPARATOR)
        yield read_files(
            spark, ExternalFiles(folder.path, "json", _STRICT_JSON_OPTIONS), schema
        )
    finally:
        folder.remove()
