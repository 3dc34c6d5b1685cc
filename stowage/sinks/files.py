"""Export of DataFrames to plain files for external systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stowage.catalog.table import ExternalFiles
from stowage.formats import WRITE_OPTIONS, require_format


def export_files(
    df: DataFrame,
    output_dir: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    null_text: str | None = None,
) -> ExternalFiles:
    r"""Write ``df`` to ``output_dir``, which must not exist, and return the location, format and read options.

    Sort order is preserved across files when they are read in filename order. With ``partition_by``,
    files are written to ``column=value`` subdirectories.

    CSV nulls are written as an empty field or as ``null_text``, which must not equal any data value. With
    a single column, an empty field is a blank line that readers skip, so ``null_text`` defaults to ``\N``.
    """
    file_format = require_format(df.sparkSession, file_format)
    write_options = WRITE_OPTIONS.get(file_format, {})
    read_options = {}
    if file_format == "csv":
        if null_text is None and len(df.columns) - len(partition_by) == 1:
            null_text = r"\N"
        null_options = {"nullValue": null_text} if null_text else {}
        # Without an explicit line separator, the reader would alter line breaks inside string values.
        read_options = {
            "multiLine": "true",
            "lineSep": write_options["lineSep"],
            **null_options,
        }
        write_options = write_options | null_options
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.save(
        output_dir, file_format, "errorifexists", list(partition_by), **write_options
    )
    return ExternalFiles(output_dir, file_format, read_options)
