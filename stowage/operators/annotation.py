"""Row annotation with a user-defined Python function, evaluated once per row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType

from stowage.session import materialize


def annotate(
    df: DataFrame,
    output_col: str,
    func: Callable,
    input_cols: Sequence[str],
    return_type: DataType | str,
) -> DataFrame:
    """Replace ``input_cols`` with ``output_col``, computed as ``func(*input_cols)``.

    Only the input columns are sent to Python, in Arrow batches. The result is materialized, since
    Spark would otherwise rerun a potentially slow or billable UDF in every later filter and action.
    """
    annotation = udf(func, return_type, useArrow=True)(*input_cols)
    return materialize(
        df.withColumn(output_col, annotation).drop(*(set(input_cols) - {output_col}))
    )
