"""One-hot encoding for string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from stowage.operators.ordering import number_rows
from stowage.session import materialize, shuffle_partition_count


def build_one_hot_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an index with one row per distinct non-null value of each column.

    ``indicator`` is a zero-based index ordered by column and then value, ``name`` is
    ``<column>_<value>``, and ``row_count`` is the value's frequency. The index is a separate
    DataFrame because it grows with the data.
    """
    values = df.select(posexplode(array(*columns)).alias("position", "value")).dropna()
    value_counts = values.groupBy("position", "value").agg(
        count("*").alias("row_count")
    )
    # Materialize the counts: numbering scans them repeatedly, and they are far smaller than df.
    numbered_df = number_rows(
        materialize(value_counts), ["position", "value"], "number"
    )
    column_name = lit(list(columns))[col("position")]
    return numbered_df.select(
        (col("number") - 1).alias("indicator"),
        concat_ws("_", column_name, "value").alias("name"),
        column_name.alias("column"),
        "value",
        "row_count",
    )


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], index_df: DataFrame
) -> DataFrame:
    """Replace ``columns`` with ``ones`` (the active indices) and ``width`` (the vector size).

    Nulls and values missing from ``index_df`` set no indicator. ``df`` is scanned once, as the
    index counts identify the hot values. These use a broadcast lookup, so neither their rows nor
    rows with nulls skew the join for the remaining values.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    # Upper bound on the number of values that can each fill over half an average partition.
    max_hot_values = 2 * shuffle_partition_count(df.sparkSession) * len(columns)
    top_values = (
        index_df.orderBy(desc("row_count"), "indicator").limit(max_hot_values).toArrow()
    )
    hot_index_df = df.sparkSession.createDataFrame(top_values, index_df.schema)

    encoded_df = df.withColumn("_split", spark_partition_id().cast("string"))
    active_indices = []
    for column in columns:
        hot_col, rare_col, join_key = (
            f"_{column}_{suffix}" for suffix in ("hot", "rare", "key")
        )
        is_resolved = col(hot_col).isNotNull() | col(column).isNull()
        encoded_df = (
            encoded_df.join(
                broadcast(_get_indicator_lookup(hot_index_df, column, hot_col)),
                column,
                "left",
            )
            # Resolved rows join on their partition ID to avoid skew; any match is ignored.
            .withColumn(
                join_key, when(is_resolved, col("_split")).otherwise(col(column))
            ).join(
                _get_indicator_lookup(index_df, column, rare_col).withColumnRenamed(
                    column, join_key
                ),
                join_key,
                "left",
            )
        )
        active_indices.append(when(is_resolved, col(hot_col)).otherwise(col(rare_col)))
    width = index_df.agg(count("*")).scalar().alias("width")
    return encoded_df.select(
        *passthrough_cols, array_compact(array(*active_indices)).alias("ones"), width
    )


def _get_indicator_lookup(
    index_df: DataFrame, column: str, output_col: str
) -> DataFrame:
    entries = index_df.filter(col("column") == column)
    return entries.select(
        col("value").alias(column), col("indicator").alias(output_col)
    )
