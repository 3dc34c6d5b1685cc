"""Row selection: top N per group, latest record per key and random sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    lit,
    rand,
    sort_array,
    spark_partition_id,
    when,
)

from stowage.errors import InvalidOption
from stowage.functions.numeric import deterministic_uniform
from stowage.operators.sets import explode_by_condition, union_by_name
from stowage.session import create_small_dataframe

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``row_number_col``.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most
    ``limit`` rows per group, regardless of group size.
    """
    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        raise InvalidOption(
            f"To take {limit} rows per group, raise {_GROUP_LIMIT_SETTING}"
        )
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(row_number_col, row_number).filter(
        col(row_number_col) <= limit
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping one row with the highest ``version_col`` value."""
    return top_n_per_group(df, keys, [desc(version_col)], 1, "_place").drop("_place")


def summarize_matches(
    df: DataFrame, conditions: Mapping[str, Column], column: str, limit: int
) -> DataFrame:
    """Return each condition's match count and ``limit`` smallest distinct values of ``column``.

    Rows are grouped by a bitmask of the conditions they match (up to 63). Only the small per-mask
    summaries are exploded by condition, so additional conditions add little cost.
    """
    bits = {name: 1 << index for index, name in enumerate(conditions)}
    match_mask = sum(
        when(conditions[name], bit).otherwise(0) for name, bit in bits.items()
    )
    bitmask_df = df.select(match_mask.alias("_met"), col(column).alias("_value"))
    mask_conditions = {
        name: col("_met").bitwiseAND(bit) != 0 for name, bit in bits.items()
    }

    counts_df = explode_by_condition(
        bitmask_df.groupBy("_met").count(), "condition", mask_conditions
    )
    # Keep only the smallest values in each input partition to minimize the shuffle.
    partition_window = Window.partitionBy("_met", "_split").orderBy("_value")
    ranked_df = bitmask_df.dropna().withColumn("_split", spark_partition_id())
    ranked_df = ranked_df.withColumn("_place", dense_rank().over(partition_window))
    local_smallest_df = (
        ranked_df.filter(col("_place") <= limit).select("_met", "_value").distinct()
    )
    smallest_df = top_n_per_group(
        local_smallest_df, ["_met"], ["_value"], limit, "_place"
    )
    candidates_df = explode_by_condition(smallest_df, "condition", mask_conditions)
    all_conditions_df = create_small_dataframe(
        df.sparkSession, zip(conditions), "condition string"
    )
    combined_df = union_by_name([all_conditions_df, counts_df, candidates_df])
    return combined_df.groupBy("condition").agg(
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        F.slice(sort_array(collect_set("_value")), 1, limit).alias("least_values"),
    )


def random_sample(
    df: DataFrame, fraction: float, seed: int, key: str | None = None
) -> DataFrame:
    """Add a uniform random ``draw`` column and keep the rows where it is below ``fraction``.

    With a unique ``key``, the sample is deterministic regardless of the table's file layout.
    """
    random_value = rand(seed) if key is None else deterministic_uniform(key, seed)
    return df.withColumn("draw", random_value).filter(col("draw") < fraction)
