"""Unions and multiset comparisons of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from stowage.functions.columns import top_level


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with each source DataFrame's key."""
    return union_by_name(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def explode_by_condition(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per matching condition, with the condition's name in ``label_col``.

    Equivalent to a union of one filter per condition, but takes a single pass over ``df``.
    """
    matched_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return df.select(explode(matched_names).alias(label_col), "*").dropna(
        subset=label_col
    )


def count_row_occurrences(**dfs: DataFrame) -> DataFrame:
    """Return the distinct rows across ``dfs``, with one occurrence count column per input.

    Comparison is null-safe. Any union, intersection or difference, with or without duplicates, is
    a filter on this result, which takes one pass and one shuffle of partial counts.
    """
    columns = next(iter(dfs.values())).columns
    combined_df = union_with_label("_side", dict(enumerate(dfs.values())))
    counts = [
        count_if(col("_side") == index).alias(name) for index, name in enumerate(dfs)
    ]
    return combined_df.groupBy(*map(top_level, columns)).agg(*counts)
