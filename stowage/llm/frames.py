"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    split,
    struct,
)

from stowage.functions.columns import RESERVED_PREFIX
from stowage.operators.joins import skew_safe_join


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def terms(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and digits."""
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def with_fields(
    df: DataFrame,
    record: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from an expensive ``record``, replacing any with the same names."""
    temp_col = _unused_column_name(df)
    return (
        df.withColumn(temp_col, record)
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    lookup_key: str,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Like :func:`with_fields`, using the single matching ``lookup_df`` row, or null if none.

    The lookup table is broadcast if it is under the session's limit. Otherwise hot keys are salted.
    """
    temp_col = _unused_column_name(df)
    left_df = df.select(struct("*").alias("row"), join_key.alias("key"))
    right_df = lookup_df.select(
        struct("*").alias(temp_col), col(lookup_key).alias("key")
    )
    joined_df = skew_safe_join(
        left_df, right_df, ["key"], "left", probes={"left": left_df}
    )
    return (
        joined_df.select("row.*", temp_col)
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def _unused_column_name(df: DataFrame) -> str:
    name = f"{RESERVED_PREFIX}record"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
