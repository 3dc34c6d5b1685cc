"""Descriptive statistics that return null, rather than NaN or an error, when undefined."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from stowage.session import create_small_dataframe

# The quantile sketch uses doubles, which round integers beyond 2^53 by at most 1024.
_EXACT_DOUBLES, _ROUNDING = 2**53, 1024
_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles in one pass, one row per numeric column.

    Quartiles are actual column values with a relative rank error of at most ``1 / accuracy``.
    For integers beyond 2^53, resolving each such value takes an additional pass.
    """
    summaries = [
        struct(
            lit(column).alias("column_name"),
            count(column).alias("n"),
            avg(column).alias("mean"),
            stddev_samp(column).alias("std"),
            F.min(column).alias("min_value"),
            percentile_approx(column, list(_QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max(column).alias("max_value"),
        )
        for column in columns
    ]
    quartiles = [
        col("quartiles")[index].alias(name) for index, name in enumerate(_QUARTILES)
    ]
    stats_df = (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("column_name", "n", "mean", "std", "min_value", *quartiles, "max_value")
    )
    column_stats = stats_df.toArrow().to_pylist()
    for stats, (name, quantile) in product(column_stats, _QUARTILES.items()):
        if isinstance(stats[name], int) and abs(stats[name]) >= _EXACT_DOUBLES:
            target_rank = quantile * stats["n"]
            stats[name] = _resolve_exact_quantile(
                df, stats["column_name"], stats[name], target_rank
            )
    return create_small_dataframe(
        df.sparkSession, map(dict.values, column_stats), stats_df.schema
    )


def _resolve_exact_quantile(
    df: DataFrame, column: str, estimate: int, target_rank: float
) -> int:
    """Return the value ranked closest to ``target_rank`` within rounding error of ``estimate``."""
    value = col(column)
    low = max(estimate - _ROUNDING, -(2**63))
    high = min(estimate + _ROUNDING, 2**63 - 1)
    counts = dict(
        df.filter(value <= high).groupBy(when(value >= low, value)).count().collect()
    )
    target_rank -= counts.pop(None, 0)
    candidates = sorted(counts)
    cumulative_counts = accumulate(counts[candidate] for candidate in candidates)
    return next(
        (
            candidate
            for candidate, total in zip(candidates, cumulative_counts)
            if total >= target_rank
        ),
        candidates[-1],
    )


def correlation(x: Column, y: Column) -> Column:
    """Return a Pearson correlation aggregate. Avoids ``corr``, which fails on constant columns."""
    denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
    return when(
        _has_variance(x, y) & _has_variance(y, x),
        try_divide(regr_sxy(y, x), denominator),
    )


def _has_variance(column: Column, other: Column) -> Column:
    """Check whether ``column`` varies across the rows where ``other`` is not null.

    Compares min and max, since rounding across tasks can give a constant a tiny nonzero variance.
    """
    paired = when(other.isNotNull(), column)
    return F.min(paired) < F.max(paired)
