"""Row numbering, ranking and window aggregates that scale to large or skewed groups.

A Spark window sorts each group in a single task. Here, windows run within range partitions of
roughly equal size, and offsets from preceding partitions are joined in from a small summary. The
rows are shuffled once, as with a regular window.

A sort order is a list of columns sorted ascending with nulls first; use :func:`descending` to
reverse a column. The sort key must be unique within a group, or the result is nondeterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    rank,
    struct,
    try_divide,
    when,
)

from stowage.operators.pieces import (
    HOME,
    RANGE_PARTITION_COLUMN,
    SortOrder,
    RangePartitions,
)
from stowage.session import materialize

_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing
_CUMULATIVE_FRAME = Window.unboundedPreceding, Window.currentRow


class MovingAggregate(NamedTuple):
    """An aggregate over the row frame from ``first`` to ``last``, relative to the current row."""

    aggregate: Column
    first: int
    last: int


def descending(column: str) -> list[Column]:
    """Return sort keys that order an integer column descending with nulls last."""
    return [col(column).isNull(), bitwise_not(column)]


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 in the given order, as ``output_col``.

    Rows with identical sort keys get consecutive numbers.
    """
    partitions = RangePartitions(df, [], order, count=num_partitions)
    if partitions.has_mass_of_ties:
        # Add an ID so boundaries can split ties. Materialize it to keep IDs stable across passes.
        order = [*order, "_tie"]
        df_with_ids = materialize(df.withColumn("_tie", monotonically_increasing_id()))
        partitions = RangePartitions(df_with_ids, [], order, count=num_partitions)
    numbered_df = partitions.distributed().withColumn(
        output_col, F.row_number().over(partitions.part.orderBy(*order))
    )
    counts_df = partitions.rows.groupBy(RANGE_PARTITION_COLUMN).count()
    joined_df = partitions.with_carry(
        numbered_df,
        counts_df,
        _rows_before=F.sum("count").over(partitions.earlier_parts),
    )
    return joined_df.select(
        *df.columns,
        (_coalesce_zero("_rows_before") + col(output_col)).alias(output_col),
    )


def rank_in_groups(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    ties: SortOrder,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rank the rows of each group by an integer column, descending with nulls last.

    Adds ``row_number`` (with ``ties`` as the tiebreaker), ``rank``, ``dense_rank``,
    ``percent_rank`` and ``group_total``, the sum of ``value_col`` over the group.
    """
    partitions = RangePartitions(
        df, group, [*descending(value_col), *ties], identity=ties, count=num_partitions
    )
    rank_window = partitions.part.orderBy(desc(value_col))
    row_window = partitions.part.orderBy(desc(value_col), *ties)
    ranked_df = partitions.distributed().withColumns(
        {
            "_number": F.row_number().over(row_window),
            "_part_rows": count("*").over(row_window.rowsBetween(*_UNBOUNDED_FRAME)),
            "_part_total": F.sum(value_col).over(
                row_window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            "_rank": rank().over(rank_window),
            "_dense_rank": dense_rank().over(rank_window),
        }
    )

    # A run of equal values that continues from an earlier partition keeps the ranks it had there.
    continues_run = col("carries_on")
    new_runs = col("runs") - continues_run.cast("long")
    last_run_start = col("rows_before") + col("rows") - col("last_run.rows")
    open_run_start = F.max(when(new_runs > 0, last_run_start)).over(
        partitions.earlier_parts
    )
    joined_df = partitions.with_carry(
        ranked_df,
        _summarize_runs_per_partition(partitions, group, value_col),
        _rows_before=col("rows_before"),
        _runs_before=F.sum(new_runs).over(partitions.earlier_parts)
        - continues_run.cast("long"),
        _first_run_start=when(continues_run, open_run_start),
        _group_rows=F.sum("rows").over(partitions.all_parts),
        _group_total=F.sum("total").over(partitions.all_parts),
    )

    rows_before = _coalesce_zero("_rows_before")
    local_rank = col("_rank")
    higher_ranked_count = coalesce(
        when(local_rank == 1, col("_first_run_start")), rows_before + local_rank - 1
    )
    other_row_count = coalesce("_group_rows", "_part_rows") - 1
    return joined_df.select(
        *df.columns,
        (rows_before + col("_number")).alias("row_number"),
        (higher_ranked_count + 1).alias("rank"),
        (_coalesce_zero("_runs_before") + col("_dense_rank")).alias("dense_rank"),
        coalesce(try_divide(higher_ranked_count, other_row_count), lit(0.0)).alias(
            "percent_rank"
        ),
        coalesce("_group_total", "_part_total").alias("group_total"),
    )


def _summarize_runs_per_partition(
    partitions: RangePartitions, group: Sequence[str], value_col: str
) -> DataFrame:
    """Summarize runs of equal values, returning one row per group and partition."""
    runs_df = partitions.rows.groupBy(
        *group, RANGE_PARTITION_COLUMN, col(value_col).alias("_value")
    ).count()
    run = struct(col("_value").alias("value"), col("count").alias("rows"))
    summary_df = runs_df.groupBy(*group, RANGE_PARTITION_COLUMN).agg(
        count("*").alias("runs"),
        F.sum("count").alias("rows"),
        F.sum(col("_value") * col("count")).alias("total"),
        F.max("_value").alias("first_value"),
        F.min(run).alias("last_run"),
    )
    previous_run = lag("last_run").over(partitions.in_turn)
    return summary_df.withColumns(
        {
            "carries_on": previous_run.isNotNull()
            & previous_run["value"].eqNullSafe(col("first_value")),
            "rows_before": _coalesce_zero(F.sum("rows").over(partitions.earlier_parts)),
        }
    )


def with_window_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    running_sums: Mapping[str, Column],
    moving: Mapping[str, MovingAggregate],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running sums and moving aggregates over the rows of each group in the given order.

    Also adds ``earlier_rows`` and ``later_rows``, the group's preceding and following row counts.
    """
    overlap = max(
        (max(-frame.first, frame.last) for frame in moving.values()), default=0
    )
    partitions = RangePartitions(
        df, group, order, identity=order, count=num_partitions, reach=overlap
    )

    # Rows replicated from adjacent partitions contribute only to the moving aggregates.
    in_home_partition = col(RANGE_PARTITION_COLUMN) == col(HOME)
    row_window = partitions.part.orderBy(*order)
    window_columns = {
        "_number": count_if(in_home_partition).over(
            row_window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        "_part_rows": count_if(in_home_partition).over(
            row_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
    }
    for name, expr in running_sums.items():
        window_columns[name] = F.sum(when(in_home_partition, expr)).over(
            row_window.rowsBetween(*_CUMULATIVE_FRAME)
        )
    for name, (aggregate, start, end) in moving.items():
        window_columns[name] = aggregate.over(row_window.rowsBetween(start, end))

    summary_df = partitions.rows.groupBy(*group, RANGE_PARTITION_COLUMN).agg(
        count("*").alias("_rows"),
        *(F.sum(expr).alias(name) for name, expr in running_sums.items()),
    )
    joined_df = partitions.with_carry(
        partitions.distributed_with_visitors()
        .withColumns(window_columns)
        .filter(in_home_partition),
        summary_df,
        _rows_before=F.sum("_rows").over(partitions.earlier_parts),
        _group_rows=F.sum("_rows").over(partitions.all_parts),
        **{
            f"_before_{name}": F.sum(name).over(partitions.earlier_parts)
            for name in running_sums
        },
    )
    row_number = _coalesce_zero("_rows_before") + col("_number")
    return joined_df.select(
        *df.columns,
        *(
            _null_safe_sum(col(f"_before_{name}"), col(name)).alias(name)
            for name in running_sums
        ),
        *moving,
        (row_number - 1).alias("earlier_rows"),
        (coalesce("_group_rows", "_part_rows") - row_number).alias("later_rows"),
    )


def _coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def _null_safe_sum(left: Column, right: Column) -> Column:
    """Add two columns. As with the ``sum`` aggregate, the result is null only if both are null."""
    return coalesce(left + right, left, right)
