"""Interval overlap detection that never compares non-overlapping pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from stowage.operators.pieces import HOME, RANGE_PARTITION_COLUMN, RangePartitions

# Generate each interval's pairs in batches of this size, however many overlaps it has.
_PAIR_BATCH_SIZE = 4096


def find_overlapping_pairs(
    intervals: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Find pairs of distinct items in the same group whose intervals overlap.

    ``intervals`` has the integer columns ``start`` and ``end`` (exclusive). Rows with a null or an
    empty interval are ignored. The result has ``group_col``, the ordered item pair ``low`` and
    ``high``, and ``overlap``, the length of the longest overlap between their intervals.

    When two intervals overlap, one starts inside the other. With intervals indexed by start, those
    starting inside a given interval have the indices that follow its own, up to the number of
    starts before its end. The data is range partitioned evenly, and each interval is replicated to
    every partition it spans. The work is therefore proportional to input plus output size for any
    interval lengths and group sizes. The input is scanned once for boundaries and once for pairs.
    """
    valid_df = (
        intervals.select(group_col, item_col, "start", "end")
        .dropna()
        .filter("end > start")
        .distinct()
    )
    partitions = RangePartitions(
        valid_df, [group_col], ["start"], identity=[item_col, "start", "end"]
    )
    indexed_df = _index_overlapping_intervals(
        partitions.distributed_through([col("end") - 1]), partitions.part, item_col
    )

    # Explode each interval over its index range, then pair it with the interval at each index.
    own_index, batch_start, last_index, other_index = map(
        col, ("_own", "_first", "_last", "_number")
    )
    batch_size = lit(_PAIR_BATCH_SIZE)
    pairing_window = Window.partitionBy(
        group_col, RANGE_PARTITION_COLUMN, other_index
    ).orderBy(own_index.desc())
    paired_df = (
        _with_last_overlap_index(indexed_df, partitions.part)
        .withColumn("_first", explode(sequence(own_index, last_index, batch_size)))
        .withColumn(
            "_number",
            explode(
                sequence(batch_start, least(batch_start + batch_size - 1, last_index))
            ),
        )
        .withColumn(
            "_other", first(struct(item_col, "start", "end")).over(pairing_window)
        )
    )
    other = col("_other")
    pair = least(item_col, other[item_col]).alias("low"), greatest(
        item_col, other[item_col]
    ).alias("high")
    return (
        paired_df.filter((other_index > own_index) & (col(item_col) != other[item_col]))
        .groupBy(group_col, *pair)
        .agg(F.max(least("end", other["end"]) - other["start"]).alias("overlap"))
    )


def _index_overlapping_intervals(
    replicated_df: DataFrame, partition_window: WindowSpec, item_col: str
) -> DataFrame:
    """Add each interval's index as ``_own`` and drop non-overlapping intervals to save memory.

    Indices restart in each partition, and intervals replicated from earlier ones all have index 0.
    """
    by_start = partition_window.orderBy("start", "end", item_col)
    running_window = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = by_start.rowsBetween(Window.unboundedPreceding, -1)
    own_index = count_if(col(HOME) == col(RANGE_PARTITION_COLUMN)).over(running_window)
    overlaps_earlier = col("start") < F.max("end").over(preceding_window)
    overlaps_next = col("end") > lead("start").over(by_start)
    return (
        replicated_df.withColumns(
            {"_own": own_index, "_overlaps": overlaps_earlier | overlaps_next}
        )
        .filter("_overlaps")
        .drop(HOME, "_overlaps")
    )


def _with_last_overlap_index(
    indexed_df: DataFrame, partition_window: WindowSpec
) -> DataFrame:
    """Add ``_last``, the highest index of any interval that starts before this one ends."""
    is_start = col("_is_start")
    # Ends sort before starts at the same position, so adjacent intervals do not overlap.
    running_window = partition_window.orderBy("_at", is_start).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        indexed_df.withColumn("_is_start", explode(lit([True, False])))
        .withColumn("_at", when(is_start, col("start")).otherwise(col("end")))
        .withColumn("_last", F.max("_own").over(running_window))
        .filter(~is_start)
        .drop("_is_start", "_at")
    )
