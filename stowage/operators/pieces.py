"""Range partitioning by sort key into partitions of roughly equal size, one per task.

``repartitionByRange`` does this too, but resamples its boundaries in every job and does not expose
them. Here they are sampled once and embedded in the plan, so a row's partition ID is an ordinary
column: it can be used as a grouping or join key, and recomputed after an executor is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    get,
    lit,
    rand,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from stowage.formats import TIMESTAMP_FORMAT_OPTIONS
from stowage.functions.numeric import deterministic_uniform
from stowage.plans.inspection import estimate_size_bytes

RANGE_PARTITION_COLUMN = "_piece"
HOME = "_home"
_SORT_KEY_COLUMN = "_key"

#: Session setting for the target rows per partition, which determines the partition count.
PARTITION_ROWS_SETTING = "spark.stowage.pieceRows"
_DEFAULT_PARTITION_ROWS = 2_000_000
# Minimum partition size when shrinking partitions to use otherwise idle cores.
_MIN_PARTITION_ROWS = 1_000

# Target and minimum number of keys to sample per partition when choosing boundaries.
_KEYS_PER_PIECE, _LEAST_KEYS_PER_PIECE = 1_000, 25
# Assumed minimum row size in Spark's plan size estimate.
_MIN_ROW_BYTES = 8

SortOrder = Sequence[Column | str]


class RangePartitions:
    """Range partitions of ``df`` by ``group`` and then ``order``, ascending with nulls first.

    If ``identity`` columns uniquely identify the rows of a group, boundaries are sampled by their
    hash, which lets Spark push the sampling filter below an upstream aggregation.
    ``reach`` is the number of overlap rows a partition needs beyond each of its boundaries.
    """

    def __init__(
        self,
        df: DataFrame,
        group: Sequence[str],
        order: SortOrder,
        identity: SortOrder = (),
        count: int | None = None,
        reach: int = 0,
    ):
        self._group = list(group)
        keyed_df = df.withColumn(_SORT_KEY_COLUMN, _build_key_struct([*group, *order]))
        self._key_type = keyed_df.schema[_SORT_KEY_COLUMN].dataType

        random_value = (
            deterministic_uniform(_build_key_struct([*group, *identity]), seed=0)
            if identity
            else rand(seed=0)
        )
        min_keys = _LEAST_KEYS_PER_PIECE * max(reach, 1)
        fraction = _get_sample_fraction(df, count, min_keys)
        self._keys = (
            _sorted_keys(keyed_df.filter(random_value < fraction)) if count != 1 else []
        )
        sample_size = len(self._keys)
        count = count or _get_partition_count(
            df.sparkSession, sample_size / fraction, sample_size // min_keys
        )
        stride = max(math.ceil(len(self._keys) / count), reach, 1)
        boundaries = range(stride, len(self._keys) - reach, stride)
        self._cuts = (
            _align_boundaries_to_ties(self._keys, boundaries, reach)
            if reach
            else boundaries
        )
        self._reach = reach
        self._placed = self._with_piece(keyed_df)

        #: Whether any single sort key has more rows than the target partition size.
        self.has_mass_of_ties = max(Counter(self._keys).values(), default=0) > stride
        #: The input rows with their partition IDs.
        self.rows = self._placed.drop(_SORT_KEY_COLUMN)
        #: Window over the rows of one group within one partition.
        self.part = Window.partitionBy(*group, RANGE_PARTITION_COLUMN)
        #: Windows over a summary with one row per group and partition.
        self.all_parts = Window.partitionBy(*group)
        self.in_turn = self.all_parts.orderBy(RANGE_PARTITION_COLUMN)
        self.earlier_parts = self.in_turn.rowsBetween(Window.unboundedPreceding, -1)

    def distributed(self) -> DataFrame:
        """Repartition the rows so that each task processes one range partition."""
        return self.rows.repartitionById(len(self._cuts) + 1, RANGE_PARTITION_COLUMN)

    def distributed_with_visitors(self) -> DataFrame:
        """Like :meth:`distributed`, but replicate rows near a boundary to the adjacent partition.

        ``HOME`` holds a row's original partition ID. Sampled keys come from real
        rows, so the range within ``reach`` sampled keys of a boundary always includes the
        ``reach`` rows next to it.
        """
        key = col(_SORT_KEY_COLUMN)
        home_id = col(HOME)
        overlap_end_keys = self._keys_at(
            boundary + self._reach - 1 for boundary in self._cuts
        )
        near_start = lit(self._reach > 0) & (key <= get(overlap_end_keys, home_id - 1))
        near_end = key >= get(
            self._keys_at(boundary - self._reach for boundary in self._cuts), home_id
        )
        target_ids = sequence(
            when(near_start, home_id - 1).otherwise(home_id),
            when(near_end, home_id + 1).otherwise(home_id),
        )
        replicated_df = self._placed.withColumnRenamed(
            RANGE_PARTITION_COLUMN, HOME
        ).withColumn(RANGE_PARTITION_COLUMN, explode(target_ids))
        return replicated_df.drop(_SORT_KEY_COLUMN).repartitionById(
            len(self._cuts) + 1, RANGE_PARTITION_COLUMN
        )

    def distributed_through(self, end_key: SortOrder) -> DataFrame:
        """Like :meth:`distributed`, but replicate each row from its partition through ``end_key``.

        ``HOME`` holds a row's original partition ID.
        """
        home_df = self._placed.withColumnRenamed(RANGE_PARTITION_COLUMN, HOME)
        spans_df = self._with_piece(
            home_df.withColumn(
                _SORT_KEY_COLUMN, _build_key_struct([*self._group, *end_key])
            )
        )
        replicated_df = spans_df.withColumn(
            RANGE_PARTITION_COLUMN, explode(sequence(HOME, RANGE_PARTITION_COLUMN))
        )
        return replicated_df.drop(_SORT_KEY_COLUMN).repartitionById(
            len(self._cuts) + 1, RANGE_PARTITION_COLUMN
        )

    def with_carry(
        self, df: DataFrame, summary_df: DataFrame, **carry_columns: Column
    ) -> DataFrame:
        """Join ``carry_columns`` onto ``df`` from a summary with one row per group and partition.

        The columns are null for groups contained in a single partition. Only a partition's first
        and last groups can cross a boundary, so at most two rows per partition are broadcast.
        """
        join_keys = [*self._group, RANGE_PARTITION_COLUMN]
        carry_df = summary_df.select(
            *(col(key).alias(f"_carry_{key}") for key in join_keys),
            *(column.alias(name) for name, column in carry_columns.items()),
            F.count("*").over(self.all_parts).alias("_parts"),
        ).filter(col("_parts") > 1)
        join_conditions = [
            col(key).eqNullSafe(col(f"_carry_{key}")) for key in join_keys
        ]
        return df.join(broadcast(carry_df), join_conditions, "left")

    def _keys_at(self, indices: Iterable[int]) -> Column:
        keys_json = ",".join(self._keys[index] for index in indices)
        return from_json(
            lit(f"[{keys_json}]"), ArrayType(self._key_type), TIMESTAMP_FORMAT_OPTIONS
        )

    def _with_piece(self, keyed_df: DataFrame) -> DataFrame:
        """Assign partition IDs by binary search over the boundaries, one bit per step."""
        partition_id = col(RANGE_PARTITION_COLUMN)
        keyed_df = keyed_df.withColumn(RANGE_PARTITION_COLUMN, lit(0))
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = self._keys_at(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            upper_half = when(
                col(_SORT_KEY_COLUMN) >= get(midpoints, partition_id), 1
            ).otherwise(0)
            keyed_df = keyed_df.withColumn(
                RANGE_PARTITION_COLUMN, partition_id * 2 + upper_half
            )
        return keyed_df


def _sorted_keys(sample_df: DataFrame) -> list[str]:
    """Collect the sorted sample keys as JSON, which Spark can parse into literals of any type."""
    keys_df = (
        sample_df.select(_SORT_KEY_COLUMN)
        .repartition(1)
        .sortWithinPartitions(_SORT_KEY_COLUMN)
    )
    return (
        keys_df.select(to_json(_SORT_KEY_COLUMN, TIMESTAMP_FORMAT_OPTIONS))
        .toArrow()[0]
        .to_pylist()
    )


def _align_boundaries_to_ties(
    keys: list[str], boundaries: range, reach: int
) -> list[int]:
    """Move boundaries to the first of any tied keys, keeping those at least ``reach`` keys apart.

    Equal keys share a partition, so ties could otherwise leave a partition nearly empty, and
    overlap rows are only replicated to adjacent partitions.
    """
    aligned, run_start = [0], 0
    for index, key in enumerate(keys):
        run_start = run_start if key == keys[run_start] else index
        if index in boundaries and run_start - aligned[-1] >= reach:
            aligned.append(run_start)
    return aligned[1:]


def _get_sample_fraction(df: DataFrame, count: int | None, min_keys: int) -> float:
    """Return the fraction of rows to sample when choosing partition boundaries.

    Large inputs all use the same fraction, and their size is then estimated from the sample. The
    plan's size estimate only raises the fraction when a small input would leave cores idle. Rows
    are counted only if the caller requests an exact number of partitions.
    """
    if count is not None:
        return min(4 * count * min_keys / max(df.count(), 1), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism_fraction = (
        cores * _KEYS_PER_PIECE * _MIN_ROW_BYTES / max(estimate_size_bytes(df), 1)
    )
    return min(
        max(parallelism_fraction, min_keys / _get_rows_per_partition(df.sparkSession)),
        1,
    )


def _get_partition_count(
    spark: SparkSession, estimated_rows: float, max_cores: int
) -> int:
    cores = min(spark.sparkContext.defaultParallelism, max_cores)
    return max(
        math.ceil(estimated_rows / _get_rows_per_partition(spark)),
        min(cores, int(estimated_rows / _MIN_PARTITION_ROWS)),
        1,
    )


def _get_rows_per_partition(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITION_ROWS_SETTING, str(_DEFAULT_PARTITION_ROWS)))


def _build_key_struct(sort_keys: SortOrder) -> Column:
    columns = (col(key) if isinstance(key, str) else key for key in sort_keys)
    return struct(*(column.alias(f"k{index}") for index, column in enumerate(columns)))
