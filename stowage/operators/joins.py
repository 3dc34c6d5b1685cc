"""Equi-joins that handle data skew caused by hot or null join keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from stowage.errors import InvalidOption
from stowage.formats import TIMESTAMP_FORMAT_OPTIONS
from stowage.functions.columns import RESERVED_PREFIX, not_null, top_level
from stowage.operators.sets import count_row_occurrences
from stowage.plans.inspection import estimate_size_bytes, fits_broadcast
from stowage.session import shuffle_partition_count

# Target sample size and minimum sampling fraction per side for hot key detection.
_SAMPLE_BYTES = 2**20
_MIN_SAMPLE_FRACTION = 1e-3
# Lower bound on the target number of sampled rows per salt bucket.
_MIN_ROWS_PER_SALT = 500
# Maximum number of key ranges that a membership filter pushes down to the scan.
_NUM_KEY_RANGES = 32

_SALT_COLUMN = f"{RESERVED_PREFIX}scatter"
_SIDES = ("left", "right")
_JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    probes: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the same rows as ``left.join(right, join_keys, how)``, salting hot keys.

    Uses a plain join if the broadcastable side is under the session's broadcast threshold or no
    key is hot. Otherwise each hot key is salted on the skewed side, and its rows on the other side
    are replicated to every salt bucket. Unlike adaptive query execution, this also handles full
    outer joins and keys that are hot on both sides.

    ``probes`` maps ``left`` or ``right`` to the DataFrame to sample for that side's hot keys. Omit
    a side with unique keys, or pass a DataFrame that has the same keys but is cheaper to compute.
    """
    if how not in _JOIN_TYPES:
        raise InvalidOption(
            f"Unknown join type {how!r}: use one of {', '.join(_JOIN_TYPES)}"
        )
    join_keys = list(join_keys)
    is_semi_or_anti = how in ("semi", "anti")
    if is_semi_or_anti:
        right = right.select(*map(top_level, join_keys))
    if how != "full" and fits_broadcast(left if how == "right" else right):
        return left.join(right, join_keys, how)

    if is_semi_or_anti:
        right = right.distinct()
        probes = probes or {"left": left}
    hot_keys = _find_hot_keys(probes or {"left": left, "right": right}, join_keys)
    if hot_keys is None:
        return left.join(right, join_keys, how)

    left = _salt_and_replicate(left, "left", join_keys, hot_keys)
    right = _salt_and_replicate(right, "right", join_keys, hot_keys)
    joined_df = left.join(right, [*join_keys, "_left_piece", "_right_piece"], how)
    if not is_semi_or_anti:
        # A row is only replicated if its key exists on the other side, so a replica with no match
        # in its salt bucket must not be returned as an unmatched row.
        for side, other_side in (_SIDES, _SIDES[::-1]):
            is_unmatched_replica = (
                col(f"_{side}_copied") & col(f"_{other_side}_copied").isNull()
            )
            joined_df = joined_df.filter(~is_unmatched_replica.eqNullSafe(True))
    return joined_df.drop(
        "_left_piece", "_right_piece", "_left_copied", "_right_copied"
    )


def membership_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows whose key appears in ``keys_df``.

    ``keys_df`` must have a single column, named like the column to filter. Any number of keys is
    summarized as a few ranges, which are pushed down to the scan to skip files and row groups. A
    semi join then selects the exact matches. ``keys_df`` is scanned several times.
    """
    (field,) = keys_df.schema
    key = top_level(field.name)
    partitioned_keys = (
        keys_df.dropna().distinct().repartitionByRange(_NUM_KEY_RANGES, key)
    )
    # JSON preserves the exact bounds regardless of data type and time zone.
    bounds_expr = to_json(array(F.min(key), F.max(key)), TIMESTAMP_FORMAT_OPTIONS)
    range_predicate = lit(False)
    for _, bounds_json in (
        partitioned_keys.groupBy(spark_partition_id()).agg(bounds_expr).collect()
    ):
        bounds = from_json(
            lit(bounds_json), ArrayType(field.dataType), TIMESTAMP_FORMAT_OPTIONS
        )
        range_predicate |= key.between(bounds[0], bounds[1])

    def apply_filter(df: DataFrame) -> DataFrame:
        # Skip the range filter if only one side is a string: strings sort differently from the
        # numbers or timestamps they may represent.
        key_types = {field.dataType, df.select(key).schema[0].dataType}
        candidates = (
            df
            if len(key_types) > 1 and StringType() in key_types
            else df.filter(range_predicate)
        )
        matched_df = skew_safe_join(candidates, keys_df, [field.name], "semi")
        return matched_df.select(*map(top_level, df.columns))

    return apply_filter


def _find_hot_keys(
    probes: Mapping[str, DataFrame], join_keys: list[str]
) -> DataFrame | None:
    """Return the hot keys and their salt bucket counts per side, or None if there are none.

    A key is hot if it fills over half an average partition of a side. Each side has fewer than
    twice as many such keys as shuffle partitions, which bounds the data collected and broadcast.
    Sampling only affects how rows are partitioned, never which rows are returned.
    """
    key_counts = count_row_occurrences(
        **{f"_{side}": _sample_keys(df, join_keys) for side, df in probes.items()}
    )
    spark = key_counts.sparkSession
    totals = Observation()
    max_hot_keys = 2 * shuffle_partition_count(spark)
    max_count = greatest(*(f"_{side}" for side in probes), lit(0))
    top_keys = (
        key_counts.observe(totals, *(F.sum(f"_{side}").alias(side) for side in probes))
        .filter(max_count > _MIN_ROWS_PER_SALT)
        .orderBy(max_count.desc())
        .limit(max_hot_keys * len(probes))
        .toArrow()
    )
    if not top_keys.num_rows:
        return None
    bucket_counts = {f"_{side}_pieces": lit(1) for side in _SIDES}
    for side, total in totals.get.items():
        num_buckets = ceil(
            col(f"_{side}") / max(total / max_hot_keys, _MIN_ROWS_PER_SALT)
        )
        bucket_counts[f"_{side}_pieces"] = greatest(num_buckets, lit(1))
    candidates = spark.createDataFrame(top_keys, key_counts.schema).withColumns(
        bucket_counts
    )
    hot_keys = candidates.filter(greatest(*bucket_counts) > 1).select(
        *map(top_level, join_keys), *bucket_counts
    )
    return None if hot_keys.isEmpty() else hot_keys


def _sample_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return a random sample of the join keys, treating all keys that contain a null as one."""
    keys_df = df.select(
        *(when(not_null(*join_keys), top_level(key)).alias(key) for key in join_keys)
    )
    fraction = max(
        _MIN_SAMPLE_FRACTION,
        _SAMPLE_BYTES / max(estimate_size_bytes(keys_df), _SAMPLE_BYTES),
    )
    return keys_df.sample(fraction, seed=0)


def _salt_and_replicate(
    df: DataFrame, side: str, join_keys: list[str], hot_keys: DataFrame
) -> DataFrame:
    """Assign each row a salt bucket on its side and replicate it to the other side's buckets."""
    other_side = "right" if side == "left" else "left"
    num_buckets, num_other_buckets = (
        coalesce(f"_{s}_pieces", lit(1)) for s in (side, other_side)
    )
    hashable_cols = [
        top_level(f.name) for f in df.schema if "map<" not in f.dataType.simpleString()
    ]
    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    salted_df = df.withColumn(
        _SALT_COLUMN, xxhash64(*hashable_cols, spark_partition_id())
    )
    # Null keys never match, so their rows can go to any partition.
    bucket = when(not_null(*join_keys), pmod(_SALT_COLUMN, num_buckets)).otherwise(
        col(_SALT_COLUMN)
    )
    return salted_df.join(broadcast(hot_keys), join_keys, "left").select(
        *map(top_level, df.columns),
        bucket.alias(f"_{side}_piece"),
        explode(sequence(lit(0), num_other_buckets - 1)).alias(f"_{other_side}_piece"),
        (num_other_buckets > 1).alias(f"_{side}_copied"),
    )
