"""Hamming-distance similarity search over 64-bit fingerprints, using pivot filtering.

By the triangle inequality, the distance between two fingerprints is at least the difference between
their distances to any third one. Each fingerprint therefore gets a vector of distances to fixed
reference fingerprints (pivots). A pair is pruned if its distances to any pivot differ by more than
the threshold, and only the remaining candidates are compared exactly.

Fingerprints are bucketed so that no task processes all of them. No matching pair is lost: with the
bits split into blocks, fingerprints within distance d differ in at most d blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from stowage.errors import InvalidOption
from stowage.functions.columns import not_null
from stowage.llm.components import connected_components
from stowage.llm.words import mix64
from stowage.llm.workers import ship_library
from stowage.operators.joins import skew_safe_join
from stowage.session import materialize

# Add blocks until random fingerprints average at most _BUCKET_ROWS rows per bucket, unless that
# would replicate each fingerprint into more than _MOST_BUCKETS buckets.
_BUCKET_ROWS, _MOST_BUCKETS = 256, 128
# Maximum tile size for the initial sorted-neighborhood pass over an oversized bucket.
_SORTED_TILE_ROWS = 256

_ROW_COLUMNS = ("id", "fingerprint", "distances")
_MEMBER, _GUEST, _STRAY = range(3)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = 16,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``id`` pairs connecting all rows whose fingerprints are within ``max_distance`` bits.

    The fingerprints must be distinct and cheap to scan repeatedly. The result is a spanning forest
    per task rather than every matching pair, but it has the same connected components as the full
    set of matches.

    A bucket with more than ``tile_rows`` rows is a cluster of near duplicates, most of which are
    connected by a sorted-neighborhood pass. The resulting large components need no further internal
    comparisons and are compared only with nearby rows, in tiles of bounded size.
    """
    if not 0 <= max_distance < 64:
        raise InvalidOption("The bit distance must be from 0 to 63")
    ship_library(fingerprints.sparkSession)
    fingerprint = col("fingerprint")
    pivots = mix64(np.arange(1, num_pivots + 1)).view(np.int64).tolist()
    distances = (
        bit_count(fingerprint.bitwiseXOR(pivot)).cast("byte") for pivot in pivots
    )
    masks = _bucket_masks(fingerprints.count(), max_distance)
    bucket_keys = (xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    bucketed_df = fingerprints.select(
        "id",
        "fingerprint",
        array(*distances).alias("distances"),
        explode(array(*bucket_keys)).alias("bucket"),
    )
    oversized_df = materialize(
        bucketed_df.groupBy("bucket").count().filter(col("count") > tile_rows)
    )
    if oversized_df.isEmpty():
        return _find_edges_in_tiles(
            bucketed_df.withColumnRenamed("bucket", "tile"), max_distance
        )

    joined_df = skew_safe_join(
        bucketed_df, oversized_df, ["bucket"], "left", {"left": bucketed_df}
    )
    sparse_df = (
        joined_df.filter(~not_null("count"))
        .drop("count")
        .withColumnRenamed("bucket", "tile")
    )
    dense_df = materialize(joined_df.filter(not_null("count")).drop("count"))
    initial_edges = _find_edges_in_tiles(
        sparse_df.unionByName(_assign_sorted_neighborhood_tiles(dense_df, tile_rows)),
        max_distance,
    )
    components = connected_components(initial_edges).toDF("id", "other_id")
    relabeled_df = dense_df.join(components, "id", "left").withColumn(
        "id", coalesce("other_id", "id")
    )
    tiles = _assign_candidate_tiles(
        materialize(relabeled_df.drop("other_id")), tile_rows, max_distance
    )
    return components.union(_find_edges_in_tiles(tiles, max_distance))


def _bucket_masks(num_rows: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two matching fingerprints are equal under at least one."""
    num_blocks = max_distance + 1
    while (
        num_rows > _BUCKET_ROWS * 2 ** (64 * (num_blocks - max_distance) / num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= _MOST_BUCKETS
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_sorted_neighborhood_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each row to two half-overlapping tiles of adjacent rows in sort order."""
    sort_keys = "bucket", "fingerprint"
    half_tile_index = floor(
        monotonically_increasing_id() * 2 / min(tile_rows, _SORTED_TILE_ROWS)
    )
    indexed_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("at", half_tile_index)
    )
    return indexed_df.withColumn("at", explode(array("at", col("at") + 1))).select(
        xxhash64("bucket", "at").alias("tile"), *_ROW_COLUMNS
    )


def _assign_candidate_tiles(
    df: DataFrame, tile_rows: int, max_distance: int
) -> DataFrame:
    """Assign tiles so that every candidate pair in a bucket with different ids shares a tile.

    A component with more than ``tile_rows`` rows is a ``core``, and its centroid is used as a pivot.
    Its rows (``_MEMBER``) are grouped into rings by distance to the centroid. Any other row is
    replicated (as ``_GUEST``) only to the rings within ``max_distance`` of its own distance. Rows
    that belong to no core (``_STRAY``) are also compared with each other.
    """
    fingerprint = col("fingerprint")
    radius = col("radius")
    distance = bit_count(fingerprint.bitwiseXOR(col("centre")))
    centroids = materialize(
        df.groupBy("bucket", "id")
        .agg(
            when(F.count("*") > tile_rows, _bitwise_majority(fingerprint)).alias(
                "centre"
            )
        )
        .filter(not_null("centre"))
    )
    joined_df = skew_safe_join(df, centroids, ["bucket", "id"], "left", {"left": df})
    large_components = materialize(
        joined_df.filter(not_null("centre"))
        .groupBy("bucket", col("id").alias("core"), "centre")
        .agg(F.max(distance).alias("radius"))
    )

    is_member = col("id") == col("core")
    margin = when(is_member, 0).otherwise(max_distance)
    rings = sequence(distance - margin, least(distance + margin, radius))
    role = when(is_member, _MEMBER).otherwise(_GUEST)
    ring_df = (
        skew_safe_join(df, large_components, ["bucket"], "inner", {"left": df})
        .filter(distance - margin <= radius)
        .withColumn("ring", explode(rings))
        .select(
            xxhash64("bucket", "core", "ring").alias("cell"),
            role.alias("role"),
            *_ROW_COLUMNS,
        )
    )
    non_core_df = joined_df.filter(~not_null("centre")).select(
        "bucket", lit(_STRAY), *_ROW_COLUMNS
    )
    return _assign_block_pair_tiles(materialize(ring_df.union(non_core_df)), tile_rows)


def _bitwise_majority(fingerprint: Column) -> Column:
    """Aggregate a group's fingerprints by majority vote on each bit."""
    votes = (avg(getbit(fingerprint, lit(bit))) > 0.5 for bit in range(64))
    bits = (shiftleft(vote.cast("long"), bit) for bit, vote in enumerate(votes))
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)


def _assign_block_pair_tiles(cells: DataFrame, tile_rows: int) -> DataFrame:
    """Split each ``cell`` into blocks and assign one tile to each pair of blocks to compare.

    ``_MEMBER`` blocks are paired with ``_GUEST`` blocks, and ``_STRAY`` blocks with each other.
    Member blocks are numbered after the others.
    """
    role = col("role")
    num_outer = col("outer_parts")
    num_member = col("member_parts")
    block_counts = materialize(
        cells.groupBy("cell")
        .agg(
            ceil(count_if(role != _MEMBER) / tile_rows).alias("outer_parts"),
            ceil(count_if(role == _MEMBER) / tile_rows).alias("member_parts"),
            bool_or(role == _STRAY).alias("has_strays"),
        )
        .filter(col("has_strays") | (least(num_outer, num_member) > 0))
    )
    row_hash = xxhash64("fingerprint")
    block_id = when(role == _MEMBER, num_outer + pmod(row_hash, num_member)).otherwise(
        pmod(row_hash, num_outer)
    )
    outer_blocks = sequence(lit(0), num_outer - 1)
    member_blocks = sequence(num_outer, num_outer + num_member - 1)
    tile = xxhash64("cell", least(block_id, "other"), greatest(block_id, "other"))
    return (
        skew_safe_join(cells, block_counts, ["cell"], "inner", {"left": cells})
        .withColumn(
            "other",
            explode(when(role == _GUEST, member_blocks).otherwise(outer_blocks)),
        )
        .select(tile.alias("tile"), *_ROW_COLUMNS)
    )


def _find_edges_in_tiles(tiles: DataFrame, max_distance: int) -> DataFrame:
    sort_keys = "tile", col("distances")[0], "fingerprint"
    sorted_df = tiles.repartition("tile").sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(
        partial(_find_edges_in_batches, max_distance), "id long, other_id long"
    )


def _find_edges_in_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges found in each batch.

    A batch's last tile may continue in the next batch, so it is carried over and searched again.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        tiles = rows["tile"].to_numpy()
        ids = rows["id"].to_numpy()
        distances = (
            rows["distances"].flatten().to_numpy().reshape(len(rows), -1).T.copy()
        )
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        roots = _find_component_roots(tiles, ids, distances, fingerprints, max_distance)
        non_roots = np.flatnonzero(ids != ids[roots])
        yield pa.record_batch({"id": ids[non_roots], "other_id": ids[roots[non_roots]]})
        carryover = [rows.slice(np.searchsorted(tiles, tiles[-1]))]


def _find_component_roots(
    tiles: np.ndarray,
    ids: np.ndarray,
    distances: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the index of the first row in each row's connected component.

    Rows must be sorted by tile, then by distance to the first pivot. Rows with the same id start
    in the same component and are never compared.
    """
    _, first_indices, inverse_indices = np.unique(
        ids, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse_indices]
    active = np.arange(len(tiles))
    for offset in count(1):
        # Rows are sorted, so once the row ``offset`` ahead is out of range, all later ones are too.
        active = active[active + offset < len(tiles)]
        in_range = distances[0][active + offset] - distances[0][active] <= max_distance
        active = active[in_range & (tiles[active + offset] == tiles[active])]
        if not len(active):
            return roots
        candidates = active[roots[active] != roots[active + offset]]
        for pivot_distances in distances[1:]:
            lower_bound = np.abs(
                pivot_distances[candidates] - pivot_distances[candidates + offset]
            )
            candidates = candidates[lower_bound <= max_distance]
        hamming_distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[hamming_distances <= max_distance]
        roots = _union_components(roots, matches, matches + offset)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left_roots = roots[left[unmerged]]
        right_roots = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
