"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import array, collect_set, lit

from stowage.llm import hamming
from stowage.llm.components import connected_components
from stowage.llm.simhash import drop_near_duplicates, group_near_duplicates
from stowage.session import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_documents_df_from_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

HIGH_BITS = [2**bit for bit in range(12, 64)]


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_component_ids(num_nodes: int, edges) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return list(map(min, components))


def find_near_duplicate_pairs(fingerprints: list[int], max_distance: int):
    indexed_pairs = combinations(enumerate(fingerprints), 2)
    return (
        (i, j)
        for (i, x), (j, y) in indexed_pairs
        if (x ^ y).bit_count() <= max_distance
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_groups_match_brute_force(spark):
    words = generate_prose(0, 600).split()
    replacements = generate_prose(1, 600).split()
    variants = [
        " ".join(replacements[:count] + words[count:]) for count in range(0, 200, 4)
    ]
    texts = [
        *(generate_prose(seed) for seed in range(2, 40)),
        *variants,
        generate_prose(5).upper(),
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    fingerprints = list(map(plain_simhash, texts))
    components = compute_component_ids(
        len(texts), find_near_duplicate_pairs(fingerprints, 4)
    )
    assert 40 < len(set(components)) < len(texts) - 30
    expected = zip(range(len(texts)), map(signed, fingerprints), components)
    assert_rows_equal(group_near_duplicates(make_documents_df(spark, texts)), expected)


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(0, 1024), (3, 1024), (4, 40), (7, 100)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, settings, max_distance, tile_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(30)] + [2**64 - 1] * 30
    flip_masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(900)
    )
    fingerprints = list({rng.choice(centres) ^ flip_mask for flip_mask in flip_masks})
    df = create_small_dataframe(
        spark, enumerate(map(signed, fingerprints)), "id long, fingerprint long"
    )
    edges = hamming.find_near_duplicate_edges(
        df, max_distance, tile_rows=tile_rows
    ).collect()
    expected = compute_component_ids(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, max_distance)
    )
    assert compute_component_ids(len(fingerprints), edges) == expected


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    rng = random.Random(0)
    cluster = (rng.getrandbits(12) for _ in range(900))
    outliers = (rng.getrandbits(12) | sum(rng.sample(HIGH_BITS, 4)) for _ in range(300))
    fingerprints = list({*cluster, *outliers})
    df = create_small_dataframe(
        spark, enumerate(map(signed, fingerprints)), "id long, fingerprint long"
    )
    expected = compute_component_ids(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, 4)
    )
    assert 50 < len(set(expected)) < 280
    edges = hamming.find_near_duplicate_edges(df, 4, tile_rows=32).collect()
    assert compute_component_ids(len(fingerprints), edges) == expected


def make_single_bucket_df(spark, rows):
    """Build a DataFrame of (component ID, fingerprint) rows, all in the same bucket."""
    df = create_small_dataframe(
        spark, [(id_, signed(x)) for id_, x in rows], "id long, fingerprint long"
    )
    return df.withColumns({"distances": array(lit(0)), "bucket": lit(0).cast("long")})


def test_skewed_bucket_compares_connected_rows_only_with_outliers_in_range(spark):
    # The cluster is centred on 0, with 13 choose d rows at each Hamming distance d up to 13.
    cluster = [(5, low_bits) for low_bits in range(2**13)]
    outliers = [(i, (2**15 - 1) << (20 + i)) for i in range(5)]
    tiles_df = hamming._assign_candidate_tiles(
        make_single_bucket_df(spark, cluster + outliers), 100, max_distance=4
    )
    # The five outliers at distance 15 share tiles with each other and with rows at 11, 12 and 13.
    assert tiles_df.select("tile").distinct().count() == 1 + 3
    assert tiles_df.count() == 78 + 13 + 1 + 5 * (1 + 3)


def test_large_distant_components_produce_no_candidate_tiles(spark):
    centres = (0, 2**40 - 2**13, 2**64 - 2**37)
    rows = [
        (id_, centre | low_bits)
        for id_, centre in enumerate(centres)
        for low_bits in range(2**13)
    ]
    assert hamming._assign_candidate_tiles(
        make_single_bucket_df(spark, rows), 100, max_distance=4
    ).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_near_duplicates_in_different_components_share_a_tile(
    spark, settings, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(0)
    centres = (2**64 - 1, 2**64 - 2**6, 2**64 - 2**12)
    id_by_fingerprint = {}
    for index in range(900):
        flip_mask = sum(2**bit for bit in rng.sample(range(20), rng.randint(0, 6)))
        id_by_fingerprint[centres[index % 3] ^ flip_mask] = (
            index if index % 7 == 0 else index % 3
        )
    bucket_df = make_single_bucket_df(
        spark, [(id_, x) for x, id_ in id_by_fingerprint.items()]
    )
    tiles_df = hamming._assign_candidate_tiles(bucket_df, 30, max_distance=4)
    tiles_by_fingerprint = dict(
        tiles_df.groupBy("fingerprint").agg(collect_set("tile")).collect()
    )
    ids = list(id_by_fingerprint.values())
    tile_sets = [
        set(tiles_by_fingerprint.get(signed(x), ())) for x in id_by_fingerprint
    ]
    expected_pairs = [
        (i, j)
        for i, j in find_near_duplicate_pairs(list(id_by_fingerprint), 4)
        if ids[i] != ids[j]
    ]
    assert len(expected_pairs) > 1_000
    assert all(tile_sets[i] & tile_sets[j] for i, j in expected_pairs)


@pytest.mark.parametrize("rows", [10, 10**7, 10**10, 10**13])
def test_near_duplicates_share_a_bucket_at_any_row_count(rows):
    masks = hamming._bucket_masks(rows, 4)
    rng = random.Random(rows)
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges = [*zip(path, path[1:]), *star, (70, 71), (71, 70), (80, 80)]
    edges_df = create_small_dataframe(spark, [*edges, (None, 5)], "a long, b long")
    roots = compute_component_ids(200, edges)
    expected = [(node, root) for node, root in enumerate(roots) if node != root]
    assert_rows_equal(connected_components(edges_df), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    expected_rows = [(3, text_a), (4, text_b), (5, None), (None, text_a)]
    duplicate_rows = [
        (9, text_a),
        (3, text_a),
        (7, text_b.upper()),
        (6, ""),
        (9, text_a),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df_from_rows(spark, expected_rows + duplicate_rows),
        "fingerprint",
        "leads",
    )
    result_df = drop_near_duplicates(documents_df)
    assert result_df.columns == documents_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "text", "fingerprint"),
        [(*row, "extra") for row in expected_rows],
    )
