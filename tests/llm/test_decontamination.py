"""Tests for benchmark leak detection, checked against brute-force containment scores."""

from __future__ import annotations

import random
import re

import pytest

from stowage.llm.decontamination import ContainmentRule, drop_leaks, find_leaks
from stowage.session import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_documents_df_from_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

PREAMBLE = "Choose the best of the following answers to this question."
BENCHMARK_ITEMS = [
    *(generate_prose(seed, 5 + 4 * seed) for seed in range(40)),
    *(f"{PREAMBLE} {generate_prose(seed, 12)}" for seed in range(40, 50)),
    *EDGE_CASE_TEXTS[:6],
]


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def shingles(text: str | None, width: int = 5) -> set[str]:
    words = [word for word in re.split(r"[\W_]", (text or "").lower()) if word]
    num_shingles = max(len(words) - width + 1, bool(words))
    return {" ".join(words[start : start + width]) for start in range(num_shingles)}


def leaking(seed: int) -> str:
    """Generate a document with most of an item, possibly split, in altered case and punctuation."""
    rng = random.Random(seed)
    words = rng.choice(BENCHMARK_ITEMS[:50]).upper().replace(".", " —").split()
    leaked_words = words[: round(len(words) * rng.uniform(0.7, 1.1))]
    split_index = rng.choice([0, len(leaked_words) // 2])
    return " ".join(
        [
            generate_prose(1_000 + seed, 10 * seed),
            *leaked_words[:split_index],
            generate_prose(2_000 + seed),
            *leaked_words[split_index:],
        ]
    )


@pytest.mark.parametrize(
    "threshold, block_bytes", [(0.8, 2**20), (0.8, 12_000), (0.3, 2**20), (1, 2**20)]
)
def test_find_leaks_matches_brute_force_containment(spark, threshold, block_bytes):
    texts = [*map(leaking, range(150)), PREAMBLE, "one two", *EDGE_CASE_TEXTS]
    texts.append(f"{EDGE_CASE_TEXTS[-1]} {BENCHMARK_ITEMS[0]}")
    benchmark_shingles = [
        (item_id, shingle_set)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (shingle_set := shingles(item))
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        shingle_set = set().union(*(shingles(text, width) for width in range(1, 6)))
        scores = [
            (item_id, len(item_shingles & shingle_set) / len(item_shingles))
            for item_id, item_shingles in benchmark_shingles
        ]
        expected.append((doc_id, [leak for leak in scores if leak[1] >= threshold]))
    assert sum(bool(leaks) for _, leaks in expected) > 15
    benchmark_df = make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        benchmark_df,
        ContainmentRule(threshold),
        block_bytes,
    )
    assert_rows_equal(leaks_df.select("doc_id", "leaks"), expected)
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [(None, BENCHMARK_ITEMS[3]), (7, BENCHMARK_ITEMS[4]), (7, BENCHMARK_ITEMS[4])],
    )
    rows = [
        (None, BENCHMARK_ITEMS[3]),
        (1, BENCHMARK_ITEMS[4]),
        (1, BENCHMARK_ITEMS[4]),
        (2, None),
        (2, None),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df_from_rows(spark, rows), "leaks", "item_id"
    )
    leaks_df = find_leaks(documents_df, benchmark_df).select("doc_id", "leaks.item_id")
    assert_rows_equal(leaks_df, [(None, [None]), (1, [7]), (1, [7]), (2, []), (2, [])])
    assert_rows_equal(
        drop_leaks(documents_df, benchmark_df), documents_df.filter("doc_id = 2")
    )
    assert_rows_equal(drop_leaks(documents_df, benchmark_df.limit(0)), documents_df)
    assert find_leaks(documents_df.limit(0), benchmark_df).isEmpty()


def test_finds_short_items_in_longer_documents(spark):
    items = ["Red", "red green", "red, green, blue", "red green blue grey", "green red"]
    texts = [
        f"{generate_prose(1)} RED green blue grey {generate_prose(2)}",
        "so red green",
        "green",
        generate_prose(3),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    expected = [(0, [0, 1, 2, 3]), (1, [0, 1]), (2, []), (3, [])]
    assert_rows_equal(leaks_df.select("doc_id", "leaks.item_id"), expected)
