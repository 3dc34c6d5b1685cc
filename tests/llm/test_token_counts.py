"""Tests for per-section token counts against another tokenizer's offsets and a brute-force join."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stowage.errors import InvalidOption
from stowage.llm.token_counts import count_tokens, split_sentences
from stowage.llm.tokenizing import resolve_vocabulary_path
from stowage.session import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

SECTION_STRATEGIES = {
    "first": min,
    "last": max,
    "majority": lambda overlaps: max(
        overlaps, key=lambda section: (overlaps[section], section)
    ),
}


@pytest.fixture(scope="module")
def ranks() -> str:
    return resolve_vocabulary_path("byte_bpe_50k.tiktoken")


def split_randomly(text: str, seed: int) -> list[str]:
    split_points = sorted(random.Random(seed).choices(range(len(text) + 1), k=12))
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


@pytest.mark.parametrize("rule", SECTION_STRATEGIES)
def test_counts_match_brute_force(spark, ranks, rule):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    texts = [
        *(generate_prose(seed, 8) for seed in range(30)),
        "internationalization",
        *EDGE_CASE_TEXTS[1:6],
    ]
    documents = [split_randomly(text, seed) for seed, text in enumerate(texts)]
    expected = []
    for doc_id, sections in enumerate(documents):
        spans = list(pairwise(accumulate(map(len, sections), initial=0)))
        offsets = tokenizer.encode("".join(sections)).offsets
        overlaps = [
            {
                i: size
                for i, (lo, hi) in enumerate(spans)
                if (size := min(end, hi) - max(start, lo)) > 0
            }
            for start, end in offsets
        ]
        assigned_sections = list(map(SECTION_STRATEGIES[rule], overlaps))
        for i, span in enumerate(spans):
            boundary_token_count = sum(
                i in token_overlaps and len(token_overlaps) > 1
                for token_overlaps in overlaps
            )
            expected.append(
                (
                    doc_id,
                    i,
                    *span,
                    assigned_sections.count(i),
                    boundary_token_count,
                    len(offsets),
                )
            )
    documents_df = create_small_dataframe(
        spark, enumerate(documents), "doc_id long, parts array<string>"
    )
    assert_rows_equal(count_tokens(documents_df, col("parts"), ranks, rule), expected)


def test_token_with_leading_space_spans_sentence_boundary(spark, ranks):
    documents_df = make_documents_df(spark, ["Go on. We wait.\n"])
    counts_df = count_tokens(documents_df, split_sentences(col("text")), ranks)
    assert_rows_equal(counts_df, [(0, 0, 0, 7, 3, 1, 7), (0, 1, 7, 16, 4, 1, 7)])


def test_section_counts_sum_to_total_for_edge_case_and_long_texts(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, " " * 1_200_000 + "x"]
    counts_df = count_tokens(
        make_documents_df(spark, texts), split_sentences(col("text")), ranks
    )
    totals_df = counts_df.groupBy("doc_id").agg(
        F.max("end"), F.sum("tokens") == F.max("doc_tokens")
    )
    assert_rows_equal(
        totals_df,
        [(doc_id, len(text or ""), True) for doc_id, text in enumerate(texts)],
    )


def test_handles_nulls_empty_input_and_invalid_options(spark, ranks):
    rows = [(None, [None, "cat"]), (1, None), (2, []), (2, [])]
    documents_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, parts array<string>"),
        "tokens",
    )
    counts_df = count_tokens(documents_df, col("parts"), ranks).select(
        "doc_id", "section", "tokens"
    )
    assert_rows_equal(
        counts_df, [(None, 0, 0), (None, 1, 1), (1, 0, 0), (2, 0, 0), (2, 0, 0)]
    )
    assert count_tokens(documents_df.limit(0), col("parts"), ranks).isEmpty()
    for invalid_options in ({"rule": "fair"}, {"keys": ["tokens"]}):
        with pytest.raises(InvalidOption):
            count_tokens(documents_df, col("parts"), ranks, **invalid_options)
