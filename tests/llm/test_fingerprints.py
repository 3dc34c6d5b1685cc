"""Tests for I-Match fingerprints against a pure Python reference implementation."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, xxhash64

from stowage.llm import fingerprints
from stowage.llm.fingerprints import (
    NUM_SUBSETS,
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from stowage.plans.inspection import walk
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_documents_df_from_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_column, get_physical_plan

TEXTS = [generate_prose(seed) for seed in range(60)]


def collect_fingerprints(spark, texts, **options) -> list[str]:
    documents = make_documents_df(spark, texts)
    result = fingerprint_texts(documents, build_lexicon(documents, 1.5, 3.8), **options)
    return [row.fingerprint for row in sorted(result.collect())]


def compute_band_terms(texts) -> list[set[str]]:
    term_sets = [set(re.findall("[a-z]+", text.lower())) for text in texts]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    band_terms = {
        term
        for term, count in doc_freqs.items()
        if 1.5 <= math.log(len(texts) / count) <= 3.8
    }
    return [terms & band_terms for terms in term_sets]


def compute_subset_signatures(term_hashes) -> str:
    subset_hashes = {}
    for term_hash in sorted(term_hashes):
        subset = (term_hash >> 16) % 8 * 16 + term_hash % 16
        hash_bytes = term_hash.to_bytes(4, "little", signed=True)
        subset_hashes[subset] = xxhash.xxh64_intdigest(
            hash_bytes, subset_hashes.get(subset, 42)
        )
    return "".join(
        f"{subset_hashes[i]:016x}"[:3] if i in subset_hashes else "---"
        for i in range(NUM_SUBSETS)
    )


def test_lexicon_matches_terms_in_idf_band(spark):
    lexicon = build_lexicon(make_documents_df(spark, TEXTS), 1.5, 3.8)
    expected = {
        xxhash.xxh64_intdigest(t.encode(), 42)
        for t in set().union(*compute_band_terms(TEXTS))
    }
    assert {term % 2**64 for term in collect_column(lexicon.terms, "term")} == expected
    assert lexicon.size == len(expected)


def test_fingerprints_match_iff_band_terms_match(spark):
    reordered = " ".join(reversed(TEXTS[0].upper().split()))
    texts = [
        *TEXTS,
        reordered,
        f"{TEXTS[1]} the unheardofword",
        f"{TEXTS[2]} {TEXTS[3][:200]}",
    ]
    actual = collect_fingerprints(spark, texts)
    expected = compute_band_terms(texts)
    assert (actual[0], actual[1]) == (actual[60], actual[61])
    for i, j in combinations(range(len(texts)), 2):
        assert (actual[i] == actual[j]) == (expected[i] == expected[j])


def test_similarity_decreases_as_more_words_change(spark):
    words = generate_prose(100).split()
    replacements = generate_prose(101).split()
    edited_texts = [
        " ".join(words[: 120 - count] + replacements[:count])
        for count in (0, 10, 60, 120)
    ]
    fingerprint_cols = list(
        map(lit, collect_fingerprints(spark, [*edited_texts, *TEXTS])[:4])
    )
    unchanged, few_changed, half_changed, all_changed = (
        spark.range(1)
        .select(
            [fingerprint_similarity(fingerprint_cols[0], x) for x in fingerprint_cols]
        )
        .head()
    )
    assert unchanged == 1 > few_changed > 0.6 > half_changed > 0.12 > all_changed


def test_similarity_ignores_empty_subsets(spark):
    primary_hash = "0" * 16
    empty_subsets = "---" * (NUM_SUBSETS - 3)
    left = f"{primary_hash}:abcdef---{empty_subsets}"
    right = f"{primary_hash}:abc123456{empty_subsets}"
    assert (
        spark.range(1).select(fingerprint_similarity(lit(left), lit(right))).first()[0]
        == 2 / 4
    )


def test_fingerprints_match_without_lexicon_broadcast(spark, settings):
    expected = collect_fingerprints(spark, TEXTS)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert collect_fingerprints(spark, TEXTS, broadcast_terms=0) == expected


def test_aggregate_input_is_bounded_by_text_and_rare_term_counts(spark, settings):
    settings("spark.sql.adaptive.enabled", False)
    documents = make_documents_df(spark, TEXTS)
    result = fingerprint_texts(documents, build_lexicon(documents, 1.5, 3.8))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan()
    *_, aggregate_node = (node for node in walk(plan) if "Aggregate" in node.nodeName())
    input_node = next(
        n for n in walk(aggregate_node.child()) if n.metrics().contains("numOutputRows")
    )
    doc_freqs = Counter(
        term for text in TEXTS for term in set(re.findall("[a-z]+", text.lower()))
    )
    num_rare_terms = sum(count == 1 for count in doc_freqs.values())
    assert (
        input_node.longMetric("numOutputRows").value()
        <= len(TEXTS) + num_rare_terms
        < doc_freqs.total() / 4
    )


@pytest.mark.parametrize(
    "stop_terms, least_share", [(1_000, 0.2), (4, 0.75), (0, 0.75), (20, 0.9)]
)
def test_fallback_terms_are_added_in_priority_order(
    spark, monkeypatch, stop_terms, least_share
):
    monkeypatch.setattr(fingerprints, "_STOP_TERMS", stop_terms)
    edge_cases = [
        None,
        "",
        "the of and to in is a for",
        "qq ww ee rr tt yy uu",
        "The zz of xx",
    ]
    duplicate_rows = [
        (1, TEXTS[1]),
        (1, TEXTS[2]),
        *[(None, TEXTS[3]), (None, None)] * 2,
    ]
    rows = [*enumerate(TEXTS + edge_cases), *duplicate_rows]
    terms_by_text = {
        text or "": set(re.findall("[a-z]+", (text or "").lower())) for _, text in rows
    }
    doc_freqs = Counter(term for terms in terms_by_text.values() for term in terms)
    idf = {
        term: math.log(len(terms_by_text) / count) for term, count in doc_freqs.items()
    }
    hashed_terms = make_documents_df(spark, doc_freqs).select(
        "text", F.hash(xxhash64("text"), lit(7))
    )
    hash_by_term = dict(hashed_terms.collect())

    def select_term_hashes(terms: set[str]) -> list[int]:
        band_terms = {term for term in terms if 1.5 <= idf[term] <= 3.8}
        fallback_terms = sorted(
            terms - band_terms,
            key=lambda term: (idf[term] > 3.8, doc_freqs[term], hash_by_term[term]),
        )
        target_count = max(len(band_terms), 5, math.ceil(len(terms) * least_share))
        return [
            hash_by_term[term] for term in [*band_terms, *fallback_terms][:target_count]
        ]

    documents = add_conflicting_columns(
        make_documents_df_from_rows(spark, rows), "whole", "codes", "outside", "band"
    )
    lexicon = build_lexicon(documents, 1.5, 3.8)
    result = fingerprint_texts(documents, lexicon, seed=7, least_share=least_share)
    expected = [
        (
            doc_id,
            compute_subset_signatures(select_term_hashes(terms_by_text[text or ""])),
        )
        for doc_id, text in set(rows)
    ]
    assert_rows_equal(
        result.select("doc_id", substring_index("fingerprint", ":", -1)), expected
    )


def test_handles_edge_case_texts(spark):
    null, empty, blank, word, punctuation, *others = collect_fingerprints(
        spark, EDGE_CASE_TEXTS
    )
    assert null == empty == blank == punctuation
    assert len({null, word, *others}) == 2 + len(others)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (None, TEXTS[0]), (None, TEXTS[1])]
    documents = add_conflicting_columns(
        make_documents_df_from_rows(spark, rows), "term", "code", "fingerprint"
    )
    result = fingerprint_texts(documents, build_lexicon(documents))
    assert_rows_equal(
        result.select("doc_id", "term"),
        [(None, "extra"), (None, "extra"), (1, "extra")],
    )
    assert len(set(collect_column(result, "fingerprint"))) == 2
    assert "Python" not in get_physical_plan(result)
    empty_df = documents.limit(0)
    assert fingerprint_texts(empty_df, build_lexicon(empty_df)).isEmpty()


def test_duplicates_do_not_change_lexicon(spark):
    original_df, duplicated_df = (
        make_documents_df(spark, texts) for texts in (TEXTS, TEXTS + TEXTS[:1] * 30)
    )
    assert_rows_equal(
        build_lexicon(duplicated_df).terms, build_lexicon(original_df).terms
    )


@pytest.mark.parametrize("changed_words", [3, 8])
def test_near_duplicates_stay_similar_at_one_third_of_corpus(spark, changed_words):
    original = generate_prose(500, 300)
    near_duplicates = []
    for i in range(50):
        words = original.split()
        words[5 * i : 5 * i + changed_words] = (
            f"w{i}x{n}" for n in range(changed_words)
        )
        near_duplicates.append(" ".join(words))
    documents = make_documents_df(
        spark,
        [original, *near_duplicates, *(generate_prose(seed) for seed in range(100))],
    )
    result = fingerprint_texts(documents, build_lexicon(documents))
    original_fingerprint = lit(result.filter("doc_id = 0").first().fingerprint)
    rows = sorted(
        result.select(
            "doc_id", fingerprint_similarity(original_fingerprint, col("fingerprint"))
        ).collect()
    )
    assert min(similarity for _, similarity in rows[1:51]) > 0.5
    assert max(similarity for _, similarity in rows[51:]) < 0.05
