"""Tests that the label model recovers known accuracies and the scorer generalizes to held-out texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, col

from stowage.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from stowage.llm.quality import drop_low_quality, score_quality, train_quality_model
from stowage.llm.signals import text_signals
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_documents_df_from_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_column


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = generate_prose(seed).split()
    return [
        " ".join(f"{word}#$%" for word in words),
        " ".join([f"{word.upper()}!!!" for word in words[:20]] * 6),
        " > ".join(word for word in words if len(word) > 3),
        " ".join(word for word in words[:3] for _ in range(40)),
    ][seed % 4]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [junk(0)] * 1_000
    texts = [
        *(generate_prose(seed, 20 + seed) for seed in range(400)),
        *map(junk, range(80)),
        *duplicates,
    ]
    return train_quality_model(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS), sample_texts=400
    )


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.97, 0.7])
    accuracy_on_bad = np.array([0.95, 0.9, 0.9, 0.8, 0.3])
    is_good = rng.random((50_000, 1)) < 0.75
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.05] = ABSTAIN
    label_model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), bad_classes=1
    )
    assert label_model.shares[0] == pytest.approx(0.75, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert np.mean((label_model.posterior(votes)[:, :1] > 0.5) == is_good) > 0.98


def test_computes_text_signals(spark):
    documents = make_documents_df(spark, ["so so so so", "so | YOU idiot.", None])
    assert_rows_equal(
        documents.select(text_signals(col("text")).alias("signals")).select(
            "signals.*"
        ),
        [
            (4.0, 0.0, 1.0, 0.0, 0.0, 1.0, 0.0, 0.75, 0.5, 0.0),
            (4.0, 2 / 12, 0.25, 0.25, 0.25, 0.25, 0.25, 0.0, 0.0, 1.0),
            (0.0,) * 10,
        ],
    )


def test_held_out_texts_are_classified_correctly(spark, model):
    texts = [
        *(generate_prose(1_000 + n, 3 + 5 * n) for n in range(100)),
        *map(junk, range(2_000, 2_100)),
    ]
    filtered_df = drop_low_quality(make_documents_df(spark, texts), model)
    assert collect_column(filtered_df, "doc_id") == list(range(100))


def test_clean_corpus_retains_all_documents(spark):
    documents = make_documents_df(
        spark, [generate_prose(seed, 1 + 3 * seed) for seed in range(100)]
    )
    assert drop_low_quality(documents, train_quality_model(documents)).count() == 100


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [
        (None, EDGE_CASE_TEXTS[-1]),
        (1, junk(3)),
        (1, junk(3)),
        (2, None),
        (3, " \n"),
    ]
    documents = add_conflicting_columns(
        make_documents_df_from_rows(spark, rows), "keep", "signals", "quality_score"
    )
    scored_df = score_quality(documents, model)
    actual = scored_df.select(
        "doc_id", "keep", array_contains("objections", "stutters"), "signals"
    )
    expected = [
        (None, True, False),
        *[(1, False, True)] * 2,
        (2, False, False),
        (3, False, False),
    ]
    assert_rows_equal(actual, [(*row, "extra") for row in expected])
    assert score_quality(documents.limit(0), model).isEmpty()
    assert (
        drop_low_quality(documents, train_quality_model(documents.limit(0))).count()
        == 3
    )
