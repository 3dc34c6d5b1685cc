"""Tests that results are unchanged when shuffle data is lost mid-job and recomputed."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32

from stowage.llm import packing
from stowage.llm.fingerprints import build_lexicon, fingerprint_texts
from stowage.llm.hamming import find_near_duplicate_edges
from stowage.llm.tokenizing import resolve_vocabulary_path
from tests.llm.texts import generate_prose, make_documents_df_from_rows
from tests.test_lost_executors import collect_with_shuffle_loss


@pytest.fixture
def documents(spark, settings):
    """Return documents where a third of the rows are identical and row order depends on a shuffle."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(seed, generate_prose(seed, 10 + seed)) for seed in range(200)] + [
        (7, generate_prose(7))
    ] * 100
    return make_documents_df_from_rows(spark, rows).repartition(5)


def test_packing_is_deterministic_and_avoids_skew_from_duplicates(
    documents, monkeypatch
):
    monkeypatch.setattr(packing, "_LEAST_TASK_BYTES", 1)

    def pack_with_checksums():
        pieces = packing.pack_documents(
            documents, resolve_vocabulary_path("word_bpe_49k.json"), 1
        )
        return pieces.withColumn("ids", crc32("ids"))

    baseline = pack_with_checksums().collect()
    assert collect_with_shuffle_loss(pack_with_checksums()) == Counter(baseline)
    pieces_per_task = Counter(piece.sequence_id >> 32 for piece in baseline)
    assert max(pieces_per_task.values()) < len(baseline) / 4


def test_fingerprints_are_unchanged_after_shuffle_loss(documents):
    lexicon = build_lexicon(documents)
    baseline = Counter(fingerprint_texts(documents, lexicon).collect())
    assert collect_with_shuffle_loss(fingerprint_texts(documents, lexicon)) == baseline


def test_edges_in_skewed_bucket_are_unchanged_after_shuffle_loss(documents):
    ids = documents.select(col("doc_id").alias("id")).distinct()
    similar_fingerprints = ids.withColumn("fingerprint", col("id") * 37)
    baseline = Counter(
        find_near_duplicate_edges(similar_fingerprints, 2, tile_rows=50).collect()
    )
    assert (
        collect_with_shuffle_loss(
            find_near_duplicate_edges(similar_fingerprints, 2, tile_rows=50)
        )
        == baseline
    )
