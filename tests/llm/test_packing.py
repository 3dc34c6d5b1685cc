"""Tests that packing preserves every document's token IDs and yields full, balanced sequences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stowage.errors import InvalidOption
from stowage.llm import tokenizing
from stowage.llm.packing import Tiers, assemble_sequences, pack_documents
from stowage.llm.tokenizing import resolve_vocabulary_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_documents_df_from_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

TEXTS = [
    *(
        generate_prose(seed, int(random.Random(seed).lognormvariate(3, 1.2)))
        for seed in range(600)
    ),
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|>a \u0301b, 12\u2003c",
    "J\u030c. ÀÿßÞ?! Word, word.x ...",
]
TIERS = Tiers((64, 128, 256, 512), step_tokens=2048, pool_tokens=50_000)


def group_rows(rows, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request) -> str:
    return resolve_vocabulary_path(request.param)


@pytest.fixture(scope="module")
def pieces(spark, vocabulary):
    return pack_documents(
        make_documents_df(spark, TEXTS), vocabulary, 1, TIERS
    ).collect()


def test_pieces_reconstruct_document_token_ids(pieces, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, text in enumerate(TEXTS):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        actual = []
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (len(actual), len(expected))
            actual += np.frombuffer(piece.ids, "<u4").tolist()
            assert len(actual) == piece.start + piece.length
        assert actual == expected


def test_sequences_have_no_gaps_and_fill_their_tier(pieces):
    num_underfilled = 0
    for sequence in group_rows(pieces, "sequence_id", "offset").values():
        end_offsets = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= sequence[0].tier
        num_underfilled += end_offsets[-1] < sequence[0].tier
    assert num_underfilled <= 1
    assert {piece.tier for piece in pieces} == set(TIERS.sizes)


def test_step_groups_have_one_tier_and_equal_token_counts(pieces):
    steps = group_rows(pieces, "step_id", "sequence_id").values()
    assert all(len({piece.tier for piece in step}) == 1 for step in steps)
    token_counts = [sum(piece.length for piece in step) for step in steps]
    assert max(token_counts) == TIERS.step_tokens
    assert sum(count < TIERS.step_tokens for count in token_counts) <= len(TIERS.sizes)


def test_documents_within_context_window_are_rarely_split(pieces):
    piece_counts = Counter(piece.doc_id for piece in pieces if piece.doc_tokens <= 512)
    assert sum(count > 1 for count in piece_counts.values()) < 0.2 * len(piece_counts)


def test_assembly_concatenates_pieces_and_right_pads(spark, pieces):
    pieces_by_sequence = group_rows(pieces, "sequence_id", "offset")
    table = pa.Table.from_pylist([piece.asDict() for piece in reversed(pieces)])
    sequences = assemble_sequences(
        spark.createDataFrame(table), pad_id=70_000
    ).collect()
    assert sorted(sequence.sequence_id for sequence in sequences) == sorted(
        pieces_by_sequence
    )
    for sequence in sequences:
        sequence_pieces = pieces_by_sequence[sequence.sequence_id]
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in sequence_pieces), "<u4"
        ).tolist()
        padded_ids = token_ids + [70_000] * (sequence.tier - len(token_ids))
        assert np.frombuffer(sequence.ids, "<u4").tolist() == padded_ids
        assert sequence.doc_ids == [piece.doc_id for piece in sequence_pieces]
        assert sequence.ends == [
            piece.offset + piece.length for piece in sequence_pieces
        ]


def test_assembly_handles_edge_case_pieces_and_empty_input(spark):
    documents = make_documents_df_from_rows(spark, [(None, None), (None, "")])
    packed = pack_documents(
        documents, resolve_vocabulary_path("word_bpe_49k.json"), 1, Tiers((4,))
    )
    (sequence,) = assemble_sequences(
        add_conflicting_columns(packed, "pieces", "ends"), pad_id=9
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [1, 1, 9, 9]
    assert (sequence.doc_ids, sequence.ends) == ([None, None], [1, 2])
    assert assemble_sequences(packed.limit(0), pad_id=9).isEmpty()


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json"))
    encoder = tokenizing._Encoder(tokenizer.to_str().encode())
    for text in ["", *TEXTS[:40], " "]:
        token_ids, _ = encoder.encode(pa.array([text]))
        assert token_ids.tolist() == tokenizer.encode(text).ids


def test_handles_edge_case_rows_and_empty_input(spark):
    vocabulary = resolve_vocabulary_path("word_bpe_49k.json")
    rows = [(None, "cat"), (1, "cat"), (1, "cat"), (2, None)]
    documents = add_conflicting_columns(
        make_documents_df_from_rows(spark, rows), "ids", "start", "tier", "task"
    )
    packed = pack_documents(documents, vocabulary, 1).select(
        "doc_id", "length", "sequence_id"
    )
    assert_rows_equal(packed, [(None, 2, 0), (1, 2, 0), (1, 2, 0), (2, 1, 0)])
    assert pack_documents(documents.limit(0), vocabulary, 1).isEmpty()
    with pytest.raises(InvalidOption):
        Tiers((100, 2048))
