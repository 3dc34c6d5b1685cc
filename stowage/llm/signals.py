"""Text feature extraction for quality models: heuristic signals and hashed features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from stowage.llm.frames import sanitize_text
from stowage.llm.words import CAPITAL, DIGIT, LETTER, SMALL, STOP, VISIBLE, Words, mix64
from stowage.llm.workers import apply_in_batches

NUM_FEATURES = 2**16

SIGNALS = {
    "words": "the number of words, which lie between white space",
    "marks": "the share of visible characters that are neither letters nor digits",
    "plain_words": "the share of words that have only letters, not all of them capitals",
    "shouted_words": "the share of words of several characters whose letters are all capitals",
    "letterless_words": "the share of words without a letter",
    "short_words": "the share of plain words of up to three letters, as function words are",
    "sentence_ends": "the share of words that end a sentence",
    "stutters": "the share of words that repeat the one before",
    "repeated_phrases": "the share of three-word phrases that occur earlier in the text",
    "insults": "the number of insults",
}

#: Default lexicon of common English insults.
INSULTS = (
    "bastard clown cretin disgusting dumb idiot imbecile jerk loser moron pathetic scum stupid "
    "trash worthless"
).split()

# Smoothing term added to the word count when scaling features, so short texts give weak evidence.
_PRIOR_WORDS = 20


def text_signals(text: Column, insults: Sequence[str] = INSULTS) -> Column:
    """Return a struct of :data:`SIGNALS` for the full text. All are 0 for null or empty text."""
    fields = ", ".join(f"{name}: double" for name in SIGNALS)
    compute_batch = partial(
        _compute_signals, Words([" ".join(insults).lower()], LETTER).hashes
    )
    return apply_in_batches(compute_batch, sanitize_text(text), f"struct<{fields}>")


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features in COO format: rows, feature indices and values. Duplicates are additive.

    Each word emits three features: the word, its shape, and its shape bigram with the previous
    word, flagged if the two words are equal. Each repeated trigram emits one more.
    """
    words = Words(texts.to_pylist(), VISIBLE)
    length_buckets = np.minimum(words.ends - words.starts, 9) // 2
    classes = words.per_word(np.bitwise_or, words.classes).astype(np.int64)
    shapes = (classes << 12) | (length_buckets << 8) | words.classes[words.ends - 1]
    has_previous = np.diff(words.rows, prepend=-1) == 0
    bigrams = (
        (np.where(has_previous, np.roll(shapes, 1), 1) << 21)
        | (shapes << 1)
        | _is_repeated_word(words)
    )
    repeat_rows = _find_repeated_trigrams(words)
    rows = np.concatenate([words.rows, words.rows, words.rows, repeat_rows])
    hashes = np.concatenate(
        [words.hashes, mix64(shapes), mix64(bigrams), mix64(0 * repeat_rows)]
    )
    indices = (hashes % np.uint64(NUM_FEATURES)).astype(np.int64)
    return rows, indices, (1 / (words.counts + _PRIOR_WORDS))[rows]


def _compute_signals(insults: np.ndarray, batch: pa.Array) -> pa.Array:
    texts = batch.to_pylist()
    words = Words(texts, VISIBLE)
    normalized_words = Words([text.lower() for text in texts], LETTER)
    lengths = words.ends - words.starts
    classes = words.per_word(np.bitwise_or, words.classes)
    symbol_counts = words.per_word(
        np.add, ((words.classes & (LETTER | DIGIT)) == 0).astype(np.int64)
    )
    is_plain = (classes == SMALL) | (classes == LETTER)
    repeat_counts = np.bincount(_find_repeated_trigrams(words), minlength=len(texts))

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return words.total_per_text(mask) / np.maximum(words.counts, 1)

    signals = {
        "words": words.counts,
        "marks": words.total_per_text(symbol_counts)
        / np.maximum(words.total_per_text(lengths), 1),
        "plain_words": compute_word_ratio(is_plain),
        "shouted_words": compute_word_ratio(
            ((classes & LETTER) == CAPITAL) & (lengths > 1)
        ),
        "letterless_words": compute_word_ratio((classes & LETTER) == 0),
        "short_words": compute_word_ratio(is_plain & (lengths <= 3)),
        "sentence_ends": compute_word_ratio(words.classes[words.ends - 1] == STOP),
        "stutters": compute_word_ratio(_is_repeated_word(words)),
        "repeated_phrases": repeat_counts / np.maximum(words.counts - 2, 1),
        "insults": normalized_words.total_per_text(
            pd.Index(normalized_words.hashes).isin(insults)
        ),
    }
    return pa.StructArray.from_arrays(
        [signals[name].astype(float) for name in SIGNALS], [*SIGNALS]
    )


def _is_repeated_word(words: Words) -> np.ndarray:
    return (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(words.rows, prepend=-1) == 0
    )


def _find_repeated_trigrams(words: Words) -> np.ndarray:
    """Return the row index of each word trigram that repeats an earlier one in the same row."""
    rows, hashes = words.shingles(3)
    keys = np.sort((rows << 40) | (hashes >> np.uint64(24)).astype(np.int64))
    return keys[1:][keys[1:] == keys[:-1]] >> 40
