"""Vectorized tokenization of text batches with NumPy, avoiding a Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

#: Character class bit flags. Whitespace has no flag, and caseless letters are SMALL.
SMALL, CAPITAL, DIGIT, STOP, PUNCTUATION, SYMBOL = (1 << bit for bit in range(6))
LETTER = SMALL | CAPITAL
VISIBLE = LETTER | DIGIT | STOP | PUNCTUATION | SYMBOL

# Sentence terminators, and other punctuation common in prose.
_SENTENCE_TERMINATORS = ".!?…。！？"
_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡，、"

# An odd multiplier for polynomial hashing, and the SplitMix64 finalizer constants.
_MULTIPLIER = 0x9E3779B97F4A7C15
_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


class Words:
    """A concatenated batch of texts, tokenized into runs of characters matching ``class_mask``."""

    def __init__(self, texts: Sequence[str], class_mask: int):
        self._points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        #: The class of each character.
        self.classes = _character_classes()[self._points]
        self._edges = np.flatnonzero(
            np.diff((self.classes & class_mask) != 0, prepend=False)
        )
        #: The start and end character offsets of each word.
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        #: The number of words in each text.
        self.counts = np.diff(np.searchsorted(self.starts, text_offsets))
        #: The index of the text that each word belongs to.
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A position-independent 64-bit hash of each word."""
        num_chars = len(self._points)
        powers = np.cumprod(np.full(num_chars, _MULTIPLIER, np.uint64))
        sums = self.per_word(np.add, powers * self._points)
        # Cancel each word's offset by shifting its polynomial to the batch end, then to the start.
        normalized = (
            sums
            * powers[num_chars - 1 - self.starts]
            * np.uint64(pow(_MULTIPLIER, -num_chars, 2**64))
        )
        return mix64(normalized)

    def per_word(self, ufunc: np.ufunc, char_values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(char_values, self._edges)[::2]

    def total_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, word_values, len(self.counts))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each shingle of ``width`` words.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        positions = np.arange(len(self.rows)) + self.rows * width
        padded = np.zeros(len(self.rows) + len(self.counts) * width, np.uint64)
        padded[positions] = self.hashes
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            window_hashes = (
                window_hashes * np.uint64(_MULTIPLIER)
                + padded[offset : offset + len(window_hashes)]
            )
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        shingle_starts = concat_ranges(
            np.cumsum(self.counts) - self.counts, shingle_counts
        )
        return self.rows[shingle_starts], mix64(
            window_hashes[positions[shingle_starts]]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, factor in _MIXERS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.full(len(characters), SYMBOL, np.uint8)
    classes[np.strings.isalnum(characters)] = DIGIT
    classes[np.strings.isalpha(characters)] = SMALL
    classes[np.strings.isalpha(characters) & np.strings.isupper(characters)] = CAPITAL
    classes[np.strings.isspace(characters)] = 0
    classes[[*map(ord, _SENTENCE_TERMINATORS)]] = STOP
    classes[[*map(ord, _PUNCTUATION)]] = PUNCTUATION
    return classes
