"""Per-field or per-section token counts that sum to the document's total.

Encoding sections separately gives incorrect counts, because tokens can span section boundaries.
Instead, each document is encoded once and each token's character span is joined to the sections
it overlaps. An attribution rule assigns a token that overlaps several sections to one of them.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline_outer, split

from stowage.errors import InvalidOption
from stowage.functions.columns import top_level
from stowage.llm.frames import sanitize_text
from stowage.llm.tokenizing import broadcast_vocabulary
from stowage.llm.words import concat_ranges
from stowage.llm.workers import apply_in_batches

#: Pre-tokenization regex for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Priority function per rule. The highest-priority section gets the token; ties go to the later.
_ATTRIBUTION_RULES = {
    "first": lambda section, overlap: -section,
    "last": lambda section, overlap: section,
    "majority": lambda section, overlap: overlap,
}
_FIELDS = ("section", "start", "end", "tokens", "crossing_tokens", "doc_tokens")


def split_sentences(text: Column) -> Column:
    """Split text after each newline and after the space that follows a sentence."""
    return split(sanitize_text(text), r"(?<=[.!?] |\n)(?!\z)")


def count_tokens(
    documents: DataFrame,
    sections: Column,
    ranks_file: str,
    rule: str = "majority",
    keys: Sequence[str] = ("doc_id",),
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count tokens using a ``tiktoken`` ranks file, returning one row per section.

    ``sections`` is an array of strings that concatenate to the document, such as its fields or the
    output of :func:`split_sentences`. ``rule`` assigns a token that spans a boundary to the section
    with its ``first`` character, its ``last`` character or the ``majority`` of its characters.
    Ties go to the later section.

    Each row has the document's ``keys``, the zero-based ``section`` index, ``start`` and ``end``
    offsets in code points, ``tokens``, ``crossing_tokens`` (tokens shared with other sections,
    regardless of attribution) and ``doc_tokens``. A null section is treated as empty, and a null or
    empty array as one empty section. Duplicate rows are counted separately. Key names must not
    collide with the output columns.
    """
    if rule not in _ATTRIBUTION_RULES:
        raise InvalidOption(
            f"Unknown rule {rule!r}: use one of {', '.join(_ATTRIBUTION_RULES)}"
        )
    if conflicts := [key for key in keys if key.lower() in _FIELDS]:
        raise InvalidOption(
            f"Rename the key {conflicts[0]}: the result has a column of that name"
        )
    count_batch = partial(
        _attribute_tokens_to_sections,
        broadcast_vocabulary(ranks_file),
        split_pattern,
        rule,
    )
    result_type = f"array<struct<{', '.join(f'`{name}`: long' for name in _FIELDS)}>>"
    counts_df = documents.select(
        *map(top_level, keys),
        inline_outer(apply_in_batches(count_batch, sections, result_type)),
    )
    return counts_df.fillna(0, list(_FIELDS))


def _attribute_tokens_to_sections(
    vocabulary: Broadcast, pattern: str, rule: str, documents: pa.Array
) -> pa.Array:
    sections = documents.flatten().fill_null("")
    section_counts = documents.value_lengths().fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(section_counts)]).astype(np.int32)
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, sections), "").to_pylist()
    starts, ends = _get_encoder(vocabulary.value, pattern).spans(texts)

    # Tokens and sections are both sorted by position, so the interval join reduces to a merge.
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(sections).to_numpy())])
    assignments = np.searchsorted(bounds, starts, "right") - 1
    crossing = np.flatnonzero(ends > bounds[assignments + 1])
    num_spanned = np.searchsorted(bounds, ends[crossing]) - assignments[crossing]
    token_idx = np.repeat(crossing, num_spanned)
    section_idx = concat_ranges(assignments[crossing], num_spanned)
    overlap_start = np.maximum(starts[token_idx], bounds[section_idx])
    overlap = np.minimum(ends[token_idx], bounds[section_idx + 1]) - overlap_start
    priority_order = np.lexsort(
        (_ATTRIBUTION_RULES[rule](section_idx, overlap), token_idx)
    )
    assignments[crossing] = section_idx[priority_order][np.cumsum(num_spanned) - 1]

    token_counts = np.bincount(assignments, minlength=len(sections))
    first_sections = np.repeat(offsets[:-1], section_counts)
    columns = (
        np.arange(len(sections)) - first_sections,
        bounds[:-1] - bounds[first_sections],
        bounds[1:] - bounds[first_sections],
        token_counts,
        np.bincount(section_idx[overlap > 0], minlength=len(sections)),
        np.repeat(
            np.diff(np.concatenate([[0], np.cumsum(token_counts)])[offsets]),
            section_counts,
        ),
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, _FIELDS)
    )


class _Encoder:
    def __init__(self, ranks_text: bytes, pattern: str):
        lines = map(bytes.split, ranks_text.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        self._build = partial(
            tiktoken.Encoding, "ranks", mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = self._build(pat_str=pattern)
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the concatenated texts.

        A span includes characters whose bytes the token only partly covers.
        """
        byte_lengths = self._token_bytes[
            np.concatenate([self._ids(text) for text in texts])
        ]
        byte_ends = np.cumsum(byte_lengths)
        is_char_start = (
            np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0
        ) != 0x80
        cumulative_chars = np.cumsum(is_char_start)
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's matcher fails on runs of about a million characters; fall back to `regex`.
            piece_encoding = self._build(pat_str="(?s).+")
            pieces = regex.findall(self._pattern, text)
            return np.array(
                [
                    id_
                    for piece in pieces
                    for id_ in piece_encoding.encode_ordinary(piece)
                ]
            )


_get_encoder = lru_cache(maxsize=1)(_Encoder)
