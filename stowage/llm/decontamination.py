"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so fixed-length signatures
cannot detect it. Items are therefore partitioned by shingle count. An item's signature is its k
smallest shingle hashes, with k set per partition to exceed the number of shingles a contained item
may be missing. A document's sketch for a partition is all of its hashes up to the largest signature
hash in that partition, so it grows with the document. The search has no false negatives, and the
few candidates are verified against their exact word shingles.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stowage.errors import InvalidOption
from stowage.llm.frames import sanitize_text
from stowage.llm.words import DIGIT, LETTER, Words, concat_ranges
from stowage.llm.workers import apply_in_batches
from stowage.session import materialize

# Signature hashes beyond the number allowed to be missing. A candidate must match this many.
_MIN_MATCHING_HASHES = 3

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SHINGLE_HASHES_SCHEMA = "struct<width: int, hashes: array<long>>"
_LEAKS_SCHEMA = "array<struct<item_id: long, containment: double>>"
_LEAK_ARROW_TYPE = pa.struct({"item_id": pa.int64(), "containment": pa.float64()})


@dataclass(frozen=True)
class ContainmentRule:
    """An item has leaked if a document contains at least ``threshold`` of its distinct shingles.

    Words are lowercased runs of letters and digits. An item shorter than ``shingle_words`` is
    treated as a single shingle and matched against document shingles of the same width.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise InvalidOption(
                "The threshold must be in (0, 1], and a shingle must have a word"
            )

    def shingles(self, text: str, width: int | None = None) -> set[tuple[str, ...]]:
        words, width = _WORD_PATTERN.findall(text.lower()), width or self.shingle_words
        return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    block_bytes: int = 2**26,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and ``containment`` of each item in ``text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. It is deduplicated, indexed and
    broadcast in blocks of about ``block_bytes`` of text. Each block takes one pass over the
    documents, which are never shuffled. Null texts and texts without words never match on either
    side. All rows are preserved, and an existing ``leaks`` column is replaced.
    """
    leaks_df = _search_leaks(documents.drop("leaks"), benchmark, rule, block_bytes)
    return leaks_df.select("row.*", sort_array("leaks").alias("leaks"))


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    block_bytes: int = 2**26,
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no leaks, with all columns unchanged."""
    leaks_df = _search_leaks(documents, benchmark, rule, block_bytes)
    return leaks_df.filter(F.size("leaks") == 0).select("row.*")


def _search_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: ContainmentRule, block_bytes: int
) -> DataFrame:
    items_df = materialize(_compute_item_signatures(benchmark, rule)).filter(
        col("signature").isNotNull()
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
    )
    leaks_df = documents.select(
        struct("*").alias("row"), array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        )
        index = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(block_df.toArrow(), rule)
        )
        block_leaks = apply_in_batches(
            partial(_find_batch_leaks, index), sanitize_text("row.text"), _LEAKS_SCHEMA
        )
        # Materialize earlier passes so that a worker holds only one block at a time.
        leaks_df = (materialize(leaks_df) if block_id else leaks_df).withColumn(
            "leaks", concat("leaks", block_leaks)
        )
    return leaks_df


def _compute_item_signatures(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute each item's shingle width, size partition, signature and required match count.

    The last three are null for an item without words.
    """

    def max_missing(shingle_count: Column) -> Column:
        return floor(shingle_count * (1 - rule.threshold) + 1e-9).cast("int")

    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    hashed = apply_in_batches(
        partial(_hash_text_batch, rule), col("text"), _SHINGLE_HASHES_SCHEMA
    )
    items_df = items_df.withColumn("hashed", hashed)
    size = F.size("hashes")
    size_limit = F.pow(lit(2), ceil(log2(size))).cast("long")
    signature = F.slice("hashes", 1, max_missing(size_limit) + _MIN_MATCHING_HASHES)
    return items_df.withColumn(
        "hashes", sort_array(array_distinct("hashed.hashes"))
    ).select(
        "item_id",
        "text",
        "hashed.width",
        size_limit.alias("size_limit"),
        signature.alias("signature"),
        (F.size(signature) - max_missing(size)).alias("needed"),
    )


def _words(texts: list[str]) -> Words:
    return Words([text.lower() for text in texts], LETTER | DIGIT)


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows, hashes = words.shingles(width)
    return rows, hashes.view(np.int64)


def _hash_text_batch(rule: ContainmentRule, texts: pa.Array) -> pa.Array:
    words = _words(texts.to_pylist())
    widths = np.minimum(words.counts, rule.shingle_words).astype(np.int32)
    rows, hashes = _shingle_hashes(words, rule.shingle_words)
    for width in set(widths.tolist()) - {0, rule.shingle_words}:
        short_rows, short_hashes = _shingle_hashes(words, width)
        hashes[widths[rows] == width] = short_hashes[widths[short_rows] == width]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    hash_lists = pa.ListArray.from_arrays(offsets, hashes)
    return pa.StructArray.from_arrays(
        [pa.array(widths), hash_lists], ["width", "hashes"]
    )


def _find_batch_leaks(index: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.array(index.value.search(texts.to_pylist()), pa.list_(_LEAK_ARROW_TYPE))


class _IndexPartition:
    """Inverted index from signature hash to benchmark items, for items of similar size."""

    def __init__(self, items: pa.Table):
        self._items = list(zip(items["item_id"].to_pylist(), items["text"].to_pylist()))
        self._needed = items["needed"].to_numpy()
        hashes = pc.list_flatten(items["signature"]).to_numpy()
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = pc.list_parent_indices(items["signature"]).to_numpy()[order]
        # Prefilter on the low bits, which lets about 90% of hashes skip the binary search.
        self._in_use = np.zeros(2 ** (len(hashes).bit_length() + 3), bool)
        self._in_use[hashes & (len(self._in_use) - 1)] = True

    def candidates(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (row, item ID, item text) where a row's sketch matches enough of a signature."""
        sketch = np.flatnonzero(hashes <= self._hashes[-1])
        sketch = sketch[self._in_use[hashes[sketch] & (len(self._in_use) - 1)]]
        hits = sketch[
            self._hashes[np.searchsorted(self._hashes, hashes[sketch])]
            == hashes[sketch]
        ]
        hit_rows, first_hits = np.unique(rows[hits], return_index=True)
        for row, shared_hashes in zip(
            hit_rows, map(np.unique, np.split(hashes[hits], first_hits[1:]))
        ):
            starts, ends = (
                np.searchsorted(self._hashes, shared_hashes, side)
                for side in ("left", "right")
            )
            postings = self._owners[concat_ranges(starts, ends - starts)]
            item_indices, match_counts = np.unique(postings, return_counts=True)
            for item_index in item_indices[match_counts >= self._needed[item_indices]]:
                yield row, *self._items[item_index]


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._rule = rule
        self._partitions = defaultdict(list)
        for width in items["width"].unique().to_pylist():
            width_items = items.filter(pc.field("width") == width)
            for size_limit in width_items["size_limit"].unique():
                partition_items = width_items.filter(
                    pc.field("size_limit") == size_limit
                )
                self._partitions[width].append(_IndexPartition(partition_items))

    def search(self, texts: list[str]) -> list[list[tuple[int, float]]]:
        words = _words(texts)
        candidates = defaultdict(list)
        for width, partitions in self._partitions.items():
            rows, hashes = _shingle_hashes(words, width)
            for partition in partitions:
                for row, item_id, item_text in partition.candidates(rows, hashes):
                    candidates[row, width].append((item_id, item_text))

        leaks = [[] for _ in texts]
        for (row, width), items in candidates.items():
            doc_shingles = self._rule.shingles(texts[row], width)
            for item_id, item_text in items:
                item_shingles = self._rule.shingles(item_text)
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self._rule.threshold:
                    leaks[row].append((item_id, containment))
        return leaks
