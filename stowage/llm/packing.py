"""Hierarchical packing of documents into training sequences of several context sizes.

Documents are split into chunks of at most the largest context size, and each chunk is assigned to
the smallest tier that fits it. Tiers are packed from largest to smallest. A window is filled
greedily with the longest chunks of its own tier that fit, then with chunks from smaller tiers, and
finally with a prefix of the shortest remaining chunk. Windows of the same tier and similar attention
cost are then batched into step groups of equal token count, to avoid stragglers in a training step.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stowage.errors import InvalidOption
from stowage.llm.tokenizing import ID_BYTES, token_ids
from stowage.plans.inspection import estimate_size_bytes
from stowage.session import shuffle_partition_count

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
)
_PACKED_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)

# Minimum input size per task, since each task ends with one partially filled window.
_LEAST_TASK_BYTES = 2**22


@dataclass(frozen=True)
class Tiers:
    """Packing config: context sizes, tokens per step group, and tokens a task buffers at a time."""

    sizes: Sequence[int] = (256, 512, 1024, 2048)
    step_tokens: int = 2**15
    pool_tokens: int = 2**22

    def __post_init__(self):
        if not self.sizes or any(
            size < 1 or self.step_tokens % size for size in self.sizes
        ):
            raise InvalidOption(
                "Every context size must be positive and divide step_tokens"
            )

    def holding(self, length: int) -> int:
        return min(size for size in self.sizes if size >= length)


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, at: int) -> tuple[_Chunk, _Chunk]:
        head = self.ids[: at * ID_BYTES]
        tail = self.ids[at * ID_BYTES :]
        remainder = self._replace(
            start=self.start + at, length=self.length - at, ids=tail
        )
        return self._replace(length=at, ids=head), remainder


_Window = list[_Chunk]
#: A tier's context size and the windows of one training step.
_StepGroup = tuple[int, list[_Window]]
_length = attrgetter("length")


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, tiers: Tiers = Tiers()
) -> DataFrame:
    """Pack documents into sequences and return one row per chunk. Each token is in exactly one chunk.

    Each document's full ``text`` is tokenized and ``end_id`` is appended, so a null or empty text
    yields one token. Duplicate rows and rows with a null ``doc_id`` are packed like any other, and
    extra columns are ignored. Each chunk has its document's ``doc_id`` and ``doc_tokens``, its
    ``start`` in the document, its ``length`` and ``ids`` (little-endian 32-bit), and its ``offset``
    in sequence ``sequence_id``, which has context size ``tier`` and is in step group ``step_id``.

    Chunks are distributed evenly across tasks, which mixes sources and spreads out long documents.
    All sequences are full except one per task, and all step groups except one per task and tier.
    """
    end_token = lit(end_id.to_bytes(ID_BYTES, "little"))
    tokenized_df = documents.select(
        col("doc_id").cast("long"),
        concat(token_ids(col("text"), tokenizer_file), end_token).alias("ids"),
    ).withColumn("doc_tokens", (F.length("ids") / ID_BYTES).cast("long"))

    max_length = max(tiers.sizes)
    start = col("start")
    doc_tokens = col("doc_tokens")
    starts = explode(sequence(lit(0), doc_tokens - 1, lit(max_length)))
    chunks = tokenized_df.withColumn("start", starts).withColumns(
        {
            "length": least(doc_tokens - start, lit(max_length)),
            "ids": substring(
                "ids", (start * ID_BYTES + 1).cast("int"), max_length * ID_BYTES
            ),
        }
    )
    target_partitions = math.ceil(estimate_size_bytes(documents) / _LEAST_TASK_BYTES)
    repartitioned_df = chunks.repartition(
        max(1, min(target_partitions, shuffle_partition_count(documents.sparkSession)))
    )
    # Sort deterministically so that a retried task produces the same packing.
    sorted_df = repartitioned_df.sortWithinPartitions(
        xxhash64("doc_id", "start"), *_Chunk._fields
    )
    with_task_df = sorted_df.withColumn("task", spark_partition_id())
    return with_task_df.mapInArrow(
        partial(_pack_partition, tiers), from_arrow_schema(_PACKED_SCHEMA)
    )


def assemble_sequences(chunks: DataFrame, pad_id: int) -> DataFrame:
    """Assemble the ``chunks`` from :func:`pack_documents` into one row per training sequence.

    Returns ``step_id``, ``sequence_id``, ``tier`` and ``ids``, padded to the context size with
    ``pad_id``. ``doc_ids`` and ``ends`` hold each chunk's document id and end offset, so attention
    can be masked at chunk boundaries; padding starts at the last end offset. Null and duplicate ids
    are preserved, extra columns are ignored, and empty input produces no rows.
    """
    chunk = struct((col("offset") + col("length")).alias("end"), "doc_id", "ids")
    # Every chunk has at least one token, so the context size bounds the collected list.
    sequences = chunks.groupBy("step_id", "sequence_id", "tier").agg(
        sort_array(collect_list(chunk)).alias("pieces")
    )
    pad_length = (col("tier") - array_max("pieces.end")).cast("int")
    padding = unhex(repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "step_id",
        "sequence_id",
        "tier",
        concat(ids, padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.end").alias("ends"),
    )


def _pack_partition(
    tiers: Tiers, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    base_id = first_batch["task"][0].as_py() << 32
    sequence_ids = count(base_id)
    step_ids = count(base_id)
    chunks = (
        _Chunk(*fields)
        for batch in chain([first_batch], batches)
        for fields in zip(*(batch[name].to_pylist() for name in _Chunk._fields))
    )
    for step_groups in _iter_step_groups_by_pool(chunks, tiers):
        rows = []
        for (tier, windows), step_id in zip(step_groups, step_ids):
            for window, sequence_id in zip(windows, sequence_ids):
                offset = 0
                for chunk in window:
                    rows.append(
                        (*chunk[:-1], sequence_id, offset, tier, step_id, chunk.ids)
                    )
                    offset += chunk.length
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_PACKED_SCHEMA)


def _iter_step_groups_by_pool(
    chunks: Iterator[_Chunk], tiers: Tiers
) -> Iterator[list[_StepGroup]]:
    """Yield the step groups for each pool of chunks. Incomplete groups carry over to the next pool."""
    pool, new_tokens = [], 0
    for chunk in chunks:
        pool.append(chunk)
        new_tokens += chunk.length
        if new_tokens >= tiers.pool_tokens:
            step_groups = _build_step_groups(_fill_windows(pool, tiers), tiers)
            full_groups = []
            pool, new_tokens = [], 0
            for tier, windows in step_groups:
                if sum(map(_length, chain(*windows))) == tiers.step_tokens:
                    full_groups.append((tier, windows))
                else:
                    pool += chain(*windows)
            yield full_groups
    yield _build_step_groups(_fill_windows(pool, tiers), tiers)


def _fill_windows(pool: list[_Chunk], tiers: Tiers) -> dict[int, list[_Window]]:
    """Pack chunks into windows, keyed by tier. Only the last window packed can be partially filled."""
    # Sorting by length keeps each tier contiguous, and the longest chunk is popped first.
    pending = sorted(pool, key=_length)
    windows_by_tier: dict[int, list[_Window]] = {size: [] for size in tiers.sizes}
    while pending:
        window = []
        capacity = tiers.holding(pending[-1].length)
        while capacity and pending:
            if num_fitting := bisect_right(pending, capacity, key=_length):
                chunk = pending.pop(num_fitting - 1)
            else:
                chunk, remainder = pending.pop(0).cut(capacity)
                insort(pending, remainder, key=_length)
            window.append(chunk)
            capacity -= chunk.length
        windows_by_tier[tiers.holding(sum(map(_length, window)))].append(window)
    return windows_by_tier


def _build_step_groups(
    windows_by_tier: dict[int, list[_Window]], tiers: Tiers
) -> list[_StepGroup]:
    def get_length_and_attention_cost(window: _Window) -> tuple[int, int]:
        return sum(map(_length, window)), sum(chunk.length**2 for chunk in window)

    step_groups = []
    for tier, windows in windows_by_tier.items():
        sorted_windows = sorted(
            windows, key=get_length_and_attention_cost, reverse=True
        )
        group_size = tiers.step_tokens // tier
        step_groups += [
            (tier, sorted_windows[i : i + group_size])
            for i in range(0, len(sorted_windows), group_size)
        ]
    return step_groups
