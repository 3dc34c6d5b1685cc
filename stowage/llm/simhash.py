"""Group and deduplicate near-duplicate documents using SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, min_by, struct

from stowage.functions.columns import not_null
from stowage.llm.components import connected_components
from stowage.llm.frames import sanitize_text, with_lookup
from stowage.llm.hamming import find_near_duplicate_edges
from stowage.llm.workers import apply_in_batches
from stowage.operators.joins import skew_safe_join
from stowage.session import materialize

_SEED = 42


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text shorter than a shingle is
    treated as a single shingle. The fingerprint is 0 if the text is null or has no words.
    """
    text_bytes = sanitize_text(text).cast("binary")
    return apply_in_batches(
        partial(_fingerprint_batch, shingle_words), text_bytes, "long"
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Identical fingerprints are deduplicated to their
    minimum id before the search, and fingerprints that share a minimum id are also connected. A row
    with a null id adds no edges; it gets its fingerprint's component, or null if no row with an id
    has that fingerprint.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    by_fingerprint = fingerprints.filter(not_null("doc_id")).groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(F.min("doc_id").cast("long").alias("id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("id", "root")
    components = distinct_df.join(roots, "id", "left").select(
        "fingerprint", coalesce("root", "id").alias("id")
    )
    return with_lookup(
        fingerprints,
        col("fingerprint"),
        components,
        "fingerprint",
        lambda component: {"component_id": component["id"]},
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each group, with its columns unchanged.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id
    cannot be distinguished by id, so all of them are kept.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id"))
    ids_to_deduplicate = materialize(
        groups.filter(not_null("doc_id"))
        .groupBy("doc_id")
        .agg(is_canonical.alias("leads"), count("*").alias("rows"))
        .filter(~col("leads") | (col("rows") > 1))
        .drop("rows")
    )
    rows_df = documents.select("doc_id", struct("*").alias("row"))
    deduped_df = skew_safe_join(rows_df, ids_to_deduplicate, ["doc_id"], "anti")
    repeated_canonical_ids = ids_to_deduplicate.filter("leads")
    if not repeated_canonical_ids.isEmpty():
        duplicates = skew_safe_join(
            rows_df, repeated_canonical_ids, ["doc_id"], "semi"
        ).groupBy("doc_id")
        deduped_df = deduped_df.unionByName(
            duplicates.agg(min_by("row", sanitize_text("row.text")).alias("row"))
        )
    return deduped_df.select("row.*")


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
        pa.int64(),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
