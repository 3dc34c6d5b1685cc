"""I-Match fingerprints, implemented with built-in Spark functions only.

The lexicon contains terms with mid-range inverse document frequency (IDF): common terms do not
distinguish texts, and rare ones are mostly noise. A signature is the hash of a text's sorted,
distinct lexicon terms. Changing a single term changes it, so the lexicon is also randomly
partitioned into subsets with one signature each, and an edit affects only the subsets it touches.

A large cluster of near-duplicates makes its own terms common. A text with too few lexicon terms
is therefore supplemented from a secondary lexicon.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    lower,
    lpad,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stowage.functions.columns import evaluate_once, top_level
from stowage.llm.frames import terms, sanitize_text
from stowage.operators.joins import skew_safe_join
from stowage.session import materialize

# Bucket the lexicon in two levels, so that each term is tested 8 + 16 times instead of 128.
_PILES, _SUBSETS_PER_PILE = 8, 16
NUM_SUBSETS = _PILES * _SUBSETS_PER_PILE

# Number of hex digits in the full-lexicon signature and in each subset signature.
_MAIN_DIGITS, _SUBSET_DIGITS = 16, 3
_EMPTY_SUBSET_SIGNATURE = "-" * _SUBSET_DIGITS

# Terms are selected in rank order: the IDF band, then common terms (rarest first), then rare terms.
_BAND_RANK, _RARE_RANK = 0, 2**30

# Number of most frequent terms matched inline in each row. All others are looked up with a join.
_STOP_TERMS = 1_000


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of ``size`` terms, stored as 64-bit hashes in the ``term`` column.

    ``common`` holds the ``common_size`` terms excluded as too frequent, each with its ``rank``.
    """

    terms: DataFrame
    size: int
    common: DataFrame
    common_size: int


def build_lexicon(
    documents: DataFrame, min_idf: float = 3.0, max_idf: float = 8.0
) -> Lexicon:
    """Build a lexicon of the terms in ``text`` with IDF from ``min_idf`` to ``max_idf`` inclusive.

    IDF is ln(texts / texts with the term). Duplicate texts count once, and nulls count as empty.
    """
    texts_df, num_texts = _distinct_texts(documents)
    grouped_terms = texts_df.select(explode(_distinct_terms()).alias("term")).groupBy(
        "term"
    )
    idf = log(lit(num_texts) / col("count"))
    doc_counts_df = materialize(grouped_terms.count().filter(idf <= max_idf))
    band_df = doc_counts_df.filter(idf >= min_idf).select("term")
    rank = ceil(col("count") / num_texts * (_RARE_RANK - 1)).cast("int")
    common_df = doc_counts_df.filter(idf < min_idf).select("term", rank.alias("rank"))
    return Lexicon(band_df, band_df.count(), common_df, common_df.count())


def fingerprint_texts(
    documents: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    min_terms: int = 5,
    seed: int = 0,
    broadcast_terms: int = 2_000_000,
    least_share: float = 0.2,
) -> DataFrame:
    """Replace the ``text`` column of ``documents`` with a ``fingerprint`` column.

    A fingerprint consists of the full-lexicon signature, a colon, and the subset signatures.
    For a text with fewer than ``min_terms`` lexicon terms, the first signature covers all of its
    terms, so that unrelated short texts do not collide. Null text is treated as empty.

    If the lexicon covers fewer than ``min_terms`` or ``least_share`` of a text's terms, other terms
    are added: first its common terms (rarest first), then its rare ones. Only the shortfall is
    added, so near-duplicates on either side of the threshold remain similar.

    Rows with the same ``keys`` (null-safe) and terms are deduplicated. An existing ``fingerprint``
    column is replaced. A lexicon with more than ``broadcast_terms`` terms uses a shuffle join.
    """
    passthrough_cols = [
        name
        for name in documents.columns
        if name.lower() not in ("text", "fingerprint")
    ]
    tokenized_df = documents.select(
        struct(*map(top_level, keys)).alias("key"),
        struct(*map(top_level, passthrough_cols)).alias("row"),
        sort_array(_distinct_terms()).alias("terms"),
    ).withColumn("all_terms", xxhash64("terms"))
    stop_terms, stop_ranks = _stop_list(lexicon, seed)
    ranked_df = _look_up(tokenized_df, lexicon, stop_terms, seed, broadcast_terms)

    def required_count(term_count: Column) -> Column:
        return greatest(lit(min_terms), ceil(term_count * least_share))

    def code_at(position: Column) -> Column:
        return col("codes")[position]

    positions = transform("codes", lambda _, position: position)
    band_codes = transform(
        array_except(positions, transform("outside", _unpack_value)), code_at
    )
    fallback_terms = array_union(
        transform(
            "stop_codes", lambda code: _pack_rank_and_value(stop_ranks[code], code)
        ),
        transform(
            "outside",
            lambda x: _pack_rank_and_value(
                shiftright(x, 32), code_at(_unpack_value(x))
            ),
        ),
    )
    band_count = F.size("band")
    needs_fallback = band_count < required_count(F.size("codes") + F.size("stop_codes"))
    split_df = ranked_df.withColumn("band", array_distinct(band_codes)).withColumn(
        "spare", when(needs_fallback, fallback_terms).otherwise(array())
    )

    target_count = greatest(band_count, required_count(band_count + F.size("spare")))
    extra_codes = transform(
        F.slice(sort_array("spare"), 1, (target_count - band_count).cast("int")),
        _unpack_value,
    )

    def build_fingerprint(codes: Column) -> Column:
        main_hash = when(band_count >= min_terms, xxhash64(codes)).otherwise(
            col("all_terms")
        )
        return concat_ws(
            ":", _hex_prefix(main_hash, _MAIN_DIGITS), _subset_signatures(codes)
        )

    fingerprint = evaluate_once(
        sort_array(concat("band", extra_codes)), build_fingerprint
    )
    return split_df.withColumn("fingerprint", fingerprint).select(
        "row.*", "fingerprint"
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching signatures, ignoring subsets that are empty in both texts."""

    def split_signatures(fingerprint: Column) -> Column:
        return regexp_extract_all(
            fingerprint, lit(f"^[^:]+|[^:]{{{_SUBSET_DIGITS}}}"), 0
        )

    def compare_signatures(left: Column, right: Column) -> Column:
        return when(
            (left != _EMPTY_SUBSET_SIGNATURE) | (right != _EMPTY_SUBSET_SIGNATURE),
            left == right,
        )

    comparisons = array_compact(
        zip_with(split_signatures(first), split_signatures(second), compare_signatures)
    )
    return evaluate_once(
        comparisons,
        lambda matches: F.size(array_remove(matches, False)) / F.size(matches),
    )


def _distinct_texts(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Only texts sharing a hash need deduplication."""
    texts_df = documents.select(sanitize_text().alias("text")).withColumn(
        "hash", xxhash64("text")
    )
    hash_counts_df = materialize(texts_df.groupBy("hash").count())
    duplicate_hashes_df = materialize(
        hash_counts_df.filter(col("count") > 1).select("hash")
    )
    unique_df, duplicate_df = (
        skew_safe_join(texts_df, duplicate_hashes_df, ["hash"], how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(duplicate_df.distinct()), hash_counts_df.count()


def _distinct_terms() -> Column:
    return array_distinct(
        transform(terms(sanitize_text()), lambda term: xxhash64(term))
    )


def _stop_list(lexicon: Lexicon, seed: int) -> tuple[Column, Column]:
    """Return the most frequent terms, one per hash code, and a map from code to rank."""
    hashed_df = lexicon.common.withColumn("code", _hash_term(col("term"), seed))
    rows_by_code = {
        row.code: row
        for row in hashed_df.orderBy(desc("rank"), "term").take(_STOP_TERMS)
    }
    terms_sql = ", ".join(str(row.term) for row in rows_by_code.values())
    ranks_sql = ", ".join(f"{code}, {row.rank}" for code, row in rows_by_code.items())
    return (
        expr(f"array({terms_sql})").cast("array<long>"),
        expr(f"map({ranks_sql})").cast("map<int, int>"),
    )


def _look_up(
    tokenized_df: DataFrame,
    lexicon: Lexicon,
    stop_terms: Column,
    seed: int,
    broadcast_terms: int,
) -> DataFrame:
    """Return each distinct text's ``row``, its ``stop_codes`` and the ``codes`` of its other terms.

    ``outside`` holds the packed rank and position of each code outside the IDF band. These are
    collected instead of the far more numerous in-band terms, as a task must sort all it aggregates.
    """

    def hash_terms(terms_col: str) -> Column:
        return transform(terms_col, lambda term: _hash_term(term, seed))

    split_df = tokenized_df.withColumn("stops", array_intersect(stop_terms, "terms"))
    split_df = split_df.withColumn("others", array_except("terms", "stops"))
    payload = struct(
        "row",
        hash_terms("stops").alias("stop_codes"),
        hash_terms("others").alias("codes"),
    )
    # Keep the document-level payload on the first exploded row only.
    is_first = coalesce("place", lit(0)) == 0
    exploded_df = (
        split_df.withColumn("whole", payload)
        .select(
            "key",
            "all_terms",
            "whole",
            posexplode_outer("others").alias("place", "term"),
        )
        .withColumn("whole", when(is_first, col("whole")))
    )

    term_ranks_df = lexicon.terms.withColumn("rank", lit(_BAND_RANK)).unionByName(
        lexicon.common
    )
    if lexicon.size + lexicon.common_size <= broadcast_terms:
        ranked_df = exploded_df.join(broadcast(term_ranks_df), "term", "left")
    else:
        ranked_df = skew_safe_join(
            exploded_df, term_ranks_df, ["term"], "left", {"left": exploded_df}
        )
    rank = coalesce("rank", lit(_RARE_RANK))
    is_outside_band = rank != _BAND_RANK
    return (
        ranked_df.filter(is_first | is_outside_band)
        .groupBy("all_terms", "key")
        .agg(
            F.first("whole", ignorenulls=True).alias("whole"),
            collect_set(
                when(is_outside_band, _pack_rank_and_value(rank, col("place")))
            ).alias("outside"),
        )
        .select("all_terms", "whole.*", "outside")
    )


def _hash_term(term: Column, seed: int) -> Column:
    return F.hash(term, lit(seed))


def _pack_rank_and_value(rank: Column, value: Column) -> Column:
    """Return a long that sorts by ``rank`` and holds ``value`` in its low 32 bits."""
    return shiftleft(rank.cast("long"), 32) + value


def _unpack_value(number: Column) -> Column:
    return shiftright(shiftleft(number, 32), 32).cast("int")


def _subset_signatures(codes: Column) -> Column:
    def hash_buckets(
        term_codes: Column, count: int, shift: int, hash_fn: Callable[[Column], Column]
    ) -> Column:
        def get_bucket(number: Column) -> Column:
            return F.filter(
                term_codes, lambda code: pmod(shiftright(code, shift), count) == number
            )

        buckets = transform(sequence(lit(0), lit(count - 1)), get_bucket)
        return array_join(transform(buckets, hash_fn), "")

    def hash_subset(subset: Column) -> Column:
        digits = _hex_prefix(xxhash64(subset), _SUBSET_DIGITS)
        return when(F.size(subset) > 0, digits).otherwise(_EMPTY_SUBSET_SIGNATURE)

    return hash_buckets(
        codes,
        _PILES,
        16,
        lambda bucket: hash_buckets(bucket, _SUBSETS_PER_PILE, 0, hash_subset),
    )


def _hex_prefix(value: Column, count: int) -> Column:
    return lpad(lower(F.hex(shiftrightunsigned(value, 64 - 4 * count))), count, "0")
