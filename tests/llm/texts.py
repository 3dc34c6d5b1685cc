"""Synthetic texts and DataFrames for the corpus operator tests."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stowage.session import create_small_dataframe

_FUNCTION_WORDS = "the of and to in is a for on it".split()
_VOCABULARY = [
    "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
    for rng in map(random.Random, range(3_000))
]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words that pass heuristic checks for prose."""
    rng = random.Random(seed)
    word_pools = (
        _FUNCTION_WORDS if rng.random() < 0.3 else _VOCABULARY for _ in range(num_words)
    )
    words = list(map(rng.choice, word_pools))
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "?!",
    "İstanbul ΟΔΟΣ Straße e\u0301 日本語 😀😀 a\u00a0b\x00c",
    "x" * 200_000,
    generate_prose(99, 60_000),
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df_from_rows(spark, enumerate(texts))


def make_documents_df_from_rows(
    spark: SparkSession, rows: Iterable[tuple]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, internal column names and a dotted name."""
    conflicting_names = (
        "row",
        "key",
        "id",
        "count",
        "_stowage_record",
        "_left_piece",
        "a.b",
    )
    return df.withColumns({name: lit("extra") for name in (*conflicting_names, *names)})
