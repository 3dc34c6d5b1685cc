"""Predefined jobs that each apply one corpus operator to a full table in a Parquet data directory.

Where all or part of a job's result can be expressed in SQL, ``sql/<job>.sql`` has the DuckDB query.
"""

from __future__ import annotations

import logging
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from stowage.jobs.inputs import load
from stowage.llm.decontamination import find_leaks
from stowage.llm.extraction import extract_articles, infer_wrappers
from stowage.llm.fingerprints import build_lexicon, fingerprint_texts
from stowage.llm.packing import pack_documents
from stowage.llm.pseudonyms import pseudonymize
from stowage.llm.quality import (
    score_quality,
    expand_insult_lexicon,
    train_quality_model,
)
from stowage.llm.secret_scan import PATTERN_KINDS, get_frequent_words, scan_secrets
from stowage.llm.simhash import group_near_duplicates
from stowage.llm.token_counts import count_tokens, split_sentences
from stowage.llm.tokenizing import resolve_vocabulary_path
from stowage.llm.urls import BANNED_WORDS, classify_urls, mine_rules, seed_labels
from stowage.session import create_small_dataframe, repartition_if_small

#: Config key for the pseudonymization secret. Spark redacts keys containing "secret" in its logs.
SECRET_SETTING = "spark.stowage.pseudonymSecret"
_INSECURE_DEFAULT_SECRET = "for trial runs only"

#: The vocabulary used for sequence packing, and its end-of-document token id.
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
_TOKEN_COUNT_VOCABULARY = "byte_bpe_50k.tiktoken"

_STATIC_URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_expected_sql(job_name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def load_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Load a table, repartitioning if needed so that even a single small file uses all cores."""
    return repartition_if_small(load(spark, data_dir, table_name))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the configured pseudonymization secret, or warn and use an insecure public default."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    logging.getLogger("stowage").warning(
        "Set %s: anyone can undo these pseudonyms", SECRET_SETTING
    )
    return _INSECURE_DEFAULT_SECRET


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the whole corpus."""
    documents = load_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return fingerprint_texts(documents, build_lexicon(documents))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by static rules or banned host words, falling back to mined rules."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    static_rules = create_small_dataframe(
        spark, _STATIC_URL_RULES, "host string, path string, verdict string"
    )
    mined_rules = mine_rules(seed_labels(pages, static_rules))
    return classify_urls(pages, static_rules, mined_rules, BANNED_WORDS).drop("url")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text and report the number and types of replaced values."""
    pseudonymized_df = pseudonymize(
        load_repartitioned(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        array_join("pseudonyms.kind", ",").alias("kinds"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(load_repartitioned(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token checksum."""
    vocabulary_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks = pack_documents(
        load_repartitioned(spark, data_dir, "documents"), vocabulary_path, END_ID
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and spans, and its minimum credential guessing cost."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    documents = load_repartitioned(spark, data_dir, "documents")
    return scan_secrets(documents, get_frequent_words(documents)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_min("secrets.bits").alias("least_guess_bits"),
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each sentence. The counts sum to the whole document's token count."""
    vocabulary_path = resolve_vocabulary_path(_TOKEN_COUNT_VOCABULARY, tokenizer_dir)
    documents = load_repartitioned(spark, data_dir, "documents")
    return count_tokens(documents, split_sentences(col("text")), vocabulary_path)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the corpus, and flag abusive documents."""
    documents = load_repartitioned(spark, data_dir, "documents")
    insults = expand_insult_lexicon(documents, load(spark, data_dir, "labels"))
    return score_quality(
        documents, train_quality_model(documents, insults=insults)
    ).select(
        "doc_id",
        "quality_score",
        "keep",
        array_contains("objections", "insults").alias("abusive"),
        array_join("objections", ",").alias("objections"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = load_repartitioned(spark, data_dir, "pages")
    return extract_articles(pages, infer_wrappers(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their containment."""
    documents = load_repartitioned(spark, data_dir, "documents")
    return find_leaks(documents, load(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        "leaks",
    )
