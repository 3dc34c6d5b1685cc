"""Tests for the built-in corpus jobs on the dataset with nulls, falling back to the standard one."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, when
from tokenizers import Tokenizer

from stowage.jobs.inputs import load
from stowage.llm import jobs
from stowage.llm.quality import expand_insult_lexicon
from stowage.llm.signals import text_signals
from stowage.llm.tokenizing import resolve_vocabulary_path
from tests.llm.test_decontamination import shingles
from tests.llm.test_simhash import find_near_duplicate_pairs, compute_component_ids
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.01"))


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table(folder, "documents")}


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_equal_texts_have_equal_fingerprints(spark, folder, texts):
    fingerprints = dict(jobs.document_fingerprints(spark, folder).collect())
    assert fingerprints.keys() == texts.keys()
    assert len({(texts[doc_id], fingerprints[doc_id]) for doc_id in texts}) == len(
        set(texts.values())
    )
    assert len(set(fingerprints.values())) > 0.9 * len(set(texts.values()))


def test_listed_rules_match_sql_and_mined_rules_classify_unmatched_urls(spark, folder):
    verdicts = jobs.url_verdicts(spark, folder)
    listed_verdict_col = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    listed_df = verdicts.select("page_id", "host", "path", "rule", listed_verdict_col)
    assert_matches_sql(listed_df, folder, jobs.read_expected_sql("url_verdicts"))
    unmatched_counts = Counter(
        row.verdict for row in verdicts.filter("rule IS NULL").collect()
    )
    assert (
        unmatched_counts.keys() <= {"allow", "block"}
        and unmatched_counts["allow"] > 0.8 * unmatched_counts.total()
    )


def test_emails_ips_and_phone_numbers_are_pseudonymized(spark, folder, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\b\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    )
    rows = jobs.pseudonymized_texts(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        before, after = texts[row.doc_id], row.text or ""
        assert not set(pii_pattern.findall(before)) & set(pii_pattern.findall(after))
        assert len(after) == len(before) and (after == before) == (row.n_replaced == 0)


def test_near_duplicate_components_match_brute_force(spark, folder, texts):
    rows = sorted(jobs.near_duplicate_components(spark, folder).collect())
    assert [row.doc_id for row in rows] == sorted(texts)
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    root_indices = compute_component_ids(
        len(rows),
        find_near_duplicate_pairs([int(row.fingerprint, 16) for row in rows], 4),
    )
    assert [row.component_id for row in rows] == [rows[i].doc_id for i in root_indices]


def test_packed_pieces_have_valid_checksums_and_bounded_padding(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(jobs.PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    lengths = Counter()
    for piece in jobs.packed_pieces(spark, folder).collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        lengths[piece.sequence_id] += piece.length
    assert lengths.total() == sum(map(len, token_ids.values()))
    assert (
        sum(2048 - length for length in lengths.values() if length.bit_count() > 1)
        < 2048
    )


def test_secret_counts_match_sql(spark, folder):
    findings = jobs.secret_findings(spark, folder)
    counts = findings.select("doc_id", "n_assign", "n_access", "n_hex")
    assert_matches_sql(counts, folder, jobs.read_expected_sql("secret_findings"))
    for row in findings.collect():
        pattern_spans = ",".join(
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
        )
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()


def test_sentence_token_counts_sum_to_document_total(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    totals = jobs.sentence_token_counts(spark, folder).groupBy("doc_id").sum("tokens")
    assert_rows_equal(
        totals, zip(texts, map(len, tokenizer.encode_batch(list(texts.values()))))
    )


def test_quality_predictions_agree_with_held_out_labels(spark, folder, texts):
    keep_flags = {
        row.doc_id: row.keep for row in jobs.quality_scores(spark, folder).collect()
    }
    assert keep_flags.keys() == texts.keys()
    labels = [label for label in table(folder, "labels") if texts[label["doc_id"]]]
    assert (
        np.mean(
            [keep_flags[label["doc_id"]] for label in labels if label["quality"] == 1]
        )
        >= 0.99
    )
    assert (
        np.mean(
            [keep_flags[label["doc_id"]] for label in labels if label["quality"] == 0]
        )
        <= 0.15
    )


def test_detects_held_out_toxic_texts_across_languages(spark, data_root):
    documents, labels = (
        load(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    insults = expand_insult_lexicon(documents, labels.filter("doc_id % 4 > 0"))
    is_flagged = text_signals(col("text"), insults)["insults"] >= 2
    held_out = documents.join(labels.filter("doc_id % 4 = 0"), "doc_id").withColumn(
        "found", is_flagged
    )
    flagged_rates = dict(
        held_out.groupBy("toxic").agg(avg(col("found").cast("int"))).collect()
    )
    assert flagged_rates[1] >= 0.9 and flagged_rates[0] <= 0.01


def test_extracted_text_matches_article_element(spark, folder):
    expected = []
    for page in table(folder, "pages"):
        article_html = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.page_articles(spark, folder), expected)


def test_benchmark_leaks_match_brute_force(spark, folder, texts):
    benchmark_shingles = [
        item_shingles
        for item in table(folder, "benchmark")
        if (item_shingles := shingles(item["text"]))
    ]
    expected = [
        (
            doc_id,
            any(
                len(item & doc_shingles) / len(item) >= 0.8
                for item in benchmark_shingles
            ),
        )
        for doc_id, doc_shingles in zip(texts, map(shingles, texts.values()))
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_rows_equal(
        jobs.benchmark_leaks(spark, folder).select("doc_id", "contaminated"), expected
    )
