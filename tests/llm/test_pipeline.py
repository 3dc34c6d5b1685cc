"""Tests that each pipeline stage handles its target documents and leaves the rest unchanged."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from stowage.llm.jobs import PACKING_VOCABULARY
from stowage.llm.tokenizing import resolve_vocabulary_path
from stowage.session import materialize, create_small_dataframe
from tests.llm.test_quality import junk
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, add_conflicting_columns
from tests.support import collect_column

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_prose(500, 30)
# This email address is synthetic.
EMAIL_ADDRESS = "ann.lee@mail.example.com"

CLEAN_DOCS = {doc_id: generate_prose(doc_id, 40 + doc_id) for doc_id in range(100)} | {
    100: EDGE_CASE_TEXTS[-1]
}
LOW_QUALITY_DOCS = {doc_id: junk(doc_id) for doc_id in range(200, 232)} | {
    232: None,
    233: "",
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: f"{CLEAN_DOCS[100]} One more line."}
CONTAMINATED_DOCS = {
    400: f"{generate_prose(400)} {BENCHMARK_ITEM} {generate_prose(401)}"
}
PII_DOCS = {450: f"{generate_prose(450)} Write to {EMAIL_ADDRESS} today."}
ALL_DOCS = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS


def write_tables(spark, folder, texts) -> str:
    rows = [
        (doc_id, text, None, "one source", len(text or "")) for doc_id, text in texts
    ]
    documents = add_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "leaks",
        "pseudonyms",
        "keep",
    )
    documents.write.parquet(f"{folder}/documents.parquet")
    benchmark = create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input and each stage's output. The input has one duplicate row and one null ID."""
    rows = [*ALL_DOCS.items(), (1, CLEAN_DOCS[1]), (None, generate_prose(600))]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    return stage_dfs


def test_each_filter_drops_only_its_target_documents(results):
    ids_by_stage = [set(collect_column(df, "doc_id")) for df in results]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        set(LOW_QUALITY_DOCS),
        set(DUPLICATE_DOCS),
        set(CONTAMINATED_DOCS),
        set(),
        set(),
    ]
    assert results[2].filter("doc_id = 1").count() == 1
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_only_pii_is_modified_and_pseudonymized_text_is_packed(results):
    texts = dict(
        results[4].filter("doc_id IS NOT NULL").select("doc_id", "text").collect()
    )
    assert [doc_id for doc_id, text in texts.items() if text != ALL_DOCS[doc_id]] == [
        450
    ]
    assert EMAIL_ADDRESS not in texts[450]
    pieces = results[5].filter("doc_id = 450").orderBy("start").collect()
    expected = (
        Tokenizer.from_file(resolve_vocabulary_path(PACKING_VOCABULARY))
        .encode(texts[450])
        .ids
    )
    assert np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist() == [
        *expected,
        1,
    ]


def test_end_to_end_run_packs_all_tokens_of_retained_documents(spark, data_root):
    pieces_by_doc = run(spark, str(data_root / "sf0.001")).groupBy("doc_id")
    completeness_df = pieces_by_doc.agg(
        (F.sum("length") == F.max("doc_tokens")).alias("whole")
    )
    assert (
        set(complete_flags := collect_column(completeness_df, "whole")) == {True}
        and 100 < len(complete_flags) < 200
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert run(spark, write_tables(spark, tmp_path, [])).isEmpty()
