"""Tests for running corpus jobs by name from the command line."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from stowage.llm.__main__ import main
from tests.llm.texts import make_documents_df, generate_prose
from tests.support import assert_rows_equal


def test_job_writes_output_and_does_not_overwrite(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [generate_prose(1), generate_prose(2), generate_prose(1)]
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    output_path = str(tmp_path / "groups")
    main(["near_duplicate_components", str(tmp_path), output_path])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["sentence_token_counts", str(tmp_path), output_path])
    result_df = spark.read.parquet(output_path).select("doc_id", "component_id")
    assert_rows_equal(result_df, [(0, 0), (1, 1), (2, 0)])


def test_unknown_job_exits_and_lists_available_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["no_such_job", "tables", "result"])
    assert "benchmark_leaks" in capsys.readouterr().err
