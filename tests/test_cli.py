"""In-process tests for the CLI."""

from __future__ import annotations

import pytest

from stowage import Warehouse
from stowage.cli import main
from stowage.jobs.inputs import table_path
from stowage.jobs.registry import JOBS
from tests.support import assert_rows_equal, collect_column


@pytest.fixture
def run(spark, warehouse, data_root):
    """Return a CLI runner for a warehouse with ``source.corpus_words`` attached."""

    def run_command(*args) -> int:
        return main(["--warehouse", warehouse.catalog.root, *map(str, args)])

    run_command(
        "attach",
        "source.corpus_words",
        table_path(data_root / "sf0.01", "corpus_words"),
    )
    return run_command


def test_word_count_uses_default_table_and_never_overwrites(
    run, warehouse: Warehouse, capsys
):
    assert (run("word-count"), run("word-count", "mine.counts"), run("word-count")) == (
        0,
        0,
        1,
    )
    assert (
        "wordcount_dataset.wordcount_output already exists" in capsys.readouterr().err
    )
    assert_rows_equal(
        warehouse.read("mine.counts"),
        warehouse.read("wordcount_dataset.wordcount_output"),
    )


def test_second_output_table_is_usage_error(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("word-count", "a.b", "c.d")
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_export_commands_write_csv(run, data_root, tmp_path):
    assert run("word-mentions", tmp_path / "mentions") == 0
    (file,) = (tmp_path / "mentions").glob("*.csv")
    assert file.read_text().startswith("spark,")
    run("attach", "source.records", table_path(data_root / "sf0.001", "all_types"))
    assert run("export-decimals", "source.records", tmp_path / "decimals") == 0
    assert list((tmp_path / "decimals").glob("*.csv"))


def test_write_read_list_and_maintain(run, warehouse, tmp_path, capsys):
    query = "SELECT max(word_count) AS most FROM source.corpus_words"
    for _ in range(2):
        assert (
            run(
                "write",
                query,
                "stats.top",
                "--mode",
                "append",
                "--option",
                "labels.a=b",
            )
            == 0
        )
    assert (
        run("maintain", "stats.top")
        == run("tables")
        == run("history", "stats.top")
        == 0
    )
    output = capsys.readouterr().out
    assert "stats.top\tTABLE\tversion 3" in output and "compact" in output
    assert warehouse.table("stats.top").labels == {"a": "b"}
    assert (
        run("read", "stats.top", "--output", tmp_path / "out", "--format", "json") == 0
    )
    assert run("read", "stats.top", "--option", "filter=missing > 1") == 1


def test_merge_compare_restore_and_drop(run, warehouse, capsys):
    run(
        "write", "SELECT 1 AS id, 1 AS seen", "shop.t", "--option", "partitionType=YEAR"
    )
    first_commit_ms = warehouse.table("t").commit_time_ms
    assert run("snapshot", "shop.t", "shop.before") == 0
    source_query = "SELECT * FROM VALUES (1, 2), (1, 33) AS delivery(id, seen)"
    assert (
        run("merge", source_query, "shop.t", "--key", "id", "--latest-by", "seen") == 0
    )
    assert run("changes", "shop.t", "shop.before") == run("describe", "shop.t") == 0
    output = capsys.readouterr().out
    assert " 33|" in output and "row_count=1" in output and "partition_id" in output

    assert (
        run("--dataset", "shop", "drop", "t")
        == run("restore", "shop.t", first_commit_ms)
        == 0
    )
    assert_rows_equal(warehouse.read("t").select("id", "seen"), [(1, 1)])
    assert run("unused-folders", 2**62) == 0
    assert "shop/t/data" in capsys.readouterr().out


def test_views_and_lineage(run, capsys):
    query = "SELECT count(*) AS words FROM source.corpus_words"
    assert run("create-view", "stats.size", query, "--materialized") == 0
    assert (
        run("maintain", "stats.size")
        == run("describe", "stats.size")
        == run("lineage")
        == 0
    )
    assert "main.source.corpus_words|main.stats.size" in capsys.readouterr().out


def test_stream_ingests_each_file_exactly_once(run, warehouse, tmp_path):
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    stream_args = (
        "--format",
        "csv",
        "--schema",
        "day date",
        "--option",
        "partitionField=day",
    )
    for day in ("2024-01-01", "2024-01-02"):
        (landing_dir / f"{day}.csv").write_text(day)
        assert (
            run("stream", landing_dir, "shop.t", tmp_path / "checkpoint", *stream_args)
            == 0
        )
    assert_rows_equal(warehouse.partitions("t"), [("20240101", 1), ("20240102", 1)])


def test_stream_json(run, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text('[{"col1": 1,\n"col2": "a"}]')
    assert (
        run("stream-json", tmp_path / "in", "landed", "records", tmp_path / "staging")
        == 0
    )
    assert_rows_equal(warehouse.read("landed.records"), [(1, "a")])


def test_script_reads_and_creates_warehouse_tables(spark, run, warehouse, tmp_path):
    warehouse.write(spark.range(3), "t")
    script = tmp_path / "total.sql"
    script.write_text(
        "CREATE TABLE IDENTIFIER(:name) AS SELECT sum(id) AS total FROM shop.t;\n"
    )
    assert (
        run(
            "script", script, "--set", "name=shop.total", "--option", "labels.by=script"
        )
        == 0
    )
    assert_rows_equal(warehouse.read("total"), [(3,)])
    assert warehouse.table("total").labels == {"by": "script"}


def test_job_accepts_parameters_and_writes_tables_to_warehouse(
    run, warehouse, data_root
):
    job_args = "run", "partition_expiration", data_root / "sf0.001"
    assert (
        run(*job_args, "--set", "now=soon") == run(*job_args, "--set", "unknown=1") == 1
    )
    assert run(*job_args, "--set", "now=2024-02-29") == 0
    partition_ids = collect_column(
        warehouse.partitions("partition_expiration.trips"), "partition_id"
    )
    assert partition_ids[0] == "20240131"


def test_create_and_drop_namespaces(run, warehouse):
    assert run("create-namespace", "new", "--comment", "Just made") == 0
    assert warehouse.catalog.namespace_comment("new") == "Just made"
    assert run("create-namespace", "new") == run("drop-namespace", "source") == 1
    assert run("drop-namespace", "source", "--cascade") == 0
    assert warehouse.catalog.namespaces() == ["new"]


def test_train_and_score(run, tmp_path, capsys):
    train_query = "SELECT * FROM VALUES ('good', 1), ('bad', 0), (NULL, 1) AS examples(text, label)"
    holdout_query = (
        "SELECT * FROM VALUES ('so  GOOD', 1), ('too bad', 0) AS examples(text, label)"
    )
    assert run("train", train_query, tmp_path / "model") == 0
    assert run("score", holdout_query, tmp_path / "model") == 0
    assert "Area under the ROC curve: 1.000" in capsys.readouterr().out


def test_list_and_run_jobs(spark, data_root, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert main(["run", "state_death_rate", str(data_root / "sf0.001")]) == 0
    assert "death_rate" in capsys.readouterr().out
    assert main(["run", "no_such_job", str(data_root)]) == main(["tables"]) == 1
