"""Tests for save modes, atomicity, staging and concurrent writers."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from stowage import Warehouse
from stowage.errors import (
    AlreadyExists,
    ConcurrentModification,
    InvalidOption,
    OperationNotAllowed,
    NotFound,
    SchemaMismatch,
)
from stowage.session import run_concurrently
from stowage.sinks.batches import PendingBatch
from tests.support import (
    assert_rows_equal,
    collect_column,
    get_input_files,
    list_data_files,
)


def ids(warehouse, table="t"):
    return collect_column(warehouse.read(table), "id")


def make_failing_df(spark, bad_id):
    id_expr = when(col("id") == bad_id, raise_error("made to fail")).otherwise(
        col("id")
    )
    return spark.range(100, 200, numPartitions=1).select(id_expr.alias("id"))


def inject_concurrent_write(monkeypatch, concurrent_write):
    """Run ``concurrent_write`` after the next write's Spark job but before its commit."""
    original_commit = PendingBatch.commit

    def commit_after_concurrent_write(*args):
        monkeypatch.undo()
        concurrent_write()
        return original_commit(*args)

    monkeypatch.setattr(PendingBatch, "commit", commit_after_concurrent_write)


@pytest.mark.parametrize(
    "mode", ["append", "overwrite", "ignore", "error", "ErrorIfExists"]
)
def test_all_save_modes_create_missing_table(spark, warehouse, mode):
    assert warehouse.write(spark.range(2), "t", mode).version == 1
    assert ids(warehouse) == [0, 1]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("append", [0, 1, 1, 2]), ("overwrite", [1, 2]), ("ignore", [0, 1])],
)
def test_save_modes_on_existing_table(spark, warehouse, mode, expected):
    warehouse.write(spark.range(2), "t")
    warehouse.write(spark.range(1, 3), "t", mode)
    assert ids(warehouse) == expected
    assert warehouse.count("t") == len(expected)


def test_rejected_writes_report_table_name_and_have_no_side_effects(spark, warehouse):
    with pytest.raises(NotFound, match="main.shop.t"):
        warehouse.write(
            spark.range(2), "t", "append", create_disposition="CREATE_NEVER"
        )
    assert not warehouse.exists("t")
    created = warehouse.write(spark.range(2), "t")
    with pytest.raises(AlreadyExists, match="main.shop.t"):
        warehouse.write(spark.range(5), "t")
    assert warehouse.table("t") == created


def test_empty_source_creates_or_truncates_table(spark, warehouse):
    df = spark.sql("SELECT 1L AS id, DATE '2024-01-01' AS day")
    warehouse.write(df.limit(0), "t", partition_field="day")
    assert warehouse.read("t").dtypes == df.dtypes
    warehouse.write(df, "t", "append")
    truncated_table = warehouse.write(df.limit(0), "t", "overwrite")
    assert (ids(warehouse), truncated_table.partitioning.field) == ([], "day")
    assert warehouse.statistics("t") == (0, 0)


def test_snapshot_isolation_allows_overwriting_table_from_itself(spark, warehouse):
    warehouse.write(spark.range(4), "t")
    snapshot_df = warehouse.read("t")
    warehouse.write(snapshot_df.filter("id > 1"), "t", "overwrite")
    assert (collect_column(snapshot_df, "id"), ids(warehouse)) == ([0, 1, 2, 3], [2, 3])


def test_tables_persist_across_warehouse_instances(spark, warehouse):
    warehouse.write(spark.range(2), "`other:sales.orders from 2023`")
    reopened = Warehouse(
        spark, warehouse.catalog.root, project="other", dataset="sales"
    )
    assert ids(reopened, "`orders from 2023`") == [0, 1]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
@pytest.mark.parametrize("at_least_once", [False, True])
def test_failed_write_leaves_table_and_files_unchanged(
    spark, warehouse, mode, at_least_once
):
    created = warehouse.write(spark.range(2), "t")
    files = list_data_files(warehouse)
    with pytest.raises(PySparkException, match="made to fail"):
        warehouse.write(
            make_failing_df(spark, 150), "t", mode, write_at_least_once=at_least_once
        )
    assert (warehouse.table("t"), list_data_files(warehouse)) == (created, files)


def test_retried_task_output_is_written_and_counted_once(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")

    flaky_df = spark.range(100, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    assert warehouse.write(flaky_df, "t").event.row_count == 100
    assert ids(warehouse) == list(range(100))


def test_concurrent_appends_all_commit(spark, warehouse):
    def append_row(row_id):
        return warehouse.write(spark.range(row_id, row_id + 1), "t", "append").version

    assert sorted(run_concurrently(spark, append_row, range(10))) == list(range(1, 11))
    assert ids(warehouse) == list(range(10))


def test_create_fails_if_table_is_created_concurrently(spark, warehouse, monkeypatch):
    inject_concurrent_write(monkeypatch, lambda: warehouse.write(spark.range(1), "t"))
    with pytest.raises(AlreadyExists):
        warehouse.write(spark.range(5, 9), "t")
    assert ids(warehouse) == [0]
    assert list_data_files(warehouse) == get_input_files(warehouse.read("t"))


def test_append_fails_if_table_is_redefined_concurrently(spark, warehouse, monkeypatch):
    warehouse.write(spark.range(1), "t")

    def recreate_with_partitioning():
        warehouse.drop("t")
        warehouse.write(spark.range(1), "t", partition_type="DAY")

    inject_concurrent_write(monkeypatch, recreate_with_partitioning)
    with pytest.raises(ConcurrentModification):
        warehouse.write(spark.range(5, 9), "t", "append")
    assert ids(warehouse) == [0]


def test_merge_conflicts_with_concurrent_append_without_data_loss(
    spark, warehouse, monkeypatch
):
    warehouse.write(spark.range(2), "t")
    inject_concurrent_write(
        monkeypatch, lambda: warehouse.write(spark.range(7, 8), "t", "append")
    )
    with pytest.raises(ConcurrentModification):
        warehouse.merge(spark.range(1, 3), "t", ["id"])
    assert ids(warehouse) == [0, 1, 7]


def test_compaction_preserves_concurrent_append_but_conflicts_with_overwrite(
    spark, warehouse, monkeypatch
):
    for row_id in range(2):
        warehouse.write(spark.range(row_id, row_id + 1), "t", "append")
    inject_concurrent_write(
        monkeypatch, lambda: warehouse.write(spark.range(7, 8), "t", "append")
    )
    warehouse.compact("t")
    assert ids(warehouse) == [0, 1, 7]
    inject_concurrent_write(
        monkeypatch, lambda: warehouse.write(spark.range(9, 10), "t", "overwrite")
    )
    with pytest.raises(ConcurrentModification):
        warehouse.compact("t")
    assert ids(warehouse) == [9]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_only_persistent_staging_retains_files(spark, warehouse, tmp_path, file_format):
    options = {"write_method": "indirect", "intermediate_format": file_format}
    temp_dir = tmp_path / "temporary"
    persistent_dir = tmp_path / "persistent"
    temp_dir.mkdir()
    (temp_dir / "unrelated.txt").write_text("not ours")

    warehouse.write(
        spark.range(2), "t", temporary_staging_folder=str(temp_dir), **options
    )
    with pytest.raises(PySparkException):
        failing_df = make_failing_df(spark, 150)
        warehouse.write(
            failing_df, "t", "append", temporary_staging_folder=str(temp_dir), **options
        )
    assert [path.name for path in temp_dir.iterdir()] == ["unrelated.txt"]

    table = warehouse.write(
        spark.range(2), "u", persistent_staging_folder=str(persistent_dir), **options
    )
    assert list(persistent_dir.rglob(f"*.{file_format}"))
    assert (table.event.write_method, table.event.format) == ("indirect", file_format)
    assert ids(warehouse) == ids(warehouse, "u") == [0, 1]


def test_avro_staging_succeeds_or_reports_missing_dependency(spark, warehouse):
    try:
        warehouse.write(
            spark.range(2), "t", write_method="indirect", intermediate_format="avro"
        )
    except InvalidOption as exc:
        assert "spark-avro" in str(exc) and not warehouse.exists("t")
    else:
        assert ids(warehouse) == [0, 1]


def test_rejects_writes_to_external_tables_snapshots_and_views(
    spark, warehouse, tmp_path
):
    warehouse.write(spark.range(2), "t")
    spark.range(2).write.parquet(str(tmp_path / "files"))
    warehouse.create_external_table("external", str(tmp_path / "files"))
    warehouse.snapshot("t", "frozen")
    warehouse.create_view("seen", "SELECT * FROM t")
    for table in ("external", "frozen", "seen"):
        with pytest.raises(OperationNotAllowed):
            warehouse.write(spark.range(1), table, "overwrite")


def test_write_does_not_modify_session_config(spark, warehouse):
    original_conf = spark.conf.getAll
    run_concurrently(spark, lambda name: warehouse.write(spark.range(1), name), "abcd")
    warehouse.read("a")
    assert spark.conf.getAll == original_conf


def test_preserves_unusual_column_names_and_rejects_reserved_names(spark, warehouse):
    df = spark.sql(
        "SELECT 1L _refusal, 2L _scatter, 3L `a b`, 4L `x.y`, current_date() `d.d`"
    )
    warehouse.write(df, "t", partition_field="d.d", clustered_fields=["x.y"])
    warehouse.merge(df, "t", ["x.y"])
    assert_rows_equal(
        warehouse.read("t", filter="`d.d` IS NOT NULL").drop("d.d"), [(1, 2, 3, 4)]
    )
    for name in ("_BATCH", "_stowage_refusal"):
        with pytest.raises(SchemaMismatch, match="reserved"):
            warehouse.write(spark.range(1).toDF(name), "u")


@pytest.mark.parametrize("table", ["`orders from 2023`", "50%[x]{y}?", "_é/😀=1"])
def test_table_names_with_special_characters_map_to_safe_paths(spark, warehouse, table):
    warehouse.write(spark.range(2), table, partition_type="DAY")
    assert (warehouse.read(table).count(), warehouse.history(table).count()) == (2, 1)
