"""Test long-lived tables: commit log growth, partition expiration and storage cleanup."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_from_unix_date, raise_error, when

from stowage import Warehouse
from stowage.catalog.table import Batch
from stowage.errors import ConstraintViolation
from stowage.sources import queries
from tests.support import collect_column, get_input_files, list_data_files

DAY_MS = 24 * 60 * 60 * 1000
TWO_DAY_EXPIRATION_OPTIONS = {
    "partition_field": "day",
    "partition_expiration_ms": 2 * DAY_MS,
}


def make_days_df(spark, *epoch_days):
    """Create a DataFrame with one row per given day offset from the Unix epoch."""
    df = spark.createDataFrame(list(zip(epoch_days)), "id int")
    return df.withColumn("day", date_from_unix_date("id"))


def reopen_warehouse(warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.catalog.root, dataset="shop")


def test_commit_record_size_does_not_grow_with_history(warehouse):
    table_name = warehouse.create_table("t", "id long").name
    commit_times = []
    for batch_id in range(1000, 1500):
        batch = Batch(f"data/_batch={batch_id}", (), row_count=1, byte_count=1)
        updated_table = warehouse.catalog.commit(
            table_name,
            lambda t: replace(t, batches=(*t.batches, batch), streams={"s": batch_id}),
        )
        commit_times.append(updated_table.commit_time_ms)
    log_dir = Path(warehouse.catalog.versions(table_name).folder.removeprefix("file:"))
    _, first_size, *_, last_size = (
        path.stat().st_size for path in sorted(log_dir.glob("*.json"))
    )
    assert last_size <= first_size + 2

    reopened = reopen_warehouse(warehouse)
    assert (reopened.count("t"), reopened.table("t").streams) == (500, {"s": 1499})
    for count in (1, 98, 99, 100, 250, 3):
        assert (
            reopened.count("t", snapshot_time_millis=commit_times[count - 1]) == count
        )


def test_expired_partitions_are_excluded_from_reads_counts_and_cached_results(
    spark, warehouse
):
    original_table = warehouse.write(
        make_days_df(spark, 0, 1, 2, None), "t", **TWO_DAY_EXPIRATION_OPTIONS
    )
    for now_ms, unexpired_ids in (
        (2 * DAY_MS - 1, [0, 1, 2]),
        (2 * DAY_MS, [1, 2]),
        (None, []),
    ):
        read_options = {"present_time_millis": now_ms, "views_enabled": True}
        assert collect_column(warehouse.read("t", **read_options), "id") == [
            None,
            *unexpired_ids,
        ]
        assert (
            collect_column(
                warehouse.read("SELECT id FROM t WHERE id >= 0", **read_options), "id"
            )
            == unexpired_ids
        )
        assert warehouse.count("t", **read_options) == 1 + len(unexpired_ids)
    assert warehouse.table("t") == original_table


def test_cleanup_deletes_expired_partitions_unless_referenced_by_snapshot(
    spark, warehouse
):
    warehouse.write(make_days_df(spark, 0), "t", **TWO_DAY_EXPIRATION_OPTIONS)
    warehouse.snapshot("t", "other_project.kept.t")
    warehouse.write(make_days_df(spark, 0, 1, 2), "t", "append")
    snapshot_files = get_input_files(warehouse.read("other_project.kept.t"))
    unexpired_files = get_input_files(
        warehouse.read("t", present_time_millis=3 * DAY_MS)
    )
    reclaimable_bytes = sum(
        path.stat().st_size
        for path in list_data_files(warehouse) - snapshot_files - unexpired_files
    )

    assert warehouse.free_expired("t", 3 * DAY_MS) == reclaimable_bytes > 0
    assert list_data_files(warehouse) == snapshot_files | unexpired_files
    assert collect_column(warehouse.read("other_project.kept.t"), "id") == [0]
    warehouse.drop("other_project.kept.t")
    assert warehouse.free_expired("t", 3 * DAY_MS) > 0
    assert (list_data_files(warehouse), warehouse.footprint("t").row_count) == (
        unexpired_files,
        1,
    )


def test_directories_from_other_runs_are_listed_but_not_deleted(spark, warehouse):
    warehouse.write(make_days_df(spark, 0), "t", **TWO_DAY_EXPIRATION_OPTIONS)
    reopened = reopen_warehouse(warehouse)
    assert (reopened.free_expired("t"), reopened.footprint("t").row_count) == (0, 1)
    assert reopened.unused_folders(2**62).count() == 1


def test_cleanup_deletes_expired_query_results(spark, warehouse, monkeypatch):
    warehouse.write(spark.range(3), "t")
    cached_files = get_input_files(
        warehouse.read("SELECT id FROM t", views_enabled=True)
    )
    assert warehouse.free_expired() == 0
    one_hour_later = queries.monotonic() + 3600
    monkeypatch.setattr(queries, "monotonic", lambda: one_hour_later)
    assert warehouse.free_expired() > 0 and not any(
        path.exists() for path in cached_files
    )
    assert warehouse.read("SELECT id FROM t", views_enabled=True).count() == 3


def test_write_fails_fast_on_constraint_violation(spark, warehouse):
    warehouse.create_table("t", "id long NOT NULL")
    late_failure = when(col("id") == 50_000, raise_error("the job went on"))
    df = spark.range(60_000, numPartitions=1).select(
        late_failure.otherwise(None).alias("id")
    )
    with pytest.raises(ConstraintViolation, match="id is null"):
        warehouse.write(df.select(col("id").cast("long")), "t", "append")
