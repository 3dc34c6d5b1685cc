"""Tests for exactly-once streaming writes, including across crashes and restarts."""

from __future__ import annotations

from datetime import date
from threading import Barrier

import pytest
from pyspark.errors import StreamingQueryException

from stowage import ExternalFiles
from stowage.errors import InvalidOption
from stowage.jobs import streams
from stowage.session import create_small_dataframe
from stowage.sinks.batches import PendingBatch
from stowage.streaming.landing import stream_files
from stowage.streaming.sink import run_available_now
from tests.support import assert_rows_equal, collect_column, get_input_files, parse_utc

TRIP_SCHEMA = (
    "trip_id long, start_station_id long, start_date timestamp, duration_sec long"
)
NOON = parse_utc("2024-01-01 12:00:00")


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that adds one trip file to a landing directory and returns its stream."""

    def write_trips(*trips):
        landing_dir = str(tmp_path / "landing")
        create_small_dataframe(spark, trips, TRIP_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
        return stream_files(
            spark, ExternalFiles(landing_dir), TRIP_SCHEMA, files_per_batch=1
        )

    return write_trips


def crash_after_commit(sink, stream_df):
    """Run the stream and fail it after the table commit but before the checkpoint commit."""

    def commit_then_crash(batch_df, batch_id):
        sink(batch_df, batch_id)
        raise RuntimeError("made to fail")

    with pytest.raises(StreamingQueryException, match="made to fail"):
        run_available_now(sink.writer(stream_df).foreachBatch(commit_then_crash))


def test_stream_requires_checkpoint_and_supported_output_mode(
    warehouse, land, tmp_path
):
    stream_df = land((1, 1, NOON, 1))
    with pytest.raises(InvalidOption, match="checkpoint"):
        warehouse.write_stream(stream_df, "t")
    with pytest.raises(InvalidOption, match="update"):
        warehouse.write_stream(stream_df, "t", str(tmp_path / "checkpoint"), "update")


def test_batch_replay_is_idempotent(warehouse, land, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    stream_df = land((1, 1, NOON, 1), (1, 1, NOON, 1))
    crash_after_commit(streams.daily_trip_sink(warehouse, "t", checkpoint), stream_df)
    assert warehouse.count("t") == 2

    land((2, 1, None, 1))
    stream_df = land((3, None, parse_utc("1999-01-01"), None))
    run_available_now(
        streams.daily_trip_sink(warehouse, "t", checkpoint).writer(stream_df)
    )
    assert collect_column(warehouse.read("t"), "trip_id") == [1, 1, 2, 3]
    assert warehouse.table("t").version == 3


def test_streams_to_same_table_track_batches_independently(warehouse, land, tmp_path):
    stream_df = land((1, 1, NOON, 1))
    for checkpoint in ("first", "second"):
        run_available_now(
            warehouse.write_stream(stream_df, "t", str(tmp_path / checkpoint))
        )
    assert collect_column(warehouse.read("t"), "trip_id") == [1, 1]


def test_aggregation_overwrites_table_and_resumes_after_restart(
    warehouse, land, tmp_path
):
    checkpoint = str(tmp_path / "checkpoint")
    day = date(2024, 1, 1)
    streams.update_station_totals(warehouse, land((1, 7, NOON, 10)), "t", checkpoint)
    assert_rows_equal(warehouse.read("t"), [(7, day, 1, 10)])
    late_trips_df = land((2, 7, NOON, 5), (3, None, None, None))
    streams.update_station_totals(warehouse, late_trips_df, "t", checkpoint)
    assert_rows_equal(warehouse.read("t"), [(7, day, 2, 15), (None, None, 1, None)])


def test_state_recovers_from_crash_between_table_and_checkpoint_commits(
    warehouse, land, tmp_path
):
    checkpoint = str(tmp_path / "checkpoint")
    counts_df = land((1, 7, NOON, 10)).groupBy("start_station_id").count()
    crash_after_commit(warehouse.sink("t", checkpoint, "complete"), counts_df)
    land((2, 7, NOON, 5))
    run_available_now(warehouse.write_stream(counts_df, "t", checkpoint, "complete"))
    assert_rows_equal(warehouse.read("t"), [(7, 2)])


# Synthetic file contents, some deliberately malformed, mapped to their expected rows.
ALL_NULL_ROWS = [(None, None)]
JSON_FILE_CASES = {
    "": [],
    " \n": [],
    "[]": [],
    '{"col1": 1, "col2": "one", "extra": [1]}': [(1, "one")],
    '[\n{"col1": 2},\n{"col1": 2},\n{"COL1": 3, "col2": ""}\n]': [
        (2, None),
        (2, None),
        (None, ""),
    ],
    '[{"col1": "4", "col2": "\\u00e9\\n"}, {"col1": 4.0, "col2": 1.50}]': [
        (None, "é\n"),
        (None, "1.50"),
    ],
    '{"col1": 2147483648, "col2": {"a": [1,  2]}}': [(None, '{"a": [1,  2]}')],
    '[{"col1": 5}, {"col1": 6': ALL_NULL_ROWS,
    '[{"col1": 5}, 6]': ALL_NULL_ROWS,
    '[{"col1": 5}, null]': ALL_NULL_ROWS,
    "{'col1': 5}": ALL_NULL_ROWS,
    "7": ALL_NULL_ROWS,
    '{"col1": 5}\n{"col1": 6}': ALL_NULL_ROWS,
    '[{"col1": 5}]]': ALL_NULL_ROWS,
    '{"col1": 5, "col2": "a\x1eb"}': ALL_NULL_ROWS,
}


def test_json_files_are_loaded_exactly_once_regardless_of_content(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def load():
        load_args = str(landing_dir), "landed", "records", str(tmp_path / "staging")
        return streams.load_json_files(warehouse, *load_args, files_per_batch=5)

    assert load().count() == 0
    for index, content in enumerate(JSON_FILE_CASES):
        (landing_dir / f"{index}.json").write_text(content)
    expected = [row for rows in JSON_FILE_CASES.values() for row in rows]
    assert_rows_equal(load(), expected)
    (landing_dir / "0-late.json").write_text('{"col1": 1, "col2": "one"}')
    assert_rows_equal(load(), [*expected, (1, "one")])


def test_sink_compacts_batches_at_configured_interval(warehouse, land, tmp_path):
    for trip_id in range(4):
        stream_df = land((trip_id, 1, NOON, 60))
    warehouse.sink("t", str(tmp_path / "checkpoint"), compact_every=3).catch_up(
        stream_df
    )
    assert collect_column(warehouse.read("t"), "trip_id") == [0, 1, 2, 3]
    assert len(warehouse.table("t").batches) == 2


def test_state_partition_count_is_scoped_to_sink(spark, warehouse, land, tmp_path):
    sink = warehouse.sink(
        "t", str(tmp_path / "checkpoint"), "complete", state_partitions=3
    )
    shuffle_partitions = []

    def record_conf_and_write(batch_df, batch_id):
        shuffle_partitions.append(spark.conf.get("spark.sql.shuffle.partitions"))
        sink(batch_df, batch_id)

    sink.catch_up(streams.station_totals(land((1, 1, NOON, 60))), record_conf_and_write)
    assert (
        shuffle_partitions == ["8"]
        and len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    )


def test_concurrent_backfills_load_and_stream_all_commit(
    spark, warehouse, land, tmp_path, monkeypatch
):
    def make_trips_df(start_dates: dict):
        rows = [
            (trip_id, 1, day and parse_utc(day), 60)
            for trip_id, day in start_dates.items()
        ]
        return create_small_dataframe(spark, rows, TRIP_SCHEMA)

    initial_start_dates = {1: "2023-11-01", 2: "2023-11-02", 3: "2023-12-01"}
    warehouse.write(
        make_trips_df(initial_start_dates), "t", partition_field="start_date"
    )
    unchanged_files = get_input_files(
        warehouse.read("t", filter="start_date = '2023-11-02'")
    )

    # Block commits until all four writers have written their data, so three see a newer version.
    commit_barrier = Barrier(4, timeout=120)
    original_commit = PendingBatch.commit

    def commit_after_barrier(*args):
        commit_barrier.wait()
        return original_commit(*args)

    monkeypatch.setattr(PendingBatch, "commit", commit_after_barrier)
    backfill_df = make_trips_df(
        {4: "2023-11-01", 5: "2023-12-01", 6: "2024-01-01", 7: None}
    )
    checkpoint = str(tmp_path / "checkpoint")
    date_boundaries = ["2023-12-01", "2024-01-01"]
    stream_df = land((8, 1, NOON, 60))
    streams.backfill_beside_stream(
        warehouse, "t", stream_df, checkpoint, backfill_df, date_boundaries
    )
    assert collect_column(warehouse.read("t"), "trip_id") == [2, 4, 5, 6, 7, 8]
    assert warehouse.table("t").version == 5 and unchanged_files < get_input_files(
        warehouse.read("t")
    )
