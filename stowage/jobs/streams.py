"""Streaming ingestion jobs. Each call resumes from its checkpoint and processes available data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stowage.catalog.types import SchemaSpec
from stowage.functions.temporal import utc_timestamp_literal, utc_date
from stowage.jobs.inputs import table_path, prepare_warehouse
from stowage.session import run_concurrently, create_scratch_folder
from stowage.sources.documents import json_records
from stowage.streaming.landing import stream_documents
from stowage.streaming.sink import TableSink
from stowage.warehouse import Warehouse

JSON_RECORDS = "col1 int, col2 string"


def json_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records from the archive of landed JSON files into a table.

    The schema is explicit, so an unexpected file cannot cause schema drift. A malformed file
    produces one all-null row instead of failing the stream.
    """
    archive = table_path(data_dir, "json_files")
    return load_json_files(
        prepare_warehouse(spark),
        archive,
        "landed",
        "records",
        create_scratch_folder(spark),
    )


def load_json_files(
    warehouse: Warehouse,
    source: str,
    dataset: str,
    table: str,
    staging_dir: str,
    schema: SchemaSpec = JSON_RECORDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append records from JSON files added since the last call and return the table.

    ``source`` is a landing directory or a Parquet archive of its files. The checkpoint that tracks
    processed files is stored in ``staging_dir``.
    """
    table_name = f"{dataset}.{table}"
    if not warehouse.exists(table_name):
        warehouse.create_table(table_name, schema)
    checkpoint = (
        f"{staging_dir}/checkpoints/{warehouse.catalog.name(table_name).folder}"
    )
    sink = warehouse.sink(table_name, checkpoint)

    def append_records(documents: DataFrame, batch_id: int) -> None:
        with json_records(documents, schema, staging_dir) as records:
            sink(records, batch_id)

    sink.catch_up(
        stream_documents(warehouse.spark, source, files_per_batch), append_records
    )
    return warehouse.read(table_name, schema=schema)


def append_trips(
    warehouse: Warehouse, trips: DataFrame, table: str, checkpoint: str
) -> None:
    """Append a stream of trips to a table with exactly-once semantics across restarts."""
    daily_trip_sink(warehouse, table, checkpoint).catch_up(trips)


def daily_trip_sink(warehouse: Warehouse, table: str, checkpoint: str) -> TableSink:
    """Create a sink that appends trips, including late arrivals, to their start date partition."""
    return warehouse.sink(table, checkpoint, "append", partition_field="start_date")


def backfill_beside_stream(
    warehouse: Warehouse,
    table: str,
    trips: DataFrame,
    checkpoint: str,
    reloads: DataFrame,
    cutoff_dates: Sequence[str],
) -> None:
    """Backfill a daily partitioned table concurrently with streaming and batch appends.

    ``cutoff_dates`` must be ascending. Each cutoff ends a separate backfill that overwrites the
    partitions in its range for which ``reloads`` has rows. Reloads on or after the last cutoff or
    with a null start date are appended, as is the ``trips`` stream. Writers use optimistic
    concurrency: on a commit conflict, a writer reapplies its change to the newer table version
    without rewriting its data.
    """
    writers = [partial(append_trips, warehouse, trips, table, checkpoint)]
    remaining = reloads
    for cutoff in cutoff_dates:
        before_cutoff = (col("start_date") < utc_timestamp_literal(cutoff)).eqNullSafe(
            True
        )
        backfill_df = remaining.filter(before_cutoff)
        remaining = remaining.filter(~before_cutoff)
        overwrite = partial(
            warehouse.write, mode="overwrite", partition_overwrite_mode="DYNAMIC"
        )
        writers.append(partial(overwrite, backfill_df, table))
    run_concurrently(
        warehouse.spark,
        call,
        [*writers, partial(warehouse.write, remaining, table, "append")],
    )


def update_station_totals(
    warehouse: Warehouse,
    trips: DataFrame,
    table: str,
    checkpoint: str,
    state_partitions: int = 8,
) -> None:
    """Overwrite ``table`` with the stream's cumulative totals after each micro-batch.

    State is one row per station and day, so a few partitions suffice regardless of trip volume.
    """
    sink = warehouse.sink(
        table, checkpoint, "complete", state_partitions=state_partitions
    )
    sink.catch_up(station_totals(trips))


def station_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and duration per station and day. Streaming needs no other state."""
    return trips.groupBy(
        "start_station_id", utc_date("start_date").alias("start_day")
    ).agg(count("*").alias("trips"), F.sum("duration_sec").alias("total_seconds"))
