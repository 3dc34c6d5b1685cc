"""Table history jobs: time travel, snapshots, restores, lineage, statistics and job metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index

from stowage.functions.temporal import utc_timestamp_literal, utc_date
from stowage.jobs.inputs import (
    TargetWarehouse,
    load,
    load_revised_reports,
    prepare_warehouse,
)
from stowage.operators.sets import union_with_label
from stowage.plans.metrics import ReadMeter
from stowage.session import run_concurrently, create_small_dataframe

TRIP_LANDMARKS = """
    SELECT t.trip_id, s.landmark
    FROM source.bike_trips AS t
    JOIN source.bike_stations AS s ON s.station_id = t.start_station_id
"""


def read_as_of(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Return daily trip totals as of each of a table's four commits.

    Commits an initial load, an append, a dynamic overwrite and a static overwrite, then reads each
    version by its commit timestamp. Time travel like this can reproduce a historical report.
    """
    warehouse = prepare_warehouse(spark, into=into)
    trips = load(spark, data_dir, "bike_trips")
    reloads = load(spark, data_dir, "trip_reloads")
    is_initial_load = col("loaded_at") < utc_timestamp_literal("2024-01-01")
    commits = [
        warehouse.write(
            trips.filter(is_initial_load), "trips", partition_field="start_date"
        ),
        warehouse.write(trips.filter(~is_initial_load), "trips", "append"),
        warehouse.write(
            reloads, "trips", "overwrite", partition_overwrite_mode="DYNAMIC"
        ),
        warehouse.write(
            reloads, "trips", "overwrite", partition_overwrite_mode="STATIC"
        ),
    ]
    trips_by_version = {
        commit.version: warehouse.read(
            "trips", snapshot_time_millis=commit.commit_time_ms
        )
        for commit in commits
    }
    return (
        union_with_label("commit_no", trips_by_version)
        .groupBy("commit_no", utc_date("start_date").alias("start_day"))
        .agg(
            count("*").alias("row_count"), F.sum("duration_sec").alias("total_seconds")
        )
    )


def snapshot_table_diff(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Return the county reports added or removed since a snapshot taken before a revision.

    The snapshot shares the table's files, and only the revised daily partitions are compared.
    """
    warehouse = prepare_warehouse(spark, into=into)
    warehouse.write(
        load(spark, data_dir, "county_cases"), "cases", partition_field="report_date"
    )
    warehouse.snapshot("cases", "cases_before")
    revisions = load_revised_reports(spark, data_dir)
    warehouse.write(revisions, "cases", "overwrite", partition_overwrite_mode="DYNAMIC")
    return warehouse.changes("cases", since="cases_before").withColumnsRenamed(
        {"old_copies": "snapshot_copies", "new_copies": "current_copies"}
    )


def restore_after_overwrite(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Roll back an accidental overwrite, append instead, and return the history with row counts.

    A restore recommits the earlier version, so it writes no rows regardless of table size.
    """
    warehouse = prepare_warehouse(spark, into=into)
    cases = load(spark, data_dir, "county_cases")
    revisions = load_revised_reports(spark, data_dir)
    initial_commit = warehouse.write(cases, "cases", job_labels={"delivery": "first"})
    revision_options = {"job_labels": {"delivery": "revised"}}
    commits = [
        initial_commit,
        warehouse.write(revisions, "cases", "overwrite", **revision_options),
        warehouse.restore("cases", as_of_ms=initial_commit.commit_time_ms),
        warehouse.write(revisions, "cases", "append", **revision_options),
    ]
    row_counts = [
        (
            commit.version,
            warehouse.count("cases", snapshot_time_millis=commit.commit_time_ms),
        )
        for commit in commits
    ]
    events = warehouse.history("cases").select(
        "version",
        "operation",
        "save_mode",
        col("job_labels")["delivery"].alias("delivery"),
        col("row_count").alias("written_rows"),
    )
    return events.join(
        create_small_dataframe(spark, row_counts, "version bigint, table_rows bigint"),
        "version",
    )


def lineage_of_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three writes and return the table lineage recorded for each.

    Lineage is derived from the tables each DataFrame or SQL query actually reads, so it cannot
    drift from the code. Only direct inputs are listed.
    """
    warehouse = prepare_warehouse(
        spark, data_dir, "corpus_words", "bike_stations", "bike_trips"
    )
    grouped_by_word = warehouse.read("source.corpus_words").groupBy("word")
    warehouse.write(
        grouped_by_word.agg(F.sum("word_count").alias("word_count")), "word_totals"
    )
    warehouse.write(warehouse.sql(TRIP_LANDMARKS), "station_trips")
    warehouse.write(
        warehouse.read("station_trips").groupBy("landmark").count(), "landmark_totals"
    )
    return warehouse.lineage().select(
        substring_index("input_table", ".", -1).alias("input_table"),
        substring_index("output_table", ".", -1).alias("output_table"),
        "output_rows",
    )


def table_statistics(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Write three tables and return each one's row count, filtered count and size in bytes.

    Row counts and sizes come from table metadata. The filtered count scans one column.
    """
    warehouse = prepare_warehouse(spark, into=into)
    # Table name -> (source tables, predicate for the filtered count).
    table_specs = {
        "trips": (["bike_trips", "trip_reloads"], "subscriber_type = 'Customer'"),
        "words": (["corpus_words"], "word_count > 3"),
        "cases": (["county_cases"], "deaths > 0"),
    }

    def write_and_collect_stats(table: str) -> tuple:
        source_tables, predicate = table_specs[table]
        for source_table in source_tables:
            warehouse.write(load(spark, data_dir, source_table), table, "append")
        row_count, size_bytes = warehouse.statistics(table)
        return table, row_count, warehouse.count(table, filter=predicate), size_bytes

    result_schema = (
        "table_name string, row_count bigint, filtered_count bigint, size_bytes bigint"
    )
    return create_small_dataframe(
        spark,
        run_concurrently(spark, write_and_collect_stats, table_specs),
        result_schema,
    )


def read_write_metrics(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Count trips per bike and return the job's read and write metrics.

    Read metrics are observed during execution, without a second scan. Write metrics come from the
    commit metadata.
    """
    warehouse = prepare_warehouse(spark, data_dir, "bike_trips", into=into)
    meter = ReadMeter(warehouse.read("source.bike_trips"))
    trips_per_bike = meter.rows.groupBy("bike_number").agg(count("*").alias("trips"))
    write_event = warehouse.write(trips_per_bike, "bike_usage").event
    return create_small_dataframe(
        spark,
        [
            ("read", *meter.result()),
            (
                "write",
                write_event.row_count,
                write_event.byte_count,
                write_event.file_count,
            ),
        ],
        "operation string, row_count bigint, byte_count bigint, stream_count bigint",
    )
