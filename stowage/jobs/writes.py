"""Batch write jobs: save modes, delivery guarantees, staging and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from stowage.errors import AlreadyExists, NotFound, StowageError
from stowage.jobs.inputs import (
    TargetWarehouse,
    load,
    load_revised_reports,
    prepare_warehouse,
)
from stowage.operators.selection import latest_per_key
from stowage.operators.sets import union_with_label
from stowage.session import run_concurrently, create_small_dataframe


def write_append(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Append two batches of trips to one table, the second with its columns in reverse order.

    The first append creates the table. Columns are matched by name, and rows are not deduplicated.
    """
    warehouse = prepare_warehouse(spark, into=into)
    reloads = load(spark, data_dir, "trip_reloads")
    warehouse.write(load(spark, data_dir, "bike_trips"), "trips", "append")
    warehouse.write(reloads.select(*reversed(reloads.columns)), "trips", "append")
    return warehouse.read("trips")


def write_overwrite_table(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Run the three kinds of overwrite that replace all rows but preserve the table definition.

    These are a static overwrite, a dynamic overwrite of an unpartitioned table, and an overwrite
    with an empty DataFrame. Each is atomic: readers see either the old or the new contents.
    """
    warehouse = prepare_warehouse(spark, into=into)
    trips = load(spark, data_dir, "bike_trips")
    reloads = load(spark, data_dir, "trip_reloads")

    def seed_table(table: str) -> None:
        partition_field = "start_date" if table == "static" else None
        warehouse.write(
            trips, table, partition_field=partition_field, description="Bike rides"
        )

    run_concurrently(spark, seed_table, ("static", "dynamic_unpartitioned"))
    warehouse.copy("dynamic_unpartitioned", "static_empty")
    overwrites = {
        "static": (reloads, "STATIC"),
        "dynamic_unpartitioned": (reloads, "DYNAMIC"),
        "static_empty": (reloads.limit(0), "STATIC"),
    }
    for table, (df, overwrite_mode) in overwrites.items():
        warehouse.write(df, table, "overwrite", partition_overwrite_mode=overwrite_mode)
    return union_with_label(
        "scenario", {table: warehouse.read(table) for table in overwrites}
    )


def write_save_mode_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how save modes and create dispositions handle existing and missing target tables.

    Each write runs against a separate table. ``row_count`` is that table's row count afterwards,
    or null if the table does not exist.
    """
    warehouse = prepare_warehouse(spark)
    revisions = load_revised_reports(spark, data_dir)
    scenarios = {
        "error_if_exists": (revisions, "error", None),
        "ignore": (revisions, "ignore", None),
        "append_never_create": (revisions, "append", "CREATE_NEVER"),
        "append_empty": (revisions.limit(0), "append", None),
    }
    warehouse.write(load(spark, data_dir, "county_cases"), "cases")

    def attempt_write(case: tuple[str, str]) -> tuple:
        scenario, target = case
        df, mode, disposition = scenarios[scenario]
        table = f"{scenario}_{target}"
        if target == "existing":
            warehouse.copy("cases", table)
        try:
            version = warehouse.write(df, table, mode, create_disposition=disposition)
            outcome = "written" if version else "skipped"
        except (AlreadyExists, NotFound):
            outcome = "refused"
        return (
            scenario,
            target,
            outcome,
            warehouse.count(table) if warehouse.exists(table) else None,
        )

    outcomes = run_concurrently(
        spark, attempt_write, product(scenarios, ("existing", "missing"))
    )
    return create_small_dataframe(
        spark,
        outcomes,
        "attempt string, target string, outcome string, row_count bigint",
    )


class Delivery(NamedTuple):
    """A batch of trips to write, with its load stage name and save mode."""

    stage: str
    trips: DataFrame
    mode: str


def audit_deliveries(
    initial_trips: DataFrame,
    deliveries: Sequence[Delivery],
    on_failure: Callable[[Delivery, Exception], None],
) -> DataFrame:
    """Write the initial trips, attempt each batch in order, and return table metrics after each.

    A failed batch is reported to ``on_failure`` and the load continues. Writes are atomic, so the
    row for a failed batch shows the same metrics as the previous stage.
    """
    warehouse = prepare_warehouse(initial_trips.sparkSession)
    warehouse.write(initial_trips, "trips")
    metrics_by_stage = {}
    for delivery in deliveries:
        try:
            warehouse.write(delivery.trips, "trips", delivery.mode)
        except (StowageError, PySparkException, Py4JJavaError) as error:
            on_failure(delivery, error)
        metrics_by_stage[delivery.stage] = warehouse.read("trips").agg(
            count("*").alias("row_count"),
            count_distinct("trip_id").alias("distinct_trips"),
            F.sum("duration_sec").alias("total_seconds"),
        )
    return union_with_label("stage", metrics_by_stage)


def write_at_least_once(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Append persons with at-least-once semantics and reconcile row counts per person.

    The counts check for lost or altered rows. The weaker guarantee avoids the final rename of all
    files. ``stored_rows`` can exceed ``source_rows`` only if a task was retried.
    """
    warehouse = prepare_warehouse(spark, into=into)
    persons = load(spark, data_dir, "persons")
    warehouse.create_table("persons", persons.schema)
    warehouse.write(persons, "persons", "append", write_at_least_once=True)

    row_counts = warehouse.read("persons").groupBy(*persons.columns).count()
    target_counts = row_counts.groupBy("person_id").agg(
        count("*").alias("distinct_rows"), F.sum("count").alias("stored_rows")
    )
    source_counts = persons.groupBy("person_id").agg(count("*").alias("source_rows"))
    return source_counts.join(target_counts, "person_id", "right")


def write_staged_formats(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Load nested person records through both Parquet and ORC staging files.

    Staging files can be retained as an audit trail; here they are deleted after the load.
    """
    warehouse = prepare_warehouse(spark, into=into)
    persons = load(spark, data_dir, "persons").select(
        "person_id", "person_name", "friends"
    )

    def stage_and_load(file_format: str) -> tuple[str, DataFrame]:
        table = f"persons_via_{file_format}"
        warehouse.write(
            persons, table, write_method="indirect", intermediate_format=file_format
        )
        return file_format, warehouse.read(table, schema=persons.schema)

    return union_with_label(
        "staging_format",
        dict(run_concurrently(spark, stage_and_load, ("parquet", "orc"))),
    )


def upsert_corrected_trips(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Deduplicate trips to their latest version, then upsert a batch of corrections by trip ID.

    A correction replaces the existing row even if the trip moves to another date partition.
    Partitions with no replaced rows are not rewritten.
    """
    warehouse = prepare_warehouse(spark, into=into)
    trips, corrections = (
        latest_per_key(load(spark, data_dir, table), ["trip_id"], "loaded_at")
        for table in ("bike_trips", "trip_reloads")
    )
    warehouse.write(trips, "trips", partition_field="start_date")
    warehouse.merge(corrections, "trips", ["trip_id"])
    return warehouse.read("trips")
