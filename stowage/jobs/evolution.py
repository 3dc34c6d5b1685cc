"""Schema evolution jobs: writing sources with missing columns, new columns or different types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowage.catalog.types import SchemaSpec, with_required
from stowage.errors import ConstraintViolation, SchemaMismatch
from stowage.functions.columns import not_null
from stowage.jobs.inputs import TargetWarehouse, load, prepare_warehouse
from stowage.session import run_concurrently, create_small_dataframe

TYPED_MEMBERS = [
    {"name": "person_id", "type": "INT64", "mode": "REQUIRED"},
    {"name": "num", "type": "NUMERIC", "precision": 10, "scale": 2},
    {"name": "bignum", "type": "BIGNUMERIC", "precision": 20, "scale": 15},
    {"name": "wake_up_time", "type": "TIME"},
    {"name": "member_since", "type": "DATETIME"},
]


def write_column_subset(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Append a delivery that has the table's required columns but only some of the others.

    Feeds seldom carry every column. The appended rows are null in those that they lack, and the
    table's schema stays.
    """
    warehouse = prepare_warehouse(spark, into=into)
    trips = load(spark, data_dir, "bike_trips")
    reloads = load(spark, data_dir, "trip_reloads")
    warehouse.create_table("trips", with_required(trips.schema, "trip_id", "loaded_at"))
    subset_df = reloads.select("loaded_at", "trip_id", "start_date", "duration_sec")
    for batch_df in (trips, subset_df):
        warehouse.write(batch_df, "trips", "append")
    return warehouse.read("trips")


def write_field_addition(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Append revisions that add two columns, which are null for existing rows.

    The schema change and the new rows are committed atomically.
    """
    cases = load(spark, data_dir, "county_cases")
    return append_with_new_fields(
        cases, load(spark, data_dir, "county_revisions"), into
    )


def append_with_new_fields(
    existing_df: DataFrame, delivery: DataFrame, into: TargetWarehouse = None
) -> DataFrame:
    """Write a table, then append a batch with new columns or nested fields without a rewrite."""
    warehouse = prepare_warehouse(existing_df.sparkSession, into=into)
    warehouse.write(existing_df, "widened")
    warehouse.write(delivery, "widened", "append", allow_field_addition=True)
    return warehouse.read("widened")


def write_required_and_relaxed(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Append to a table with a NOT NULL column, with and without field relaxation.

    Returns one row per attempt with its outcome and the resulting table state. Without relaxation,
    a single null name causes the whole batch to be rejected.
    """
    warehouse = prepare_warehouse(spark, into=into)
    warehouse.create_table("members", "person_id bigint, person_name string NOT NULL")
    persons = load(spark, data_dir, "persons").select("person_id", "person_name")
    attempts = (
        ("clean", persons.filter(not_null("person_name")), False),
        ("strict", persons, False),
        ("relaxed", persons, True),
    )
    results = []
    for attempt, batch_df, allow_relaxation in attempts:
        try:
            warehouse.write(
                batch_df, "members", "append", allow_field_relaxation=allow_relaxation
            )
            accepted = True
        except ConstraintViolation:
            accepted = False
        required = not warehouse.table("members").schema["person_name"].nullable
        null_name_count = warehouse.count("members", filter=col("person_name").isNull())
        results.append(
            (attempt, accepted, required, warehouse.count("members"), null_name_count)
        )
    columns = "attempt string, accepted boolean, name_required boolean"
    return create_small_dataframe(
        spark, results, f"{columns}, row_count bigint, null_names bigint"
    )


def write_type_widening(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Load narrow decimals and time strings into typed columns, quarantining invalid rows.

    One malformed time would fail the whole write, so invalid rows are written unchanged to
    ``rejected_members`` for correction. Valid rows are written to ``members``.
    """
    warehouse = prepare_warehouse(spark, into=into)
    members = warehouse.create_table("members", TYPED_MEMBERS)
    valid_df, rejected_df = warehouse.screen(
        load(spark, data_dir, "persons"), "members"
    )
    warehouse.write(rejected_df, "rejected_members")
    warehouse.write(valid_df.select(*members.schema.names), "members", "append")
    return warehouse.read("members")


def check_schema_compatibility(
    schema: SchemaSpec, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Append each source to its own empty table with ``schema`` and report any schema mismatch."""
    spark = next(iter(sources.values())).sparkSession
    warehouse = prepare_warehouse(spark)

    def try_append(source_name: str) -> tuple:
        warehouse.create_table(source_name, schema)
        column = reason = None
        try:
            warehouse.write(sources[source_name], source_name, "append")
        except SchemaMismatch as mismatch:
            column, reason = mismatch.column, str(mismatch)
        return source_name, reason is None, column, reason, warehouse.count(source_name)

    result_schema = "attempt string, accepted boolean, column_name string, reason string, row_count long"
    return create_small_dataframe(
        spark, run_concurrently(spark, try_append, sources), result_schema
    )
