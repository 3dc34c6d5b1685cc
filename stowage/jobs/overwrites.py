"""Jobs that atomically overwrite selected partitions without rewriting the rest of the table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stowage.catalog.partitioning import PARTITION_DATE, PARTITION_TIME
from stowage.functions.columns import not_null
from stowage.functions.temporal import timestamp_ntz_literal, utc_date
from stowage.jobs.inputs import (
    TargetWarehouse,
    load,
    load_revised_reports,
    prepare_warehouse,
)
from stowage.jobs.partitions import BY_BILLING_RUN
from stowage.warehouse import Warehouse


def overwrite_dynamic_hour(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Overwrite the hourly partitions present in a new batch of trips.

    Other hours of the same day are preserved, as are existing trips with a null start time.
    """
    partition_options = {"partition_field": "start_date", "partition_type": "HOUR"}
    return _restate_trips(
        prepare_warehouse(spark, into=into), data_dir, partition_options
    )


def overwrite_dynamic_day(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Overwrite the daily partitions present in a new batch of trips.

    A partition with at least one incoming trip is fully replaced, which removes voided trips.
    Existing trips with a null start time are preserved.
    """
    partition_options = {"partition_field": "start_date", "partition_type": "DAY"}
    return _restate_trips(
        prepare_warehouse(spark, into=into), data_dir, partition_options
    )


def overwrite_dynamic_range(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Overwrite the ``billing_run`` range partitions present in a new batch of trips.

    Out-of-range runs share one partition and unbilled trips share another. Each is fully replaced
    if the batch contains a row for it.
    """
    return _restate_trips(prepare_warehouse(spark, into=into), data_dir, BY_BILLING_RUN)


def _restate_trips(
    warehouse: Warehouse, data_dir: str, partition_options: dict
) -> DataFrame:
    """Write trips, then apply reloads as a dynamic overwrite that inherits the partitioning."""
    warehouse.write(
        load(warehouse.spark, data_dir, "bike_trips"), "trips", **partition_options
    )
    reloads = load(warehouse.spark, data_dir, "trip_reloads")
    warehouse.write(reloads, "trips", "overwrite", partition_overwrite_mode="DYNAMIC")
    return warehouse.read("trips")


def overwrite_dynamic_month(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Overwrite the monthly partitions present in the revised county reports.

    This also removes those months' reports for counties missing from the revision. Existing reports
    with a null date are preserved.
    """
    warehouse = prepare_warehouse(spark, into=into)
    cases = load(spark, data_dir, "county_cases")
    revisions = load_revised_reports(spark, data_dir)
    warehouse.write(
        cases, "cases", partition_field="report_date", partition_type="MONTH"
    )
    warehouse.write(revisions, "cases", "overwrite", partition_overwrite_mode="DYNAMIC")
    return warehouse.read("cases")


def incremental_daily_summary(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Incrementally refresh a daily per-station summary, recomputing only the restated days.

    The refresh reads only the new batch, so its cost does not grow with the table's history.
    """
    warehouse = prepare_warehouse(spark, into=into)
    summarize_days(
        warehouse, load(spark, data_dir, "bike_trips"), "summary", restated=False
    )
    summarize_days(
        warehouse, load(spark, data_dir, "trip_reloads"), "summary", restated=True
    )
    return warehouse.read("summary")


def summarize_days(
    warehouse: Warehouse, trips: DataFrame, table: str, restated: bool
) -> None:
    """Overwrite the summary partitions for the days in ``trips``, creating the table if needed."""
    summary = (
        trips.filter(not_null("start_date"))
        .groupBy(utc_date("start_date").alias("start_day"), "start_station_id")
        .agg(count("*").alias("trips"), F.sum("duration_sec").alias("total_seconds"))
        .withColumn("restated", lit(restated))
    )
    warehouse.write(
        summary,
        table,
        "overwrite",
        partition_field="start_day",
        partition_overwrite_mode="DYNAMIC",
    )


def overwrite_dynamic_year_in_place(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Purge closed orders from recent yearly partitions by overwriting the table in place.

    The read is pinned to the version before the overwrite. A partition with no open orders is not
    overwritten, so it keeps all its rows.
    """
    warehouse = prepare_warehouse(spark, into=into)
    orders = load(spark, data_dir, "orders")
    warehouse.write(
        orders, "orders", partition_field="o_orderdate", partition_type="YEAR"
    )
    recent_orders = warehouse.read(
        "orders", filter=col("o_orderdate") >= timestamp_ntz_literal("2000-01-01")
    )
    open_orders = recent_orders.filter(col("o_orderstatus").isin("O", "P"))
    warehouse.write(
        open_orders, "orders", "overwrite", partition_overwrite_mode="DYNAMIC"
    )
    return warehouse.read("orders")


def overwrite_single_partition(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2021, 2, 15),
    into: TargetWarehouse = None,
) -> DataFrame:
    """Overwrite one daily partition of county reports with its revisions, even if there are none.

    Specifying the partition is safer than a dynamic overwrite: rows for other days fail the write.
    """
    warehouse = prepare_warehouse(spark, into=into)
    warehouse.write(
        load(spark, data_dir, "county_cases"), "cases", partition_field="report_date"
    )
    revisions = load_revised_reports(spark, data_dir).filter(col("report_date") == day)
    warehouse.write(revisions, "cases", "overwrite", date_partition=f"{day:%Y%m%d}")
    return warehouse.read("cases")


def overwrite_ingestion_partition(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 1, 5),
    into: TargetWarehouse = None,
) -> DataFrame:
    """Deduplicate one daily partition after retried loads and return row counts per partition.

    The table is partitioned by ingestion time, so only that day's partition is read and rewritten.
    """
    warehouse = prepare_warehouse(spark, into=into)
    trips = load(spark, data_dir, "bike_trips").withColumn(
        PARTITION_TIME, col("loaded_at")
    )
    warehouse.write(trips, "trips", partition_type="DAY")
    deduplicated_df = warehouse.read(
        "trips", filter=col(PARTITION_DATE) == day
    ).distinct()
    warehouse.write(
        deduplicated_df, "trips", "overwrite", date_partition=f"{day:%Y%m%d}"
    )
    return warehouse.partitions("trips")
