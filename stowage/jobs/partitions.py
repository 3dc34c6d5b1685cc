"""Jobs for partitioned and clustered tables: creation, pruning and partition expiration."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stowage.catalog.partitioning import PARTITION_DATE, PARTITION_TIME
from stowage.functions.temporal import utc_timestamp_literal, utc_date
from stowage.jobs.inputs import TargetWarehouse, load, prepare_warehouse
from stowage.operators.sets import union_with_label
from stowage.session import run_concurrently, create_small_dataframe

BY_BILLING_RUN = {
    "partition_field": "billing_run",
    "partition_range_start": 1,
    "partition_range_end": 100,
    "partition_range_interval": 10,
}
THIRTY_DAY_RETENTION = {
    "partition_field": "start_date",
    "partition_expiration_ms": 30 * 24 * 60 * 60 * 1000,
}
RUN_DATES = "2024-01-01,2024-01-20,2024-02-10"
RETENTION_CHECK_TIME = datetime(2024, 2, 1, tzinfo=timezone.utc)


def write_time_partitioned(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Write trips to hourly, daily, monthly and yearly partitioned tables and list the partitions.

    Partition sizes show which granularity suits the data. Boundaries are in UTC, and trips with a
    null start time go to the ``__NULL__`` partition.
    """
    warehouse = prepare_warehouse(spark, into=into)
    trips = load(spark, data_dir, "bike_trips")
    first_start = F.min("start_date").alias("first_start")
    last_start = F.max("start_date").alias("last_start")

    def write_and_list_partitions(granularity: str) -> tuple[str, DataFrame]:
        table = f"trips_by_{granularity.lower()}"
        warehouse.write(
            trips, table, partition_field="start_date", partition_type=granularity
        )
        return granularity, warehouse.partitions(table, first_start, last_start)

    granularities = ("HOUR", "DAY", "MONTH", "YEAR")
    return union_with_label(
        "partition_type",
        dict(run_concurrently(spark, write_and_list_partitions, granularities)),
    )


def write_range_partitioned(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Write trips range-partitioned by ``billing_run`` in intervals of 10 and list the partitions.

    Bucket 0 holds out-of-range runs and bucket -1 holds unbilled trips.
    """
    warehouse = prepare_warehouse(spark, into=into)
    warehouse.write(load(spark, data_dir, "bike_trips"), "trips", **BY_BILLING_RUN)
    partition_stats = warehouse.partitions(
        "trips",
        F.min("billing_run").alias("least_run"),
        F.max("billing_run").alias("greatest_run"),
    )
    bucket = col("partition_id").cast("long").alias("bucket")
    return partition_stats.select(bucket, "row_count", "least_run", "greatest_run")


def write_partitioned_clustered(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Write a day-partitioned, clustered table that requires a partition filter and read one week.

    Requiring the filter prevents accidental full table scans. Trips are sorted by station within
    each partition, so a station filter also skips row groups.
    """
    warehouse = prepare_warehouse(spark, into=into)
    warehouse.write(
        load(spark, data_dir, "bike_trips"),
        "trips",
        partition_field="start_date",
        clustered_fields=["start_station_id"],
        partition_require_filter=True,
    )
    start = col("start_date")
    week_filter = (start >= utc_timestamp_literal("2024-01-01")) & (
        start < utc_timestamp_literal("2024-01-08")
    )
    return warehouse.read("trips", filter=week_filter)


def read_ingestion_partitions(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Read one daily and one hourly ingestion-time partition by filtering on pseudocolumns.

    Late-arriving rows are partitioned by ingestion time rather than trip start time, so each
    partition contains exactly the rows loaded during its period.
    """
    warehouse = prepare_warehouse(spark, into=into)
    # Backfills set the ingestion time explicitly; otherwise it defaults to the current time.
    trips = load(spark, data_dir, "bike_trips").withColumn(
        PARTITION_TIME, col("loaded_at")
    )
    filters = {
        "DAY": f"{PARTITION_DATE} = DATE '2024-01-05'",
        "HOUR": f"{PARTITION_TIME} = TIMESTAMP '2024-01-05 18:00:00Z'",
    }

    def write_and_read_partition(granularity: str) -> tuple[str, DataFrame]:
        table = f"trips_by_{granularity.lower()}"
        warehouse.write(trips, table, partition_type=granularity)
        partition_date = (
            col(PARTITION_DATE) if granularity == "DAY" else lit(None).cast("date")
        )
        return granularity, warehouse.read(table, filter=filters[granularity]).select(
            "trip_id",
            "start_date",
            col(PARTITION_TIME).alias("partition_time"),
            partition_date.alias("partition_date"),
        )

    return union_with_label(
        "partition_type",
        dict(run_concurrently(spark, write_and_read_partition, filters)),
    )


def join_pruned_partitions(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Count station and total trips on each station's installation date, using partition pruning.

    Trips are aggregated before the join to avoid fan-out when stations share an installation date.
    """
    warehouse = prepare_warehouse(spark, into=into)
    warehouse.write(
        load(spark, data_dir, "bike_trips"), "trips", partition_field="start_date"
    )
    stations = load(spark, data_dir, "bike_stations").select(
        "station_id", "installation_date"
    )
    trips = warehouse.read("trips", partitions_of=stations.select("installation_date"))

    station_counts = trips.groupBy(
        col("start_station_id").alias("station_id"),
        utc_date("start_date").alias("installation_date"),
    ).agg(count("*").alias("own_trips"))
    daily_totals = station_counts.groupBy("installation_date").agg(
        F.sum("own_trips").alias("day_trips")
    )
    return (
        stations.join(daily_totals, "installation_date")
        .join(station_counts, ["station_id", "installation_date"], "left")
        .fillna(0, "own_trips")
    )


def join_pruned_clusters(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2023, 12, 1),
    into: TargetWarehouse = None,
) -> DataFrame:
    """Summarize usage of stations installed on or after ``since``, using row group pruning.

    Trips are clustered by station, and the selected station IDs are pushed down as a scan filter.
    """
    warehouse = prepare_warehouse(spark, into=into)
    trips = load(spark, data_dir, "bike_trips")
    warehouse.write(trips, "trips", clustered_fields=["start_station_id"])
    stations = load(spark, data_dir, "bike_stations").filter(
        col("installation_date") >= since
    )
    station_ids = stations.select(col("station_id").alias("start_station_id"))
    usage = (
        warehouse.read("trips", matching=station_ids)
        .groupBy(col("start_station_id").alias("station_id"))
        .agg(count("*").alias("trips"), F.min("start_date").alias("first_start"))
    )
    return stations.select("station_id", "installation_date").join(usage, "station_id")


def partition_expiration(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RETENTION_CHECK_TIME,
    into: TargetWarehouse = None,
) -> DataFrame:
    """Apply 30-day retention as of ``now`` and return daily totals for the remaining trips.

    A whole partition expires 30 days after the start of its day. Trips with a null start time never
    expire.
    """
    warehouse = prepare_warehouse(spark, into=into)
    trips = load(spark, data_dir, "bike_trips")
    warehouse.write(trips, "trips", **THIRTY_DAY_RETENTION)
    warehouse.expire_partitions("trips", _epoch_ms(now))
    return (
        warehouse.read("trips", present_time_millis=_epoch_ms(now))
        .groupBy(utc_date("start_date").alias("start_day"))
        .agg(
            count("*").alias("row_count"), F.sum("duration_sec").alias("total_seconds")
        )
    )


def rolling_retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    run_dates: str = RUN_DATES,
    into: TargetWarehouse = None,
) -> DataFrame:
    """Run incremental loads into a table with 30-day retention and return metrics for each run.

    Each run uses its date as the current time, appends pending trips loaded before it (all pending
    trips on the last run), and deletes expired data. ``rows_before`` shows that reads exclude
    expired partitions automatically, and ``stored_rows`` shows that cleanup removes their files.
    """
    warehouse = prepare_warehouse(spark, into=into)
    pending_df = load(spark, data_dir, "bike_trips")
    warehouse.create_table("trips", pending_df.schema, **THIRTY_DAY_RETENTION)
    sorted_dates = sorted(run_dates.split(","))
    results = []
    for run_date in sorted_dates:
        in_batch = (col("loaded_at") < utc_timestamp_literal(run_date)) | lit(
            run_date == sorted_dates[-1]
        )
        batch_df = pending_df.filter(in_batch)
        pending_df = pending_df.filter(~in_batch)
        now_ms = _epoch_ms(datetime.fromisoformat(run_date))

        rows_before = warehouse.count("trips", present_time_millis=now_ms)
        appended_rows = warehouse.write(batch_df, "trips", "append").event.row_count
        unexpired_df = warehouse.read("trips", present_time_millis=now_ms)
        rows_after, oldest_day = unexpired_df.agg(
            count("*"), F.min(utc_date("start_date"))
        ).first()
        freed_bytes = warehouse.free_expired("trips", now_ms)
        stored_rows = warehouse.footprint("trips").row_count
        results.append(
            (
                date.fromisoformat(run_date),
                rows_before,
                appended_rows,
                rows_after,
                oldest_day,
                stored_rows,
                freed_bytes,
            )
        )
    result_schema = """run_date date, rows_before bigint, offered_rows bigint, rows_after bigint,
                 oldest_day date, stored_rows bigint, freed_bytes bigint"""
    return create_small_dataframe(spark, results, result_schema)


def _epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    return round(dt.replace(tzinfo=dt.tzinfo or timezone.utc).timestamp() * 1000)
