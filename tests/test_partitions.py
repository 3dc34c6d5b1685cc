"""Tests for partitioning, clustering, overwrite, pruning, expiration, merge and compaction."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, TimestampType

from stowage import Warehouse, with_descriptions
from stowage.catalog.partitioning import RangePartitioning, TimePartitioning
from stowage.errors import InvalidOption, OperationNotAllowed, ConstraintViolation
from stowage.jobs import partitions as partition_jobs
from stowage.jobs import queries as query_jobs
from stowage.plans.inspection import items
from stowage.session import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    collect_column,
    get_input_files,
    get_physical_plan,
    collect_rows,
    parse_utc,
)

DYNAMIC = {"mode": "overwrite", "partition_overwrite_mode": "dynamic"}
RANGE_PARTITION_OPTIONS = {
    "partition_field": "at",
    "partition_range_start": 1,
    "partition_range_end": 100,
    "partition_range_interval": 10,
}
DAY_MS = 86_400_000


def make_temporal_df(spark, times_by_id: dict, data_type: str = "timestamp"):
    """Build a DataFrame of ``id`` and ``at``, casting the time strings to ``data_type``."""
    raw_df = create_small_dataframe(spark, times_by_id.items(), "id long, at string")
    return raw_df.withColumn("at", col("at").cast(data_type))


def ids(warehouse, **options):
    return collect_column(warehouse.read("t", **options), "id")


def get_input_dirs(df):
    return {path.parent for path in get_input_files(df)}


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        ("HOUR", {"1969123123": 1, "2024013123": 1, "2024020100": 2}),
        ("DAY", {"19691231": 1, "20240131": 1, "20240201": 2}),
        ("MONTH", {"196912": 1, "202401": 1, "202402": 2}),
        ("YEAR", {"1969": 1, "2024": 3}),
    ],
)
@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_time_partition_includes_start_and_excludes_end(
    spark, warehouse, kind, period, expected
):
    times = [
        "1969-12-31 23:59:59.999999",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        None,
    ]
    df = make_temporal_df(spark, dict(enumerate([*times, "2024-02-01 00:59:59"])), kind)
    table = warehouse.write(df, "t", partition_field="at", partition_type=period)
    assert table.partitioning == TimePartitioning("at", period)
    assert dict(warehouse.partitions("t").collect()) == expected | {"__NULL__": 1}
    assert_rows_equal(warehouse.read("t"), df)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(values=st.lists(st.integers(-(10**17), 10**17), min_size=1, max_size=50))
def test_partition_assignment_is_consistent_with_pruning(spark, values):
    specs = [
        TimePartitioning("at", period) for period in ("HOUR", "DAY", "MONTH", "YEAR")
    ]
    id_exprs = [spec.number(timestamp_micros("v"), TimestampType()) for spec in specs]
    specs.append(RangePartitioning("v", -(10**16) - 3, 10**16, 7))
    id_exprs.append(specs[-1].number(col("v"), LongType()))
    assignments = (
        create_small_dataframe(spark, zip(values), "v long")
        .select("v", array(*id_exprs))
        .collect()
    )
    for index, spec in enumerate(specs):
        all_partition_ids = {partition_ids[index] for _, partition_ids in assignments}
        for value, partition_ids in assignments:
            assert spec.holding(all_partition_ids, value, value) == {
                partition_ids[index]
            }


@pytest.mark.parametrize(
    "options",
    [
        {"partition_field": "missing"},
        {"partition_field": "id"},
        {"partition_field": "at", "partition_type": "HOUR"},
        {"partition_field": "id", "partition_range_start": 1},
        {**RANGE_PARTITION_OPTIONS, "partition_field": "at"},
        {**RANGE_PARTITION_OPTIONS, "partition_field": "id", "partition_range_end": 1},
        {
            **RANGE_PARTITION_OPTIONS,
            "partition_field": "id",
            "partition_expiration_ms": 1,
        },
        {"partition_require_filter": True},
        {"clustered_fields": "missing"},
    ],
    ids=str,
)
def test_rejects_invalid_layout_options(warehouse, options):
    with pytest.raises(InvalidOption):
        warehouse.create_table("t", "id long, at date", **options)


def test_append_options_must_match_existing_layout(spark, warehouse):
    df = make_temporal_df(spark, {1: "2024-01-01"})
    assert warehouse.write(df, "t", partition_field="at").partitioning.period == "DAY"
    warehouse.write(df, "t", "append", partition_field="AT", partition_type="DAY")
    conflicts = (
        {"partition_type": "YEAR"},
        {"partition_field": "id"},
        {"clustered_fields": "id"},
    )
    for options in conflicts:
        with pytest.raises(InvalidOption):
            warehouse.write(df, "t", "append", **options)


@pytest.mark.parametrize(
    ("kind", "period", "survivors"),
    [
        ("timestamp", "HOUR", [2, 3, 4, 5]),
        ("timestamp_ntz", "HOUR", [2, 3, 4, 5]),
        ("timestamp", "DAY", [3, 4, 5]),
        ("date", "DAY", [3, 4, 5]),
        ("date", "MONTH", [4, 5]),
        ("timestamp_ntz", "YEAR", [5]),
    ],
)
def test_dynamic_overwrite_replaces_matching_periods(
    spark, warehouse, kind, period, survivors
):
    existing = {
        0: None,
        1: "2023-09-28 10:30:00",
        2: "2023-09-28 01:00:00",
        3: "2023-09-29 10:15:00",
        4: "2023-10-28 10:15:00",
        5: "2022-09-28 10:15:00",
    }
    warehouse.write(
        make_temporal_df(spark, existing, kind),
        "t",
        partition_field="at",
        partition_type=period,
    )
    old_files = get_input_files(warehouse.read("t"))
    incoming_df = make_temporal_df(
        spark, {10: "2023-09-28 10:15:00", 11: "2030-01-01", 12: None}, kind
    )
    warehouse.write(incoming_df, "t", **DYNAMIC)

    assert ids(warehouse) == [0, *survivors, 10, 11, 12]
    assert warehouse.count("t") == len(survivors) + 4
    assert len(old_files & get_input_files(warehouse.read("t"))) == len(survivors) + 1
    warehouse.write(incoming_df.limit(0), "t", **DYNAMIC)
    assert ids(warehouse) == [0, *survivors, 10, 11, 12]


@pytest.mark.parametrize(
    ("stored", "delivery", "survivors"),
    [
        ([1, 8, 21, 83], [4, 20, 85, 90], [21]),
        ([1, 2, 150], [4, -10], []),
        ([1, 2, -1], [4, 105], []),
        ([1, 11, 99, 100], [-1, 5], [11, 99]),
        ([None, 11], [None, 5], [11]),
        ([None, -(2**63), 2**63 - 1], [50], [None, -(2**63), 2**63 - 1]),
    ],
)
def test_dynamic_overwrite_replaces_matching_ranges(
    spark, warehouse, stored, delivery, survivors
):
    def make_rows(values, age):
        return [(value, age) for value in values]

    warehouse.write(
        create_small_dataframe(spark, make_rows(stored, "old"), "at long, age string"),
        "t",
        **RANGE_PARTITION_OPTIONS,
    )
    warehouse.write(
        create_small_dataframe(spark, make_rows(delivery, "new"), "at int, age string"),
        "t",
        **DYNAMIC,
    )
    assert_rows_equal(
        warehouse.read("t"), make_rows(survivors, "old") + make_rows(delivery, "new")
    )


def test_named_partition_overwrite_validates_rows_and_accepts_empty_input(
    spark, warehouse
):
    existing_df = make_temporal_df(
        spark, {1: "2020-07-01", 2: "2020-07-02", 3: None}, "date"
    )
    warehouse.write(existing_df, "t", partition_field="at")
    options = {"mode": "overwrite", "date_partition": "20200701"}
    warehouse.write(make_temporal_df(spark, {4: "2020-07-01"}, "date"), "t", **options)
    assert ids(warehouse) == [2, 3, 4]
    for mismatched_date in ("2020-07-02", None):
        with pytest.raises(ConstraintViolation, match="outside the named partition"):
            warehouse.write(
                make_temporal_df(spark, {5: "2020-07-01", 6: mismatched_date}, "date"),
                "t",
                **options,
            )
    warehouse.write(existing_df.limit(0), "t", **options)
    assert ids(warehouse) == [2, 3]


@pytest.mark.parametrize(
    ("period", "name", "wrong_names"),
    [
        ("HOUR", "1970010205", ["19700102", "1970010224"]),
        ("DAY", "19700130", ["197001", "19700230", "1970-1-1"]),
        ("MONTH", "197206", ["19720601", "197213"]),
        ("YEAR", "1999", ["199901", "99", "year"]),
    ],
)
def test_partition_name_must_match_granularity(period, name, wrong_names):
    spec = TimePartitioning("at", period)
    assert spec.number_named(name) == 29
    for wrong_name in wrong_names:
        with pytest.raises(InvalidOption, match="YYYY"):
            spec.number_named(wrong_name)


@pytest.fixture(scope="module")
def ten_days(spark, tmp_path_factory):
    """Return a warehouse with two partitioned tables, each including one row with a null ``at``.

    Table ``t`` has one row at noon per day for January 1-10; ``r`` has the integers -5 to 105.
    """
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("ten-days")), dataset="shop"
    )
    times_by_id = {day: f"2024-01-{day:02d} 12:00:00" for day in range(1, 11)} | {
        0: None
    }
    warehouse.write(make_temporal_df(spark, times_by_id), "t", partition_field="at")
    warehouse.write(
        create_small_dataframe(spark, zip([None, *range(-5, 106)]), "at long"),
        "r",
        **RANGE_PARTITION_OPTIONS,
    )
    return warehouse


@pytest.mark.parametrize(
    ("table", "condition", "partitions"),
    [
        ("t", "at >= '2024-01-03' AND at < '2024-01-05'", 2),
        ("t", "at BETWEEN '2024-01-03' AND '2024-01-05'", 3),
        ("t", "'2024-01-03' > at", 2),
        ("t", "at > '2024-01-08 23:59:59.999999'", 2),
        ("t", "at = TIMESTAMP '2024-01-03 12:00:00' + INTERVAL 1 DAY", 1),
        ("t", "to_date(at) = DATE '2024-01-05'", 1),
        (
            "t",
            "at IN (TIMESTAMP '2024-01-01 12:00:00', NULL, TIMESTAMP '2024-01-09 12:00:00')",
            2,
        ),
        ("t", "at IS NULL OR at < '2024-01-02'", 2),
        ("t", "at IS NOT NULL", 10),
        ("t", "NOT (at < '2024-01-10')", 1),
        ("t", "at < '2024-01-02' OR id = 7", 11),
        ("t", "at < '2024-01-03' AND id > 1", 2),
        ("t", "NOT (at <=> TIMESTAMP '2024-01-01 12:00:00')", 11),
        ("t", "coalesce(at, TIMESTAMP '2024-01-01') < '2024-01-02'", 11),
        ("t", "at > '2031-01-01'", 0),
        ("r", "at = 15", 1),
        ("r", "at >= 11 AND at <= 30", 3),
        ("r", "at > 90", 2),
        ("r", "at < 1", 1),
        ("r", "at IS NULL", 1),
        ("r", "at IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)", 2),
    ],
)
def test_filter_prunes_partitions_and_keeps_matching_rows(
    ten_days, table, condition, partitions
):
    pruned_df = ten_days.read(table, filter=condition)
    assert len(get_input_dirs(pruned_df)) == partitions
    assert_rows_equal(pruned_df, ten_days.read(table).filter(condition))


@pytest.mark.parametrize(
    ("query", "found", "partitions"),
    [
        ("SELECT id FROM t WHERE at >= '2024-01-09'", [9, 10], 2),
        (
            "SELECT id FROM (SELECT id, at AS seen FROM t) WHERE seen < '2024-01-02'",
            [1],
            1,
        ),
        (
            "SELECT a.id FROM t a JOIN t b USING (at) WHERE a.at < '2024-01-03'",
            [1, 2],
            2,
        ),
        (
            "SELECT id FROM t WHERE at IS NULL UNION SELECT id FROM t WHERE at > '2031-1-1'",
            [0],
            1,
        ),
        (
            "SELECT id FROM t WHERE at < '2024-01-02' UNION SELECT max(id) FROM t",
            [1, 10],
            11,
        ),
        (
            "SELECT id FROM (SELECT * FROM t ORDER BY id LIMIT 3) WHERE at > '2024-01-02'",
            [2],
            11,
        ),
        ("SELECT id FROM t WHERE false", [], 0),
    ],
)
def test_query_lists_only_required_partitions(ten_days, query, found, partitions):
    result_df = ten_days.sql(query)
    assert (collect_column(result_df, "id"), len(get_input_dirs(result_df))) == (
        found,
        partitions,
    )


def test_outer_filter_does_not_prune_subquery_partitions(ten_days):
    query = (
        "SELECT id FROM t WHERE at < '2024-01-03' AND id = (SELECT count(*) - 9 FROM t)"
    )
    assert collect_column(ten_days.sql(query), "id") == [2]


def test_required_partition_filter_applies_to_views_and_queries(spark, warehouse):
    df = make_temporal_df(spark, {1: "2024-01-01", 2: "2024-01-02"})
    warehouse.write(df, "t", partition_field="at", partition_require_filter=True)
    warehouse.create_view("v", "SELECT id, at AS seen FROM t")
    for query in (
        "TABLE v",
        "SELECT * FROM t WHERE at > '2024-01-01' UNION ALL TABLE t",
    ):
        with pytest.raises(OperationNotAllowed, match="condition on at"):
            warehouse.sql(query)
    filtered_df = warehouse.read("v", views_enabled=True, filter="seen >= '2024-01-02'")
    assert (collect_column(filtered_df, "id"), len(get_input_dirs(filtered_df))) == (
        [2],
        1,
    )


def test_spark_prunes_daily_date_partitions_with_downstream_filter(spark, warehouse):
    df = make_temporal_df(spark, {1: "2024-01-01", 2: "2024-01-02", 3: None}, "date")
    warehouse.write(with_descriptions(df, {"at": "The day"}), "t", partition_field="at")
    tuesdays_df = warehouse.read("t").filter("weekday(at) = 1")
    assert re.search(
        r"PartitionFilters: \[.*\(weekday\(", get_physical_plan(tuesdays_df)
    )
    assert collect_column(tuesdays_df, "id") == [2]
    assert tuesdays_df.schema["at"].metadata["description"] == "The day"


@pytest.mark.parametrize("count", [10, 1_001, 100_000])
def test_matching_prunes_partitions_for_any_key_count(spark, ten_days, count):
    keys_df = create_small_dataframe(spark, zip([15, 15, None]), "at long")
    matched_df = ten_days.read(
        "r", matching=keys_df.union(spark.range(105, 104 + count))
    )
    assert (collect_column(matched_df, "at"), len(get_input_dirs(matched_df))) == (
        [15, 105],
        2,
    )

    noon_micros = (
        unix_micros(lit(parse_utc("2024-01-02 12:00:00")))
        + col("id") % 2 * 7_000 * DAY_MS
    )
    times_df = spark.range(count).select(
        timestamp_micros(noon_micros + expr("id div 2")).alias("at")
    )
    matched_df = ten_days.read("t", matching=times_df)
    assert (collect_column(matched_df, "id"), len(get_input_dirs(matched_df))) == (
        [2, 9],
        2,
    )


def test_matching_accepts_string_keys_and_empty_input(spark, ten_days):
    keys_df = spark.range(8, 200).select(col("id").cast("string").alias("at"))
    assert collect_column(ten_days.read("r", matching=keys_df), "at") == list(
        range(8, 106)
    )
    assert ten_days.count("r", matching=keys_df.limit(0)) == 0


def test_selective_join_skips_most_clustered_rows(
    spark, warehouse, data_root, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.shuffle.partitions", 80)
    usage_df = partition_jobs.join_pruned_clusters(
        spark, str(data_root / "sf0.01"), into=warehouse
    )
    settings("spark.sql.adaptive.enabled", False)
    assert (usage_df := usage_df.select("*")).collect()
    scans = items(usage_df._jdf.queryExecution().executedPlan().collectLeaves())
    rows_scanned = max(scan.metrics().apply("numOutputRows").value() for scan in scans)
    assert rows_scanned < warehouse.count("trips") / 2


def test_spark_prunes_by_partition_start_in_filters_and_joins(
    spark, ten_days, tmp_path
):
    assert ten_days.read("t").columns == ["id", "at"]
    df = ten_days.read("t", with_partition_start=True)
    fridays_df = df.filter("weekday(_PARTITIONSTART) = 4")
    assert re.search(r"PartitionFilters: \[.*weekday", get_physical_plan(fridays_df))
    assert collect_column(fridays_df, "id") == [5]

    make_temporal_df(spark, {1: "2024-01-03", 2: "2024-01-04"}).write.parquet(
        str(tmp_path / "days")
    )
    days_df = (
        spark.read.parquet(str(tmp_path / "days"))
        .toDF("n", "_PARTITIONSTART")
        .filter("n = 1")
    )
    joined_df = df.join(days_df, "_PARTITIONSTART")
    assert re.search(
        r"PartitionFilters: \[.*dynamicpruning", get_physical_plan(joined_df)
    )
    assert collect_column(joined_df, "id") == [3]
    sql_df = ten_days.sql("SELECT at FROM r WHERE _PARTITIONSTART = 11")
    assert collect_column(sql_df, "at") == list(range(11, 21))


def test_partition_start_filter_is_pushed_down_through_view(spark, data_root):
    weeks_df = query_jobs.query_pruned_partitions(spark, str(data_root / "sf0.001"))
    assert re.search(
        r"PartitionFilters: \[.*_partition.*2023-12-25", get_physical_plan(weeks_df)
    )


def test_required_partition_filter_rejects_inferred_and_non_pruning_predicates(
    spark, warehouse
):
    df = make_temporal_df(spark, {1: "2024-01-01", 2: "2024-01-02", 3: None})
    warehouse.write(df, "t", partition_field="at", partition_require_filter=True)
    for rejected_query in (
        "SELECT * FROM t a JOIN t b USING (at)",
        "SELECT * FROM t WHERE at >= '2024-01-02' OR id > 0",
        "SELECT * FROM t WHERE unix_seconds(at) > id",
        "SELECT count(id) FROM t",
    ):
        with pytest.raises(OperationNotAllowed, match="condition on at"):
            warehouse.sql(rejected_query)
    for allowed_query, expected_count in (
        ("SELECT count(*) FROM t", 3),
        ("SELECT count(id) FROM t WHERE at IS NOT NULL", 2),
        (
            "SELECT count(id) FROM t WHERE at IS NULL OR at >= '2024-01-02' AND id > 0",
            2,
        ),
        ("SELECT count(*) FROM t a JOIN t b USING (at) WHERE a.at < '2024-01-02'", 1),
    ):
        assert_rows_equal(warehouse.sql(allowed_query), [(expected_count,)])


def test_partitions_of_selects_partitions_by_dataframe_values(spark, ten_days):
    days_df = make_temporal_df(
        spark, {1: "2024-01-02", 2: "2024-01-02", 3: "1999-01-01", 4: None}, "date"
    )
    assert ids(ten_days, partitions_of=days_df.select("at")) == [2]


def test_partitions_of_expands_date_to_hourly_partitions(spark, warehouse):
    times_by_id = {
        1: "2024-01-01 23:00:00",
        2: "2024-01-02 00:00:00",
        3: "2024-01-02 23:59:00",
    }
    warehouse.write(
        make_temporal_df(spark, times_by_id),
        "t",
        partition_field="at",
        partition_type="HOUR",
    )
    assert ids(warehouse, partitions_of=spark.sql("SELECT DATE '2024-01-02'")) == [2, 3]


def test_required_partition_filter_applies_to_reads_but_not_counts(spark, warehouse):
    df = make_temporal_df(spark, {1: "2024-01-01", 2: "2024-01-02"})
    warehouse.write(df, "t", partition_field="at", partition_require_filter=True)
    for condition in (None, "id = 1"):
        with pytest.raises(OperationNotAllowed, match="filter"):
            warehouse.read("t", filter=condition)
    assert ids(warehouse, filter=col("at") > "2024-01-01") == [2]
    assert warehouse.count("t") == 2


def test_ingestion_time_defaults_to_now_unless_specified(spark, warehouse):
    today = datetime.now(timezone.utc).date()
    warehouse.write(spark.range(1), "t", partition_type="DAY")
    backfill_df = make_temporal_df(spark, {1: "2024-01-05 23:59:59"}).toDF(
        "id", "_PARTITIONTIME"
    )
    warehouse.write(backfill_df, "t", "append")
    warehouse.write(spark.range(2, 3), "t", "append", date_partition="20240106")

    current_row, *backfilled_rows = collect_rows(warehouse.read("t"))
    assert today <= current_row[2] <= datetime.now(timezone.utc).date()
    assert backfilled_rows == [
        (1, parse_utc("2024-01-05"), date(2024, 1, 5)),
        (2, parse_utc("2024-01-06"), date(2024, 1, 6)),
    ]
    one_day_df = warehouse.read("t", filter="_PARTITIONDATE = '2024-01-05'")
    assert (collect_column(one_day_df, "id"), len(get_input_dirs(one_day_df))) == (
        [1],
        1,
    )


def test_backfill_accepts_partition_date_without_time(spark, warehouse):
    backfill_df = spark.sql("SELECT 1 AS id, DATE '2020-01-02' AS _PARTITIONDATE")
    warehouse.write(backfill_df, "t", partition_type="DAY")
    assert_rows_equal(warehouse.partitions("t"), [("20200102", 1)])


def test_hourly_ingestion_table_has_no_partition_date(spark, warehouse):
    warehouse.write(spark.range(1), "t", partition_type="HOUR")
    assert warehouse.read("t").columns == ["id", "_PARTITIONTIME"]


def test_expiration_drops_whole_partitions_and_is_idempotent(spark, warehouse):
    df = make_temporal_df(spark, {0: None, 1: "2024-01-02 23:59:59", 2: "2024-01-03"})
    warehouse.write(df, "t", partition_field="at", partition_expiration_ms=30 * DAY_MS)
    now_ms = int(parse_utc("2024-02-01").timestamp() * 1000)
    assert warehouse.expire_partitions("t", now_ms - 1) is None
    assert warehouse.expire_partitions("t", now_ms).event.operation == "expire"
    assert warehouse.expire_partitions("t", now_ms) is None
    assert ids(warehouse, present_time_millis=now_ms - 1) == [0, 2]


def make_skewed_days_df(spark):
    """Build 30,000 rows over three days, with a third sharing the same station and day."""
    is_hot_key = col("id") < 10_000
    return spark.range(30_000, numPartitions=6).select(
        "id",
        date_from_unix_date(when(is_hot_key, 0).otherwise(col("id") % 3)).alias("day"),
        when(is_hot_key, 5).otherwise(F.hash("id") % 10).alias("station"),
    )


def test_clustering_sorts_rows_and_splits_hot_key(spark, warehouse, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    warehouse.write(
        make_skewed_days_df(spark),
        "t",
        partition_field="day",
        clustered_fields=["station"],
    )
    for partition_dir in get_input_dirs(warehouse.read("t")):
        tables = [
            pq.ParquetFile(path).read()
            for path in sorted(partition_dir.glob("*.parquet"))
        ]
        stations = [
            station for table in tables for station in table["station"].to_pylist()
        ]
        assert stations == sorted(stations)
        assert max(map(len, tables)) < 6_000


def test_clustering_spreads_duplicate_rows_across_tasks(spark, warehouse, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = spark.range(24_000, numPartitions=24).select(
        lit(5).alias("station")
    )
    warehouse.write(duplicates_df, "t", clustered_fields=["station"])
    row_counts = [
        pq.ParquetFile(path).metadata.num_rows
        for path in get_input_files(warehouse.read("t"))
    ]
    assert sum(row_counts) == 24_000 and max(row_counts) <= 6_000


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    warehouse.write(make_skewed_days_df(spark), "t", partition_field="day")
    row_counts = [
        pq.ParquetFile(path).metadata.num_rows
        for path in get_input_files(warehouse.read("t"))
    ]
    assert sum(row_counts) == 30_000 and max(row_counts) <= 5_000


def test_merge_moves_rows_across_partitions_and_keeps_unaffected_files(
    spark, warehouse
):
    existing = {
        1: "2024-01-01",
        2: "2024-01-01",
        3: "2024-01-02",
        4: None,
        5: "2024-01-03",
    }
    warehouse.write(make_temporal_df(spark, existing), "t", partition_field="at")
    unaffected_files = get_input_files(warehouse.read("t", filter="at >= '2024-01-02'"))
    upserts = {1: "2024-01-02", 4: "2024-01-04", 6: None}
    for _ in range(2):
        warehouse.merge(make_temporal_df(spark, upserts), "t", ["id"])
        assert_rows_equal(
            warehouse.read("t"), make_temporal_df(spark, existing | upserts)
        )
        assert unaffected_files & get_input_files(warehouse.read("t"))


def test_merge_into_unpartitioned_table_with_null_keys(spark, warehouse):
    schema = "id long, value string"
    warehouse.write(
        create_small_dataframe(
            spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], schema
        ),
        "t",
    )
    warehouse.merge(
        create_small_dataframe(spark, [(1, None), (None, "e")], schema), "t", ["id"]
    )
    assert_rows_equal(
        warehouse.read("t"), [(1, None), (2, "c"), (None, "d"), (None, "e")]
    )


def test_merge_rejects_duplicate_non_null_source_keys(spark, warehouse):
    original_table = warehouse.write(
        create_small_dataframe(spark, zip(range(3)), "id long"), "t"
    )
    with pytest.raises(ConstraintViolation, match="2 rows with the key {'id': 1}"):
        warehouse.merge(
            create_small_dataframe(spark, zip([1, 1, 7]), "id long"), "t", ["id"]
        )
    assert warehouse.table("t") == original_table
    warehouse.merge(
        create_small_dataframe(spark, zip([None, None]), "id long"), "t", ["id"]
    )
    assert ids(warehouse) == [None, None, 0, 1, 2]


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    warehouse.write(
        make_temporal_df(spark, {1: "2024-01-01", 2: "2024-01-02"}),
        "t",
        partition_field="at",
    )
    for row_id in (3, 4):
        warehouse.write(
            make_temporal_df(spark, {row_id: "2024-01-02", -row_id: None}),
            "t",
            "append",
        )
    before_df = warehouse.read("t")
    warehouse.compact("t")
    after_df = warehouse.read("t")
    assert_rows_equal(after_df, before_df)
    assert (
        len(get_input_files(after_df)),
        len(get_input_files(after_df) & get_input_files(before_df)),
    ) == (3, 1)
    assert warehouse.compact("t") is None


@pytest.mark.parametrize("layout", [{}, {"partition_type": "YEAR"}])
def test_merge_and_compaction_do_not_rewrite_large_batch(spark, warehouse, layout):
    warehouse.write(spark.range(10, 5_000), "t", **layout)
    large_batch_files = get_input_files(warehouse.read("t"))
    for row_id in range(3):
        warehouse.write(spark.range(row_id, row_id + 1), "t", "append")
    warehouse.merge(spark.range(2, 4), "t", ["id"])
    assert len(warehouse.compact("t", small_bytes=10_000).batches) == 2
    assert warehouse.compact("t", small_bytes=10_000) is None
    assert large_batch_files < get_input_files(warehouse.read("t"))
    assert ids(warehouse) == [0, 1, 2, 3, *range(10, 5_000)]


def test_append_updates_only_specified_table_options(spark, warehouse):
    df = make_temporal_df(spark, {1: "2024-01-01"})
    initial_options = {
        "partition_expiration_ms": DAY_MS,
        "partition_require_filter": True,
    }
    warehouse.write(df, "t", partition_field="at", **initial_options)
    ttl_extended = warehouse.write(
        df, "t", "append", partition_expiration_ms=7 * DAY_MS
    )
    filter_optional = warehouse.write(df, "t", "append", partition_require_filter=False)
    assert (
        ttl_extended.require_partition_filter
        and not filter_optional.require_partition_filter
    )
    assert filter_optional.partition_expiration_ms == 7 * DAY_MS
