"""Tests for SQL query sources: table resolution, parameters, caching, views and wildcards."""

from __future__ import annotations

import time
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, ParseException

from stowage.errors import AlreadyExists, InvalidOption, OperationNotAllowed, NotFound
from stowage.sources import queries
from tests.support import (
    assert_rows_equal,
    collect_column,
    get_input_files,
    get_physical_plan,
    collect_rows,
    parse_utc,
)


@pytest.fixture
def numbers(spark, warehouse):
    warehouse.write(spark.range(3), "t")
    return warehouse


def test_queries_require_views_enabled(numbers, settings):
    for args, options in (
        (["SELECT * FROM t"], {}),
        ([], {"query": "SELECT * FROM t"}),
    ):
        with pytest.raises(OperationNotAllowed, match="viewsEnabled"):
            numbers.read(*args, **options)
    settings("spark.stowage.viewsEnabled", True)
    assert (
        numbers.read("SELECT * FROM t").count()
        == numbers.read(query="TABLE t").count()
        == 3
    )


@pytest.mark.parametrize(
    "query",
    [
        "SELECT id FROM t",
        "SELECT t.id FROM shop.t;",
        "SELECT x.id FROM main.shop.t AS x -- trailing comment",
        "/* 😀 */ SELECT id FROM `main:shop.t`",
        "WITH t AS (SELECT id + 1 AS id FROM shop.t) SELECT id - 1 AS id FROM t",
        "WITH t AS (SELECT id + 1 AS id FROM t) SELECT id - 1 AS id FROM t",
        "SELECT id FROM range(9) WHERE id IN (SELECT id FROM shop.t)",
        "SELECT a.id FROM t a JOIN shop.t b ON a.id = b.id",
        "SELECT id FROM t UNION SELECT id FROM `shop`.`t`",
    ],
)
def test_resolves_table_references_anywhere_in_query(spark, numbers, query):
    views_before = spark.catalog.listTables()
    assert collect_column(numbers.sql(query), "id") == [0, 1, 2]
    assert spark.catalog.listTables() == views_before


def test_same_table_name_in_different_datasets_does_not_collide(spark, numbers):
    numbers.write(spark.range(2, 5), "other.t")
    assert collect_column(
        numbers.sql("FROM shop.t JOIN other.t USING (id) SELECT id"), "id"
    ) == [2]


def test_rejects_invalid_queries_and_non_query_statements(numbers):
    with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
        numbers.sql("SELECT missing FROM t")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        numbers.sql("SELECT * FROM shop.missing")
    with pytest.raises(ParseException):
        numbers.sql("DROP TABLE t")


@pytest.mark.parametrize(
    ("parameter", "value"),
    [
        ("BOOL:True", True),
        ("int64:-9223372036854775808", -(2**63)),
        ("FLOAT64:1e-3", 0.001),
        (
            "NUMERIC:12345678901234567890.123456789",
            Decimal("12345678901234567890.123456789"),
        ),
        ("STRING:", ""),
        ("STRING: a:b ", " a:b "),
        # Synthetic SQL injection payload; it must be returned as a literal string.
        (
            "STRING:x\\' OR 1=1; -- ${env:HOME} ? @v :v",
            "x\\' OR 1=1; -- ${env:HOME} ? @v :v",
        ),
        ("BYTES:AP8=", b"\0\xff"),
        ("DATE:2024-02-29", date(2024, 2, 29)),
        ("TIME:01:23:45.678901", 5_025_678_901),
        ("DATETIME:2024-03-10T02:30:00", datetime(2024, 3, 10, 2, 30)),
        ("TIMESTAMP:2024-03-10 02:30:00", parse_utc("2024-03-10 02:30:00")),
        ("TIMESTAMP:2024-03-10 02:30:00+01:00", parse_utc("2024-03-10 01:30:00")),
        ('JSON:{"a": 1}', '{"a": 1}'),
        ("GEOGRAPHY:POINT(1 2)", "POINT(1 2)"),
    ],
)
def test_binds_parameters_as_typed_values(warehouse, settings, parameter, value):
    settings("spark.sql.session.timeZone", "America/New_York")
    named_df = warehouse.sql(
        "SELECT @Value AS v", **{"NamedParameters.VALUE": parameter}
    )
    positional_df = warehouse.sql(
        "SELECT ? AS v", **{"PositionalParameters.1": parameter}
    )
    assert collect_rows(named_df) == collect_rows(positional_df) == [(value,)]


def test_ignores_parameter_markers_in_quotes_and_comments(warehouse):
    query = "SELECT 'it\\'s @a' AS `@a`, \"@a\" AS b, /* @b ' */ @a AS c -- @c"
    result_df = warehouse.sql(query, named_parameters={"a": "INT64:1"})
    assert result_df.first().asDict() == {"@a": "it's @a", "b": "@a", "c": 1}


@pytest.mark.parametrize(
    "options",
    [
        {"named_parameters": {"a": "INT64:1"}, "positional_parameters": ["INT64:1"]},
        {"positional_parameters": {0: "INT64:1"}},
        {"positional_parameters": {1: "INT64:1", 3: "INT64:1"}},
        {"positional_parameters": {"first": "INT64:1"}},
        {"named_parameters": {"": "INT64:1"}},
        *(
            {"positional_parameters": [value]}
            for value in (
                "1",
                "TEXT:a",
                "ARRAY:[1]",
                "STRUCT:{}",
                "INT64:1.5",
                "BOOL:yes",
            )
        ),
    ],
    ids=str,
)
def test_rejects_malformed_parameters(warehouse, options):
    with pytest.raises(InvalidOption):
        warehouse.sql("SELECT ?", **options)


def test_cached_result_is_reused_until_expired_or_inputs_change(
    spark, numbers, monkeypatch
):
    def read(min_id="INT64:1", **options):
        query = "SELECT * FROM t WHERE id >= ?"
        return numbers.read(
            query, views_enabled=True, positional_parameters=[min_id], **options
        )

    table_files = get_input_files(numbers.read("t"))
    cached_files = get_input_files(read())
    assert (
        cached_files.isdisjoint(table_files) and get_input_files(read()) == cached_files
    )
    assert (
        collect_column(read().filter("id > 1"), "id")
        == collect_column(read("INT64:2"), "id")
        == [2]
    )
    assert get_input_files(read(cache_expiration_time_in_minutes=0)) == table_files

    now = time.monotonic()
    for minutes, expect_cache_hit in ((14, True), (15, False)):
        monkeypatch.setattr(
            queries, "monotonic", lambda elapsed=minutes: now + elapsed * 60
        )
        assert (get_input_files(read()) == cached_files) is expect_cache_hit

    numbers.write(spark.range(7, 8), "t", "append")
    assert collect_column(read(), "id") == [1, 2, 7]


def test_cached_result_preserves_order_and_skips_sort_for_aggregation(
    warehouse, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    query = "SELECT id * 2 AS twice FROM range(0, 5000, 1, 8) ORDER BY id DESC"
    cached_df = warehouse.read(query, views_enabled=True)
    assert [row.twice for row in cached_df.collect()] == list(range(9998, -1, -2))
    assert "Sort" not in get_physical_plan(cached_df.groupBy().count())


@pytest.mark.parametrize("materialized", [False, True])
def test_views_are_opt_in_and_never_stale(spark, numbers, materialized):
    numbers.create_view("inner_view", "SELECT id FROM t")
    numbers.create_view(
        "reports.v", "SELECT id * 2 AS twice FROM shop.inner_view", materialized
    )
    with pytest.raises(OperationNotAllowed, match="viewsEnabled"):
        numbers.read("reports.v")
    with pytest.raises(AlreadyExists):
        numbers.create_view("reports.v", "SELECT 1", materialized)
    assert collect_column(numbers.read("reports.v", views_enabled=True), "twice") == [
        0,
        2,
        4,
    ]
    numbers.write(spark.range(5, 6), "t", "append")
    updated_df = numbers.read("reports.v", views_enabled=True, filter="twice > 2")
    assert collect_column(updated_df, "twice") == [4, 10]


def test_materialized_view_reads_base_table_only_when_stale(spark, numbers):
    def reads_base_table():
        view_df = numbers.read("v", views_enabled=True)
        return bool(get_input_files(view_df) & get_input_files(numbers.read("t")))

    numbers.create_view("v", "SELECT sum(id) AS total FROM t", materialized=True)
    assert not reads_base_table()
    numbers.write(spark.range(5, 6), "t", "append")
    assert reads_base_table()
    numbers.refresh_view("v")
    assert not reads_base_table()
    assert_rows_equal(numbers.sql("SELECT total FROM v"), [(8,)])


def test_wildcard_reads_matching_tables_and_prunes_by_suffix(spark, warehouse):
    warehouse.write(spark.range(1), "logs_2023")
    warehouse.write(spark.sql("SELECT 1 AS id, 'new' AS note"), "logs_2024")
    warehouse.write(spark.range(9), "other")
    assert_rows_equal(warehouse.read("logs_*"), [(0, None, "2023"), (1, "new", "2024")])
    latest_df = warehouse.sql(
        "SELECT id FROM `shop.logs_*` WHERE _TABLE_SUFFIX > '2023'"
    )
    assert get_input_files(latest_df) == get_input_files(warehouse.read("logs_2024"))
    with pytest.raises(NotFound):
        warehouse.read("nothing_*")


def test_wildcard_skips_file_listing_for_pruned_shards(spark, warehouse, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "present"))
    # The files of shard 6 are missing, so any attempt to list them would fail.
    for shard in range(8):
        shard_dir = tmp_path / ("missing" if shard == 6 else "present")
        warehouse.create_external_table(f"logs_{shard}", str(shard_dir), "id long")
    filtered_df = warehouse.read("logs_*", filter="_TABLE_SUFFIX IN ('0', '7')")
    assert_rows_equal(filtered_df, [(0, "0"), (0, "7")])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.read("logs_*")


def test_cte_does_not_shadow_qualified_table(numbers):
    query_prefix = "WITH T AS (SELECT 99L AS id) SELECT count(*), max(id) FROM"
    assert_rows_equal(numbers.sql(f"{query_prefix} shop.t"), [(3, 2)])
    assert_rows_equal(numbers.sql(f"{query_prefix} t"), [(1, 99)])
    assert_rows_equal(
        numbers.sql(f"SELECT * FROM ({query_prefix} main.shop.t)"), [(3, 2)]
    )


def test_external_file_changes_invalidate_materialized_results(
    spark, warehouse, tmp_path
):
    def get_row_counts():
        sources = "v", "SELECT * FROM outside"
        return [
            warehouse.read(source, views_enabled=True).count() for source in sources
        ]

    external_dir = tmp_path / "outside"
    spark.range(3).write.parquet(str(external_dir))
    warehouse.create_external_table("outside", str(external_dir))
    warehouse.create_view("v", "TABLE outside", materialized=True)
    assert get_row_counts() == [3, 3]
    assert not any(
        external_dir in path.parents
        for path in get_input_files(warehouse.sql("TABLE v"))
    )
    spark.range(3).write.mode("append").parquet(str(external_dir))
    assert get_row_counts() == [6, 6]
