"""Tests for table and external file reads, predicate pushdown and column pruning."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import input_file_name

from stowage import ExternalFiles
from stowage.errors import InvalidOption, NotFound
from stowage.jobs import exports, reads
from stowage.jobs.inputs import table_path
from stowage.session import create_small_dataframe
from stowage.sinks.files import export_files
from stowage.sources.files import read_files
from tests.support import (
    assert_rows_equal,
    collect_column,
    get_physical_plan,
    parse_utc,
)

EDGE_CASE_TEXTS = [
    *(
        "\ufeffmark",
        None,
        "",
        "null",
        "007",
        "\\N",
        " outer ",
        "\t",
        "#hash",
        "\0",
        "a\0b",
        "a,b",
    ),
    *(
        '"',
        '""',
        'say "hi"',
        "back\\slash\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "é 雲 😀",
    ),
]


def test_missing_table_raises_not_found(warehouse):
    with pytest.raises(NotFound, match="main.shop.absent"):
        warehouse.read("absent")


def test_filter_option_preserves_precedence_when_combined_with_other_filters(
    spark, warehouse
):
    warehouse.write(spark.range(10), "t")
    filtered_df = warehouse.read("t", filter="id < 3 OR id > 7")
    assert collect_column(filtered_df.filter("id > 1"), "id") == [2, 8, 9]
    assert warehouse.count("t", filter="id < 3 OR id > 7") == 5


@pytest.mark.parametrize(
    ("condition", "pushed"),
    [
        ("id <=> 4", "EqualNullSafe(id,4)"),
        ("id >= 2 AND id < 3", "GreaterThanOrEqual(id,2), LessThan(id,3)"),
        ("id NOT IN (8, 9)", "Not(In(id, [8,9]))"),
        ("id IS NULL OR word > 'm'", "Or(IsNull(id),GreaterThan(word,m))"),
        (
            "word LIKE 'a%' AND word LIKE '%z'",
            "StringStartsWith(word,a), StringEndsWith(word,z)",
        ),
        ("contains(word, '%_')", "StringContains(word,%_)"),
        ("day = DATE '2024-02-29'", "EqualTo(day,2024-02-29)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, warehouse, condition, pushed):
    warehouse.write(
        spark.sql("SELECT 1L AS id, 'a' AS word, current_date() AS day"), "t"
    )
    assert f"{pushed}]" in get_physical_plan(warehouse.read("t", filter=condition))


def test_managed_table_read_pushes_down_filters_and_prunes_columns(spark, warehouse):
    df = spark.sql(
        "SELECT 1L AS id, now() AS at, named_struct('a', 1L, 'b', 2L) AS s, 0 AS pad"
    )
    warehouse.write(df, "t", partition_field="at")
    plan = get_physical_plan(
        warehouse.read("t", filter="id > 0").filter("s.a = 1").select("at")
    )
    assert "GreaterThan(id,0)" in plan and "EqualTo(s.a,1)" in plan
    assert "ReadSchema: struct<id:bigint,at:timestamp,s:struct<a:bigint>>" in plan


def test_jobs_prune_unused_columns(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    words_plan = get_physical_plan(reads.read_filtered_columns(spark, data_dir))
    assert (
        "ReadSchema: struct<word:string,word_count:bigint,corpus_date:bigint>"
        in words_plan
    )
    nested_plan = get_physical_plan(reads.read_nested_fields(spark, data_dir))
    assert "ReadSchema: struct<int_req:bigint,nested_struct:" in nested_plan
    assert (
        "GreaterThan(nested_struct.int_null,0)" in nested_plan
        and "map_field" not in nested_plan
    )


@pytest.mark.parametrize(
    ("least", "greatest", "splits", "shuffles"),
    [(None, 2, 2, False), (2, 100, 4, False), (6, None, 6, True), (9, 3, 3, True)],
)
def test_read_parallelism_respects_bounds(
    spark, warehouse, settings, least, greatest, splits, shuffles
):
    settings("spark.sql.files.minPartitionNum", 8)
    warehouse.write(spark.range(1000, numPartitions=4), "t")
    df = warehouse.read("t", preferred_min_parallelism=least, max_parallelism=greatest)
    assert (df.rdd.getNumPartitions(), "Exchange" in get_physical_plan(df)) == (
        splits,
        shuffles,
    )


def test_cached_dataframe_is_reused_after_sql_query(spark, warehouse):
    warehouse.write(spark.range(10), "t")
    cached_df = warehouse.read("t").cache()
    try:
        assert cached_df.count() == warehouse.sql("SELECT count(*) FROM t").first()[0]
        assert "InMemoryTableScan" in get_physical_plan(
            cached_df.filter("id > 4").select("id")
        )
    finally:
        cached_df.unpersist()


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_export_round_trips_edge_case_values(spark, warehouse, tmp_path, file_format):
    schema = (
        "text string, tiny decimal(38,38), at timestamp, local timestamp_ntz, year long"
    )
    precise_values = (
        Decimal("1e-38"),
        parse_utc("1969-12-31 23:59:58.000001"),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    )
    rows = [(text, None, None, None, 1701) for text in EDGE_CASE_TEXTS] + [
        ("", *precise_values, 0)
    ]
    source_df = create_small_dataframe(spark, rows, schema)
    files = export_files(
        source_df, str(tmp_path / "out"), file_format, partition_by=["year"]
    )
    warehouse.create_external_table("exported", files, schema)
    assert (tmp_path / "out" / "year=1701").is_dir()
    assert_rows_equal(warehouse.read("exported"), rows)
    assert warehouse.count("exported") == len(rows)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.text('a ,"\\\r\n#\0\ufeff\x85', max_size=5), min_size=60, max_size=60
    )
)
def test_csv_round_trips_special_characters(spark, tmp_path_factory, texts):
    rows = list(zip(texts, reversed(texts)))
    source_df = create_small_dataframe(spark, rows, "first string, last string")
    files = export_files(source_df, str(tmp_path_factory.mktemp("csv") / "out"), "csv")
    assert_rows_equal(read_files(spark, files, source_df.schema), rows)


def test_external_csv_accepts_reader_options_and_requires_explicit_schema(
    warehouse, tmp_path
):
    (tmp_path / "codes.csv").write_bytes(b"code;n\r\n007;1\r\n")
    files = ExternalFiles(
        str(tmp_path / "codes.csv"), "csv", {"header": "true", "sep": ";"}
    )
    with pytest.raises(InvalidOption, match="declared schema"):
        warehouse.create_external_table("codes", files)
    warehouse.create_external_table("codes", files, "code string, n long")
    assert_rows_equal(warehouse.read("codes"), [("007", 1)])


def test_large_external_csv_is_split_across_tasks(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", 10_000)
    (tmp_path / "n.csv").write_text("123456789\n" * 5_000)
    df = read_files(spark, ExternalFiles(str(tmp_path / "n.csv"), "csv"), "n long")
    assert (df.count(), df.rdd.getNumPartitions()) == (5_000, 5)


@pytest.mark.parametrize(
    ("null_text", "written"), [(None, "\\N\n"), ("NULL", "NULL\n")]
)
def test_single_column_null_is_exported_as_unquoted_marker(
    spark, tmp_path, null_text, written
):
    source_df = spark.sql("SELECT CAST(NULL AS string) AS note")
    files = export_files(source_df, str(tmp_path / "out"), "csv", null_text=null_text)
    assert [path.read_text() for path in (tmp_path / "out").glob("*.csv")] == [written]
    assert_rows_equal(read_files(spark, files, source_df.schema), [(None,)])


def test_export_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_files(spark.range(1), str(tmp_path), "csv")


def test_word_count_export_is_sorted_descending_across_files(
    spark, data_root, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    counts_df = exports.word_count_to_csv(
        spark, str(data_root / "sf0.01"), str(tmp_path / "out")
    )
    rows = counts_df.select(input_file_name().alias("file"), "total_count").collect()
    totals = [row.total_count for row in sorted(rows, key=lambda row: row.file)]
    assert len({row.file for row in rows}) > 1 and totals == sorted(
        totals, reverse=True
    )


@pytest.mark.parametrize(("word", "content"), [("spark", "spark,5\n"), ("Spark", "")])
def test_word_mentions_export_writes_exactly_one_file(spark, tmp_path, word, content):
    words_df = create_small_dataframe(
        spark, [(word, 2), (word, 3), (word, -1)], "word string, word_count long"
    )
    words_df.write.parquet(table_path(str(tmp_path), "corpus_words"))
    result_df = exports.word_mentions_export(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert [path.read_text() for path in (tmp_path / "out").glob("*.csv")] == [content]
    assert result_df.count() == len(content.splitlines())
