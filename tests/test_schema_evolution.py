"""Tests for schema enforcement and schema evolution on write."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from stowage.errors import ConstraintViolation, SchemaMismatch
from tests.support import (
    assert_rows_equal,
    collect_column,
    get_input_files,
    list_data_files,
)

TARGET_SCHEMA = "id long NOT NULL, name string, price decimal(6,1), tags array<struct<weight: long>>"


@pytest.mark.parametrize(
    "source",
    [
        "tags array<struct<weight: long>>, price decimal(6,1), name string, id long",
        "id long",
        "ID int, Tags array<struct<WEIGHT: smallint>>",
        "id long, price decimal(5,0)",
    ],
)
def test_accepts_compatible_source_schemas(spark, warehouse, source):
    created = warehouse.create_table("t", TARGET_SCHEMA)
    written = warehouse.write(spark.createDataFrame([], source), "t", "append")
    assert written.schema == created.schema


@pytest.mark.parametrize("mode", ["append", "overwrite"])
@pytest.mark.parametrize(
    ("source", "column", "reason"),
    [
        ("name string", "id", "required"),
        ("id long, extra string", "extra", "allowFieldAddition"),
        ("id string", "id", "string in the source but bigint"),
        ("id double", "id", "double"),
        ("id long, name array<string>", "name", "array"),
        ("id long, tags struct<weight: long>", "tags", "array"),
        ("id long, price decimal(6,2)", "price", r"decimal\(6,2\)"),
        ("id long, price decimal(6,0)", "price", r"decimal\(6,0\)"),
        ("id long, tags array<struct<weight: string>>", "tags", "tags.weight"),
        ("id long, tags array<struct<weight: long, more: int>>", "tags", "tags.more"),
        ("id long, ID long", "id", "more than once"),
        ("id long, _partition long", "_partition", "reserved"),
    ],
)
def test_rejects_incompatible_schemas_with_reason(
    spark, warehouse, mode, source, column, reason
):
    created = warehouse.create_table("t", TARGET_SCHEMA)
    with pytest.raises(SchemaMismatch, match=reason) as exc_info:
        warehouse.write(spark.createDataFrame([], source), "t", mode)
    assert (exc_info.value.column, warehouse.table("t")) == (column, created)


def test_added_fields_are_null_in_existing_rows_without_rewriting_files(
    spark, warehouse
):
    old_rows = [(1, (1,), [(1,), None]), (2, (None,), []), (3, None, None)]
    warehouse.write(
        spark.createDataFrame(
            old_rows, "id long, s struct<a: long>, l array<struct<a: long>>"
        ),
        "t",
    )
    old_files = get_input_files(warehouse.read("t"))
    new_schema = "added string NOT NULL, id long, s struct<b: string>, l array<struct<b: long, a: long>>"
    new_df = spark.createDataFrame([("new", 4, ("b",), [(5, 6)])], new_schema)
    table = warehouse.write(new_df, "t", "append", allow_field_addition=True)

    result_df = warehouse.read("t")
    assert_rows_equal(
        result_df,
        [
            (1, (1, None), [(1, None), None], None),
            (2, (None, None), [], None),
            (3, None, None, None),
            (4, (None, "b"), [(6, 5)], "new"),
        ],
    )
    assert table.schema["added"].nullable and old_files < get_input_files(result_df)


def test_selecting_only_added_nested_field_preserves_existing_row_structure(
    spark, warehouse
):
    old_rows = [(1, (1,), [(1,), (2,)]), (2, None, [])]
    warehouse.write(
        spark.createDataFrame(
            old_rows, "id long, s struct<a: long>, l array<struct<a: long>>"
        ),
        "t",
    )
    new_df = spark.createDataFrame([], "s struct<b: long>, l array<struct<b: long>>")
    warehouse.write(new_df, "t", "append", allow_field_addition=True)
    result_df = warehouse.read("t").selectExpr(
        "id", "s.b AS sb", "s IS NULL AS no_s", "l.b AS lb"
    )
    assert_rows_equal(result_df, [(1, None, False, [None, None]), (2, None, True, [])])


@pytest.mark.parametrize(
    ("row", "path"),
    [
        ((None, None, None), "id"),
        ((1, (None,), None), "s.a"),
        ((1, None, [(1,), (None,)]), "l.a"),
    ],
)
def test_null_in_required_field_fails_entire_write(spark, warehouse, row, path):
    schema = "id long NOT NULL, s struct<a: long NOT NULL>, l array<struct<a: long NOT NULL>>"
    warehouse.create_table("t", schema)
    source_df = spark.createDataFrame(
        [(0, None, [None]), row], schema.replace(" NOT NULL", "")
    )
    with pytest.raises(ConstraintViolation, match=f"required column {path} is null"):
        warehouse.write(source_df, "t", "append")
    assert (warehouse.count("t"), list_data_files(warehouse)) == (0, set())

    relaxed_table = warehouse.write(
        source_df, "t", "append", allow_field_relaxation=True
    )
    assert relaxed_table.schema == source_df.schema
    assert warehouse.write(source_df, "t", "append").event.row_count == 2


def test_enforces_max_length(spark, warehouse):
    warehouse.create_table("t", [{"name": "code", "type": "STRING", "maxLength": 2}])
    warehouse.write(spark.sql("SELECT 'é😀' AS code"), "t", "append")
    with pytest.raises(ConstraintViolation, match="longer than 2"):
        warehouse.write(spark.sql("SELECT 'abc' AS code"), "t", "append")


def test_decimal_widening_is_lossless(spark, warehouse):
    warehouse.create_table("t", "a decimal(10,2), b decimal(20,15)")
    warehouse.write(spark.sql("SELECT 12345.6 AS a, 12345.12345 AS b"), "t", "append")
    assert_rows_equal(
        warehouse.read("t"), [(Decimal("12345.60"), Decimal("12345.123450000000000"))]
    )


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "TIME",
            {
                "10:00:00": 36_000_000_000,
                "0:0:1.5": 1_500_000,
                "23:59:59.999999": 86_399_999_999,
            },
            [
                "",
                "24:00:00",
                "7am",
                "1:60:0",
                "1:1",
                " 1:1:1",
                "1:1:1\n",
                "1:1:1.1234567",
                "١:1:1",
            ],
        ),
        (
            "DATETIME",
            {
                "2024-2-29": datetime(2024, 2, 29),
                "2024-03-10 2:30:0": datetime(2024, 3, 10, 2, 30),
                "0001-01-01T01:22:24.999888": datetime(1, 1, 1, 1, 22, 24, 999888),
            },
            [
                "2023-02-29",
                "0000-01-01",
                "24-1-1",
                "2024-01",
                "2024-01-01T",
                "2024-1-1 1:1:1Z",
            ],
        ),
    ],
)
def test_time_strings_are_parsed_or_rejected(
    spark, warehouse, settings, kind, valid, invalid
):
    settings("spark.sql.session.timeZone", "America/New_York")
    warehouse.create_table("t", [{"name": "at", "type": kind}])
    source_df = spark.createDataFrame(
        [(text,) for text in [None, *valid, *invalid]], "at string"
    )
    with pytest.raises(ConstraintViolation, match="because at is not a valid"):
        warehouse.write(source_df, "t", "append")

    valid_df, rejected_df = warehouse.screen(source_df, "t")
    warehouse.write(valid_df, "t", "append")
    assert_rows_equal(
        warehouse.read("t"), [(value,) for value in [None, *valid.values()]]
    )
    assert collect_column(rejected_df, "at") == sorted(invalid)
