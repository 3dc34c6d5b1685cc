"""Edge case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType

from stowage.functions import casts, documents, numeric, temporal, text
from stowage.functions.geography import register_geography
from stowage.session import create_small_dataframe
from tests.support import assert_rows_equal, parse_utc


def value():
    return col("value")


@pytest.fixture
def check(spark, settings):
    """Return a helper that asserts an expression's result for each input ``value``.

    Expressions run in a session time zone with a daylight saving time (DST) gap.
    """
    settings("spark.sql.session.timeZone", "America/St_Johns")

    def assert_expression(expression, expected: dict, input_type: str = "string"):
        df = create_small_dataframe(
            spark, enumerate(expected), f"number int, value {input_type}"
        )
        assert_rows_equal(df.select("number", expression), enumerate(expected.values()))

    return assert_expression


def make_null_cases(*inputs) -> dict:
    return dict.fromkeys([None, *inputs])


def test_utc_date_rounds_down_before_1970(check):
    expected = {
        parse_utc("1969-12-31 23:59:59.999999"): date(1969, 12, 31),
        parse_utc("1970-01-01"): date(1970, 1, 1),
    }
    check(temporal.utc_date(value()), expected | make_null_cases(), "timestamp")


@pytest.mark.parametrize(
    ("period", "start"),
    [
        ("HOUR", "1969-03-10 02"),
        ("DAY", "1969-03-10"),
        ("MONTH", "1969-03-01"),
        ("YEAR", "1969-01-01"),
    ],
)
def test_truncate_preserves_data_type(check, period, start):
    timestamp = datetime(1969, 3, 10, 2, 30, 0, 1)
    start = datetime.fromisoformat(start)
    utc_cases = {parse_utc(timestamp.isoformat()): parse_utc(start.isoformat())}
    check(temporal.truncate(value(), TimestampType(), period), utc_cases, "timestamp")
    truncated_ntz = temporal.truncate(value(), TimestampNTZType(), period)
    check(truncated_ntz, {timestamp: start}, "timestamp_ntz")
    check(
        temporal.truncate(value(), DateType(), period),
        {timestamp.date(): start.date()},
        "date",
    )


def test_formats_time_and_datetime(check):
    max_micros = temporal.MICROS_PER_DAY - 1
    time_cases = {
        0: "00:00:00.000000",
        5_025_678_900: "01:23:45.678900",
        max_micros: "23:59:59.999999",
    }
    check(
        temporal.format_time(value()),
        time_cases | make_null_cases(-1, max_micros + 1, 2**63 - 1),
        "long",
    )
    dst_gap_cases = {datetime(2024, 3, 10, 2, 30): "2024-03-10T02:30:00.000000"}
    check(
        temporal.format_datetime(value()),
        dst_gap_cases | make_null_cases(),
        "timestamp_ntz",
    )


def test_strict_numeric_casts(check):
    invalid_cases = make_null_cases(
        "", "1e3", "1.", ".5", "0x1", "NaN", "1d", "1 ", "1\n", "١", "--1"
    )
    check(
        casts.to_integer(value()),
        {"+007": 7, "-0": 0} | invalid_cases | make_null_cases("1.0", str(2**63)),
    )
    check(
        casts.to_double(value()), {"-1.50": -1.5, str(2**63): 2.0**63} | invalid_cases
    )
    zeros = "0" * 50
    rounding_cases = {
        "-0.125": Decimal("-0.13"),
        f"0.{zeros}9": 0,
        f"{zeros}9.994": Decimal("9.99"),
    }
    check(
        casts.to_decimal(value(), 3, 2),
        rounding_cases | invalid_cases | make_null_cases("9.995", "9" * 50),
    )


def test_strict_boolean_date_and_timestamp_casts(check):
    check(
        casts.to_boolean(value()),
        {"TRUE": True, "faLse": False} | make_null_cases("yes", "1", "falſe"),
    )
    invalid_cases = make_null_cases(
        "2023-02-29", "0000-01-01", "2024-1-1", "2024-01", "2024-01-01T00:00:00"
    )
    check(
        casts.to_date(value()),
        {"0001-01-01": date.min}
        | invalid_cases
        | make_null_cases("2024-01-01 00:00:00"),
    )
    timestamp_cases = {
        timestamp: parse_utc(timestamp)
        for timestamp in ("2024-02-29", "2024-03-10 02:30:59")
    }
    check(
        casts.to_timestamp(value()),
        timestamp_cases | invalid_cases | make_null_cases("2024-01-01 24:00:00"),
    )


def test_json_fields_are_extracted_only_when_type_matches(check):
    document = documents.parse_document(value())
    # Intentionally malformed synthetic documents.
    malformed = [
        '{"m": "a"',
        '{"m": 1} x',
        '{"m": "a"}]',
        '{"m": [1]},1',
        "{'m': 1}",
        "",
    ]
    invalid_cases = make_null_cases(
        *malformed, "{}", "null", '"m"', '[{"m": 1}]', '{"M": 1}', '{"m": null}'
    )
    string_cases = {' {"m": "a\\u00e9\\""} ': 'aé"', '{"m": ""}': "", '{"m": "1"}': "1"}
    integer_cases = {'{"m": -0}': 0, '{"m": 9223372036854775807}': 2**63 - 1}
    length_cases = {'{"m": []}': 0, '{"m": [null, [1, 2], {}]}': 3}
    mismatch_cases = make_null_cases(
        '{"m": 1.0}', '{"m": 1e2}', '{"m": 9223372036854775808}', '{"m": "[1]"}'
    )
    null_cases = (
        invalid_cases
        | mismatch_cases
        | make_null_cases(*string_cases, *integer_cases, *length_cases)
    )
    check(
        documents.string_at(document, "$.m"),
        null_cases | string_cases | {'{"m": "[1]"}': "[1]"},
    )
    check(documents.integer_at(document, "$.m"), null_cases | integer_cases)
    check(documents.length_at(document, "$.m"), null_cases | length_cases)


def test_duplicate_json_key_does_not_affect_other_fields(check):
    document = documents.parse_document(value())
    root_duplicate = '{"key":"a","value":1,"x":1,"x":2}'
    nested_duplicate = (
        '{"tags":[{"n":1,"n":2},3],"key":7,"value":"1","geo":{"zone":"z"}}'
    )
    mismatched_types = (
        '{"x":1,"x":2,"geo":["zone"],"tags":{"n":1},"value":1.0,"key":"b"}'
    )
    # Intentionally malformed synthetic documents.
    invalid_cases = make_null_cases(
        root_duplicate[:-1],
        f"{root_duplicate}}}",
        f"[{root_duplicate}]",
        root_duplicate.replace('"x"', "'x'"),
    )
    null_cases = invalid_cases | make_null_cases(
        root_duplicate, nested_duplicate, mismatched_types
    )
    check(
        documents.string_at(document, "$.key"),
        null_cases | {root_duplicate: "a", mismatched_types: "b"},
    )
    check(documents.integer_at(document, "$.value"), null_cases | {root_duplicate: 1})
    check(
        documents.string_at(document, "$.geo.zone"),
        null_cases | {nested_duplicate: "z"},
    )
    check(documents.length_at(document, "$.tags"), null_cases | {nested_duplicate: 2})


def test_handles_non_finite_and_large_doubles(check):
    check(
        numeric.finite_or_null(value()),
        {1e308: 1e308} | make_null_cases(math.nan, math.inf, -math.inf),
        "double",
    )
    check(
        numeric.floor_double(value()), {-0.5: -1.0, 2.5: 2.0, -1e300: -1e300}, "double"
    )


def test_exact_mean_avoids_double_rounding(spark):
    # The mean is 0.04999...; rounding first to four extra decimal places would give 0.05000.
    below_half_df = spark.range(100_001).select(
        lit("below").alias("case"),
        when(col("id") < 50_000, 0.1).otherwise(0.0).alias("value"),
    )
    extra_rows = [("half", -0.1), ("half", 0.0), ("half", None), ("none", None)]
    df = below_half_df.union(
        create_small_dataframe(spark, extra_rows, "case string, value double")
    )
    decimal_type = DecimalType(2, 1)
    means_df = df.groupBy("case").agg(
        numeric.exact_mean(value().cast(decimal_type), decimal_type)
    )
    assert_rows_equal(
        means_df, [("below", Decimal("0.0")), ("half", Decimal("-0.1")), ("none", None)]
    )


def test_base64_has_no_line_breaks(check):
    check(
        text.to_base64(value()), {"é" * 90: "w6nDqcOp" * 30, "": ""} | make_null_cases()
    )
    check(text.from_base64(text.to_base64(value())), {"😀\r\n": "😀\r\n"})


def test_extract_url_host(check):
    host_cases = {"https://a.example:1/b/c": "a.example:1", "http://a": "a"}
    check(
        text.extract_url_host(value()),
        host_cases | {"HTTP://a": "", "x\nhttp://a": ""} | make_null_cases(),
    )


def test_st_distance_returns_great_circle_distance(spark):
    register_geography(spark)
    distances_df = spark.sql("""
        SELECT round(st_distance('POINT(0 0)', st_geogpoint(0, 90))) AS to_pole,
               round(st_distance('point( 179.5 0 )', 'POINT(-179.5 0)')) AS over_date_line,
               st_distance('POINT(1 2)', 'POINT(1 2)') AS same,
               st_distance('POINT(1 2)', 'LINESTRING(1 2, 3 4)') AS not_a_point
    """)
    assert_rows_equal(distances_df, [(10_007_557.0, 111_195.0, 0.0, None)])
