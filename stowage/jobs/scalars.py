"""Scalar function jobs: arithmetic, dates, strings and casts. No input value raises an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    asin,
    atan,
    bitwise_not,
    coalesce,
    col,
    concat,
    cos,
    cosh,
    date_add,
    date_sub,
    exp,
    format_number,
    format_string,
    greatest,
    initcap,
    instr,
    isnan,
    least,
    length,
    lit,
    log,
    log10,
    lower,
    lpad,
    ltrim,
    month,
    pi,
    quarter,
    regexp_replace,
    rpad,
    rtrim,
    shiftleft,
    shiftright,
    signum,
    sin,
    sinh,
    sqrt,
    substring,
    tan,
    tanh,
    translate,
    trim,
    trunc,
    try_add,
    try_divide,
    try_mod,
    try_multiply,
    try_subtract,
    upper,
    when,
    year,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from stowage.functions import casts, temporal, text
from stowage.functions.numeric import finite_or_null, floor_double
from stowage.jobs.inputs import load


def integer_and_bit_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply integer arithmetic and bitwise operations.

    Overflow and division by zero return null. Results are the same with ANSI mode on or off.
    """
    a = col("int_null")
    b = col("nested_struct.int_null")
    return _select_derived_columns(
        load(spark, data_dir, "all_types"),
        "int_req",
        a=a,
        b=b,
        added=try_add(a, b),
        subtracted=try_subtract(a, b),
        multiplied=try_multiply(a, b),
        negated=try_subtract(lit(0), a),
        quotient=try_divide(a, b),
        remainder=try_mod(a, b),
        and_bits=a.bitwiseAND(b),
        or_bits=a.bitwiseOR(b),
        xor_bits=a.bitwiseXOR(b),
        not_bits=bitwise_not(a),
        shifted_left=shiftleft(a, 3),
        shifted_right=shiftright(a, 3),
    )


def math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rounding, power, logarithmic and trigonometric functions.

    Undefined or overflowing results become null, so NaN and infinity do not propagate to
    downstream aggregates. ``not_a_number`` flags NaN inputs.
    """
    df = load(spark, data_dir, "all_types").withColumn("x", finite_or_null(col("flt")))
    x = col("x")
    expressions = {
        "magnitude": F.abs(x),
        "rounded_down": floor_double(x),
        "rounded": F.round(x),
        "sign_of": signum(x),
        "clamped": when(x.isNotNull(), least(greatest(x, lit(-1.0)), lit(1.0))),
        "root": sqrt(x),
        "cubed": F.pow(x, 3),
        "exponential": exp(x),
        "log_ten": log10(x),
        "log_two": log(2.0, x),
        "times_pi": x * pi(),
        "sine": sin(x),
        "cosine": cos(x),
        "tangent": tan(x),
        "arc_sine": asin(x),
        "arc_cosine": acos(x),
        "arc_tangent": atan(x),
        "hyp_sine": sinh(x),
        "hyp_cosine": cosh(x),
        "hyp_tangent": tanh(x),
    }
    # Adding 0.0 normalizes -0.0 to 0.0.
    return _select_derived_columns(
        df.withColumns(expressions),
        "int_req",
        not_a_number=isnan("flt"),
        **{name: finite_or_null(col(name)) + 0.0 for name in expressions},
    )


def date_and_time_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply date part extraction, date arithmetic, truncation and formatting.

    Covers all four temporal types: date, timestamp, timestamp without time zone and time of day.
    Results do not depend on the session time zone.
    """
    date_col = col("cal_date")
    return _select_derived_columns(
        load(spark, data_dir, "all_types"),
        "int_req",
        days_later=date_add(date_col, 30),
        days_earlier=date_sub(date_col, 7),
        year_no=year(date_col),
        quarter_no=quarter(date_col),
        month_no=month(date_col),
        month_start=trunc(date_col, "month"),
        year_start=trunc(date_col, "year"),
        ts_hour=temporal.truncate(col("ts"), TimestampType(), "HOUR"),
        dt_day=temporal.truncate(col("dt"), TimestampNTZType(), "DAY"),
        dt_text=temporal.format_datetime(col("dt")),
        time_text=temporal.format_time(col("tm")),
    )


def string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply case conversion, trim, pad, search, substring and concat functions to question titles.

    Lengths and positions are in code points. Case conversion uses locale-independent Unicode rules.
    """
    title = col("title")
    return _select_derived_columns(
        load(spark, data_dir, "questions"),
        "question_id",
        n_chars=length(title),
        first_code=F.ascii(title),
        lowered=lower(title),
        uppered=upper(title),
        capitalized=initcap(title),
        trimmed=trim(title),
        left_trimmed=ltrim(title),
        right_trimmed=rtrim(title),
        left_padded=lpad(title, 30, "*"),
        right_padded=rpad(title, 30, "*"),
        translated=translate(title, "-_?", "  "),
        the_position=instr(title, "the"),
        middle=substring(title, 3, 10),
        labelled=concat(col("question_id").cast("string"), lit(":"), title),
    )


def pattern_and_format_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive URL hosts, masked titles, formatted sizes and Base64 titles from the images table.

    Formatting is locale-independent, and each result is null if any of its inputs is null.
    """
    size_text = format_number("original_size", 0)
    encoded = text.to_base64(col("title"))
    caption = format_string("%s: %s bytes", "image_id", size_text)
    return _select_derived_columns(
        load(spark, data_dir, "images"),
        "image_id",
        host=text.extract_url_host(col("original_url")),
        masked_title=regexp_replace("title", "[0-9]+", "#"),
        size_text=size_text,
        caption=when(col("original_size").isNotNull(), caption),
        title_base64=encoded,
        title_decoded=text.from_base64(encoded),
    )


def cast_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast a free-form string column to each candidate type and infer the type of each value.

    Useful for profiling a column before choosing its type. Casts are strict: strings that are not
    in the target type's standard format return null.
    """
    value = trim("raw_value")
    converted = _select_derived_columns(
        load(spark, data_dir, "persons"),
        "person_id",
        as_integer=casts.to_integer(value),
        as_double=casts.to_double(value),
        as_decimal=casts.to_decimal(value, 18, 2),
        as_boolean=casts.to_boolean(value),
        as_date=casts.to_date(value),
        as_timestamp=casts.to_timestamp(value),
        stripped=value,
    )
    inferred_type = coalesce(
        *(
            when(col(f"as_{type_name}").isNotNull(), type_name)
            for type_name in ("integer", "double", "boolean", "date", "timestamp")
        ),
        when(col("stripped") != "", "text").otherwise("missing"),
    )
    display_value = coalesce(col("as_integer").cast("string"), "stripped", lit("n/a"))
    return converted.withColumns({"kind": inferred_type, "shown": display_value}).drop(
        "stripped"
    )


def _select_derived_columns(df: DataFrame, key: str, **columns: Column) -> DataFrame:
    return df.select(key, *(column.alias(name) for name, column in columns.items()))
