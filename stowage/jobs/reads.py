"""Table read jobs: column pruning, filters, nested fields, custom schemas and balanced splits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    inline,
    length,
    spark_partition_id,
)

from stowage.catalog.table import ExternalFiles
from stowage.catalog.types import SchemaSpec
from stowage.functions.temporal import utc_timestamp_literal, timestamp_ntz_literal
from stowage.jobs.inputs import load, prepare_warehouse
from stowage.operators.selection import summarize_matches
from stowage.operators.sets import explode_by_condition, union_with_label

NARROW_SCHEMA = """
    int_req bigint,
    int_null int,
    int_struct_arr array<struct<i: int>>,
    nested_struct struct<
        inner_struct: struct<int_null: tinyint, str: string, bl: boolean>,
        str: string,
        int_null: smallint>
"""


def read_filtered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short words that occur once or belong to an undated corpus.

    Rows must satisfy both the ``filter`` read option and the DataFrame filter. The table is read
    by name, and only the selected or filtered columns are scanned.
    """
    warehouse = prepare_warehouse(spark, data_dir, "corpus_words")
    words = warehouse.read(
        "source.corpus_words", filter="word_count = 1 OR corpus_date = 0"
    )
    return words.filter(length("word") <= 6).select("word_count", "word")


def read_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter on nested struct fields, reading only the referenced subfields.

    Rows with a null struct anywhere on a filtered path are dropped.
    """
    df = prepare_warehouse(spark, data_dir, "all_types").read("source.all_types")
    outer = col("nested_struct")
    inner = col("nested_struct.inner_struct")
    return df.filter(inner["bl"] & (outer["int_null"] > 0)).select(
        "int_req",
        outer["str"].alias("outer_str"),
        inner["str"].alias("inner_str"),
        inner["int_null"].alias("inner_int"),
    )


def flatten_friend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention count, distinct person count and friend age range for each link.

    Both levels of nested arrays are exploded, and each occurrence of a link counts as one mention.
    """
    friends = load(spark, data_dir, "persons").select("person_id", inline("friends"))
    mentions = friends.select("person_id", "age", inline("links")).dropna(subset="uri")
    return mentions.groupBy("uri").agg(
        count("*").alias("mentions"),
        count_distinct("person_id").alias("person_count"),
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
    )


def read_user_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table with a custom schema that narrows integer types and reorders struct fields.

    This adapts a table to the types an application expects. Fields are matched by name, and
    integers that overflow are truncated to their low-order bits.
    """
    return prepare_warehouse(spark, data_dir, "all_types").read(
        "source.all_types", schema=NARROW_SCHEMA
    )


def read_as_external_tables(
    spark: SparkSession, folders: Sequence[ExternalFiles], schema: SchemaSpec
) -> DataFrame:
    """Create an external table over each folder, one per file format, and return their union."""
    warehouse = prepare_warehouse(spark)
    tables = {}
    for files in folders:
        warehouse.create_external_table(f"external.{files.format}", files, schema)
        tables[files.format] = warehouse.read(f"external.{files.format}")
    return union_with_label("file_format", tables)


def read_balanced_splits(
    spark: SparkSession, data_dir: str, splits: int = 5
) -> DataFrame:
    """Read trips with fixed parallelism and return the size of each split.

    Balanced splits matter when each one is processed by a dedicated connection or worker.
    """
    trips = prepare_warehouse(spark, data_dir, "bike_trips").read(
        "source.bike_trips", preferred_min_parallelism=splits, max_parallelism=splits
    )
    split_sizes = (
        trips.select(spark_partition_id().alias("split_no"), "duration_sec")
        .groupBy("split_no")
        .agg(
            count("*").alias("row_count"), F.sum("duration_sec").alias("total_seconds")
        )
    )
    split_ids = spark.range(splits).select(col("id").cast("int").alias("split_no"))
    return split_ids.join(split_sizes, "split_no", "left").fillna(0)


def filter_predicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching row count and the first matching words for each filter predicate.

    This shows the selectivity of each predicate. Predicates with no matches are still included.
    """
    word_count = col("word_count")
    corpus = col("corpus")
    predicates = {
        "eq": word_count == 4,
        "gt": word_count > 3,
        "ge": word_count >= 2,
        "lt": word_count < 3,
        "le": word_count <= 5,
        "in": word_count.isin(8, 9),
        "not_in": ~word_count.isin(8, 9),
        "is_null": word_count.isNull(),
        "not_null": word_count.isNotNull(),
        "and": (word_count == 4) & (corpus == "gatheredverse"),
        "or": (word_count == 4) | (corpus > "gatheredverse"),
        "starts": corpus.startswith("king"),
        "ends": corpus.endswith("king"),
        "contains": corpus.contains("king"),
    }
    summary = summarize_matches(
        load(spark, data_dir, "corpus_words"), predicates, "word", 3
    )
    return summary.toDF("predicate", "row_count", "first_words")


def filter_typed_and_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records matching each of several typed, null-safe and string literal predicates.

    Timestamps are compared at microsecond precision regardless of the session time zone. Null never
    equals the empty string, and ``%`` and ``_`` are wildcards only in LIKE patterns.
    """
    text = col("str")
    inner_text = col("nested_struct.str")
    predicates = {
        "equal": text == inner_text,
        "null_safe": text.eqNullSafe(inner_text),
        "instant": col("ts") == utc_timestamp_literal("2023-01-09 10:00:00"),
        "local_time": col("dt") < timestamp_ntz_literal("2023-10-25 10:00:00"),
        "date_in": col("cal_date").isin(date(2023, 12, 31), date(2024, 2, 29)),
        "not_in": ~col("int_null").isin(0, 127),
        "null_struct": col("nested_struct").isNull(),
        "literal": text.contains("%_"),
        "quote": text.startswith("o'"),
        "pattern": text.like("_al%"),
    }
    df = load(spark, data_dir, "all_types")
    return explode_by_condition(df, "predicate", predicates).select(
        "predicate", "int_req"
    )
