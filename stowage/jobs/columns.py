"""Round-trip jobs for all column types, covering descriptions, maps, JSON and vectors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
)

from stowage.catalog.types import mark_as, with_descriptions, with_required
from stowage.functions import documents, linalg
from stowage.jobs.inputs import TargetWarehouse, load, prepare_warehouse

DESCRIPTIONS = {
    "int_req": "The record's number",
    "tm": "A time of day, in microseconds since midnight",
    "json_f": "A JSON document, as it was written",
}


def copy_all_types(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Copy data of every supported type into a table with column descriptions and labels.

    Returns the copy as read from the table. Key-value arrays are not converted to maps, which
    would drop duplicate and null keys.
    """
    warehouse = prepare_warehouse(spark, data_dir, "all_types", into=into)
    df = warehouse.read("source.all_types", allow_map_type_conversion=False)
    df = mark_as(mark_as(df, "json_f", "JSON"), "tm", "TIME")
    df = with_descriptions(df, DESCRIPTIONS)
    warehouse.create_table("copy", with_required(df.schema, "int_req"))
    warehouse.write(df, "copy", "append", labels={"copied_from": "all_types"})
    return warehouse.read("copy", allow_map_type_conversion=False)


def map_column_round_trip(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Read key-value arrays as maps, write them to a table, and query the stored maps.

    Entries with null keys are dropped, and the last value is kept for duplicate keys.
    """
    warehouse = prepare_warehouse(spark, data_dir, "all_types", into=into)
    warehouse.write(
        warehouse.read("source.all_types").select("int_req", "map_field"), "maps"
    )
    map_col = col("map_field")
    return warehouse.read("maps").select(
        "int_req",
        sort_array(map_entries(map_col)).alias("entries"),
        size(map_col).alias("key_count"),
        map_col["b"].alias("b_value"),
    )


def json_column_fields(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Write a JSON column and extract typed fields from it, parsing each document once.

    A missing or mistyped field yields null without affecting the other fields. Types are not
    coerced, so numeric strings are not treated as numbers.
    """
    warehouse = prepare_warehouse(spark, into=into)
    df = load(spark, data_dir, "all_types").select("int_req", "json_f")
    warehouse.write(mark_as(df, "json_f", "JSON"), "documents")
    parsed = documents.parse_document(col("json_f")).alias("document")
    document = col("document")
    return (
        warehouse.read("documents")
        .select("int_req", parsed)
        .select(
            "int_req",
            documents.string_at(document, "$.key").alias("key_text"),
            documents.integer_at(document, "$.value").alias("value_int"),
            documents.string_at(document, "$.geo.zone").alias("zone"),
            documents.length_at(document, "$.tags").alias("tag_count"),
        )
    )


def store_and_unpack(df: DataFrame, key: str) -> DataFrame:
    """Write vector and matrix columns, read them back, and unpack each value into its own row."""
    warehouse = prepare_warehouse(df.sparkSession)
    warehouse.write(df, "features")
    stored_df = warehouse.read("features")
    feature_structs = []
    for field in stored_df.drop(key).schema:
        value = col(field.name)
        to_array = (
            linalg.vector_cells
            if field.dataType == VectorUDT()
            else linalg.matrix_cells
        )
        feature_structs.append(
            struct(
                lit(field.name).alias("form"),
                linalg.stored_count(value).alias("stored_count"),
                to_array(value).alias("cells"),
            )
        )
    return stored_df.select(key, inline(array(*feature_structs)))
