"""Tests for column type declarations and write/read round trips of each type."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import DenseMatrix, Matrices, SparseMatrix, Vectors
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType, DecimalType, StructType

from stowage import mark_as, with_descriptions
from stowage.catalog.types import parse_schema, to_storage_schema
from stowage.errors import SchemaMismatch, UnsupportedType
from stowage.functions import linalg
from stowage.options import Options
from tests.support import assert_rows_equal, collect_rows, parse_utc


def parse_field_type(options=Options(), **field) -> DataType:
    return parse_schema([{"name": "amount", **field}], options)["amount"].dataType


@pytest.mark.parametrize(
    ("field", "digits"),
    [
        ({"type": "NUMERIC"}, (38, 9)),
        ({"type": "NUMERIC", "precision": 10, "scale": 2}, (10, 2)),
        ({"type": "NUMERIC", "precision": 20}, (20, 0)),
        ({"type": "NUMERIC", "precision": "31"}, (31, 2)),
        ({"type": "NUMERIC", "scale": 5}, (34, 5)),
        ({"type": "BIGNUMERIC", "precision": 38, "scale": 38}, (38, 38)),
    ],
)
def test_resolves_decimal_precision_and_scale(field, digits):
    assert parse_field_type(**field) == DecimalType(*digits)


def test_rejects_excess_decimal_precision_with_hint():
    for field in ({}, {"precision": 39, "scale": 2}):
        with pytest.raises(UnsupportedType, match="amount.*bigNumericDefaultPrecision"):
            parse_field_type(type="BIGNUMERIC", **field)
    options = Options(big_numeric_default_precision=30, big_numeric_default_scale=10)
    assert parse_field_type(options, type="BIGNUMERIC") == DecimalType(30, 10)


def test_rejects_files_with_excess_decimal_precision_with_hint(warehouse, tmp_path):
    path = tmp_path / "wide.parquet"
    pq.write_table(
        pa.table({"amount": pa.array([Decimal(1)], pa.decimal256(76, 38))}), path
    )
    with pytest.raises(UnsupportedType, match="38 digits"):
        warehouse.create_external_table("wide", str(path))


def test_parses_field_modes_and_nested_records():
    nested_fields = [
        {"name": "at", "type": "DATETIME", "mode": "REQUIRED", "description": "When"}
    ]
    schema = parse_schema(
        [
            {
                "name": "visits",
                "type": "RECORD",
                "mode": "REPEATED",
                "fields": nested_fields,
            }
        ]
    )
    assert schema.simpleString() == "struct<visits:array<struct<at:timestamp_ntz>>>"
    (field,) = schema["visits"].dataType.elementType
    assert (field.nullable, field.metadata["description"]) == (False, "When")


@pytest.mark.parametrize(
    "kind", ["interval day", "variant", "void", "array<interval year>"]
)
def test_rejects_unsupported_storage_types(spark, kind):
    with pytest.raises(UnsupportedType, match="odd"):
        to_storage_schema(parse_schema(f"odd {kind}"))


def test_enforces_max_nesting_depth(spark):
    def make_nested_schema(depth: int) -> StructType:
        return parse_schema(
            "a " + "struct<a: " * (depth - 1) + "int" + ">" * (depth - 1)
        )

    to_storage_schema(make_nested_schema(15))
    with pytest.raises(UnsupportedType, match="15 levels"):
        to_storage_schema(make_nested_schema(16))


@pytest.mark.parametrize(
    "method", [{}, {"write_method": "indirect", "intermediate_format": "orc"}], ids=str
)
def test_extreme_values_round_trip_and_numeric_types_widen(spark, warehouse, method):
    schema = """tiny tinyint, small smallint, ints array<int>, single float, bytes binary,
        day date, at timestamp, local timestamp_ntz, exact struct<d: decimal(38,38)>,
        `a.b` string"""
    min_decimal = Decimal("-0." + "9" * 38)
    times = (
        date(1, 1, 1),
        parse_utc("1582-10-10 00:00:00.000001"),
        datetime(9999, 12, 31, 23, 59, 59, 9),
    )
    rows = [
        (-128, 32767, [None, 1], float("nan"), b"\0\xff", *times, (min_decimal,), ""),
        (None,) * 10,
    ]
    source_df = spark.createDataFrame(rows, schema)
    if method:
        # ORC uses the Julian calendar before the 1582 cutover, so October 5-14 do not exist.
        source_df = source_df.withColumn("at", col("at") + expr("INTERVAL 10 DAYS"))
    warehouse.write(source_df, "typed", **method)
    stored_df = warehouse.read("typed")
    assert_rows_equal(stored_df, source_df)
    numeric_types = [dtype for _, dtype in stored_df.dtypes[:4]]
    assert numeric_types == ["bigint", "bigint", "array<bigint>", "double"]


def test_descriptions_logical_types_and_labels_round_trip(spark, warehouse):
    df = spark.createDataFrame([(1, "{}")], "id long, doc string")
    df = with_descriptions(mark_as(df, "doc", "JSON"), {"doc": "The payload"})
    warehouse.write(df, "docs", description="Payloads", labels={"team": "a"})
    warehouse.write(
        spark.sql("SELECT 2 AS id"), "docs", "overwrite", labels={"tier": "b"}
    )

    metadata = warehouse.read("docs").schema["doc"].metadata
    assert metadata == {
        "sqlType": "JSON",
        "description": "The payload",
        "comment": "The payload",
    }
    table = warehouse.table("docs")
    assert (table.description, table.labels) == ("Payloads", {"team": "a", "tier": "b"})
    with pytest.raises(UnsupportedType):
        mark_as(df, "id", "JSON")


def test_overwrite_updates_but_never_clears_column_description(spark, warehouse):
    for descriptions in ({"id": "A number"}, {"id": "The key"}, {}):
        warehouse.write(
            with_descriptions(spark.range(1), descriptions), "t", "overwrite"
        )
    assert warehouse.read("t").schema["id"].metadata["description"] == "The key"


def test_maps_are_stored_as_arrays_and_read_as_maps(spark, warehouse):
    maps = [({"a": 1, "b": None},), ({},), (None,)]
    warehouse.write(spark.createDataFrame(maps, "m map<string, int>"), "maps")
    entry_type = warehouse.table("maps").schema["m"].dataType.elementType
    assert [(f.name, f.nullable) for f in entry_type] == [
        ("key", False),
        ("value", True),
    ]
    assert warehouse.read("maps").dtypes == [("m", "map<string,bigint>")]
    assert sorted(map(tuple, warehouse.read("maps").collect()), key=str) == sorted(
        maps, key=str
    )
    arrays_df = warehouse.read("maps", allow_map_type_conversion=False)
    assert arrays_df.dtypes == [("m", "array<struct<key:string,value:bigint>>")]


def test_map_conversion_keeps_last_value_per_key_and_drops_null_keys(spark, warehouse):
    entries = [("b", 1), None, (None, 2), ("", 3), ("B", 4), ("b", None)]
    df = spark.createDataFrame(
        [(entries,)], "m array<struct<key: string, value: long>>"
    )
    warehouse.write(df, "entries")
    assert warehouse.read("entries").first().m == {"b": None, "": 3, "B": 4}


def test_vectors_and_matrices_preserve_dense_or_sparse_format(spark, warehouse):
    csr_matrix = SparseMatrix(2, 2, [0, 1, 2], [1, 0], [5.0, 6.0], isTransposed=True)
    rows = [
        (0, Vectors.dense(1.0, 0.0), Matrices.dense(2, 2, [1.0, 2.0, 3.0, 4.0])),
        (1, Vectors.sparse(3, {2: 0.1}), Matrices.sparse(2, 2, [0, 0, 1], [0], [7.0])),
        (2, Vectors.sparse(1, {}), csr_matrix),
        (3, None, None),
    ]
    warehouse.write(spark.createDataFrame(rows, ["id", "v", "m"]), "features")
    stored_df = warehouse.read("features")
    assert [repr(tuple(row)) for row in stored_df.orderBy("id").collect()] == list(
        map(repr, rows)
    )
    v, m = col("v"), col("m")
    cells = linalg.vector_cells(v).alias("v"), linalg.matrix_cells(m).alias("m")
    assert_rows_equal(
        stored_df.select("id", *cells, linalg.is_sparse(m), linalg.stored_count(v)),
        [
            (0, [1.0, 0.0], [1.0, 3.0, 2.0, 4.0], False, 2),
            (1, [0.0, 0.0, 0.1], [0.0, 7.0, 0.0, 0.0], True, 1),
            (2, [0.0], [0.0, 5.0, 6.0, 0.0], True, 0),
            (3, None, None, None, None),
        ],
    )


def test_matrix_cells_match_numpy_in_every_storage_order(spark):
    rng, matrices = np.random.default_rng(0), []
    for num_rows, num_cols in ((0, 0), (1, 5), (4, 1), (3, 4)):
        values = rng.choice([0.0, 0.0, 1.5, -2.0], num_rows * num_cols)
        dense = DenseMatrix(num_rows, num_cols, values)
        sparse = dense.toSparse()
        csc_arrays = sparse.colPtrs, sparse.rowIndices, sparse.values
        matrices += [
            dense,
            DenseMatrix(num_rows, num_cols, values, isTransposed=True),
            sparse,
        ]
        matrices.append(
            SparseMatrix(num_cols, num_rows, *csc_arrays, isTransposed=True)
        )
    df = spark.createDataFrame(enumerate(matrices), ["id", "m"])
    expected = [(i, m.toArray().flatten().tolist()) for i, m in enumerate(matrices)]
    assert_rows_equal(df.select("id", linalg.matrix_cells(col("m"))), expected)


def test_read_schema_narrows_types_reorders_fields_and_preserves_nulls(
    spark, warehouse
):
    rows = [(2**31, [(128, "x"), None, (None, None)]), (-1, []), (None, None)]
    warehouse.write(
        spark.createDataFrame(rows, "n long, l array<struct<i: long, s: string>>"), "t"
    )
    narrowed_df = warehouse.read(
        "t", schema="l array<struct<s: string, i: tinyint>>, n int"
    )
    assert_rows_equal(
        narrowed_df,
        [([("x", -128), None, (None, None)], -(2**31)), ([], -1), (None, None)],
    )
    with pytest.raises(SchemaMismatch, match="missing"):
        warehouse.read("t", schema="missing int")


def test_time_and_datetime_can_be_read_as_strings(spark, warehouse):
    columns = [{"name": "t", "type": "TIME"}, {"name": "d", "type": "DATETIME"}]
    warehouse.create_table("times", columns)
    source_df = spark.sql("SELECT '1:2:3.4' AS t, '0001-1-1T1:22:24.999888' AS d")
    warehouse.write(source_df, "times", "append")
    strings_df = warehouse.read("times", schema="t string, d string")
    assert collect_rows(strings_df) == [
        ("01:02:03.400000", "0001-01-01T01:22:24.999888")
    ]
