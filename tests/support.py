"""Test helpers for comparing results and inspecting query plans and data files."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stowage import Warehouse
from stowage.plans.inspection import walk


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB result, ignoring row order."""
    expected = run_duckdb_query(data_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(df, expected.to_pylist())


def assert_rows_equal(df: DataFrame, expected: Iterable | DataFrame) -> None:
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""
    actual_rows = collect_rows(df)
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else _normalize_and_sort(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect sorted rows, converting arrays and structs to tuples and aware timestamps to UTC."""
    return _normalize_and_sort(df.toArrow().to_pylist())


def collect_column(df: DataFrame, name: str) -> list:
    return [value for (value,) in collect_rows(df.select(name))]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def get_physical_plan(df: DataFrame) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def get_output_row_counts(df: DataFrame, node_name: str, after: str) -> list[int]:
    """Return the output row count of each ``node_name`` node downstream of an ``after`` node.

    The plan must be non-adaptive and already executed.
    """
    return [
        node.longMetric("numOutputRows").value()
        for node in walk(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == node_name
        and any(descendant.nodeName() == after for descendant in walk(node))
    ]


def get_input_files(df: DataFrame) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(urlparse(warehouse.catalog.root).path).rglob("part-*.parquet"))


def _normalize_and_sort(rows: Iterable) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict | list | tuple):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    return value


def _sort_key(value) -> tuple:
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.6e}"))
    return (0,) if value is None else (2, value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
