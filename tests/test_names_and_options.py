from __future__ import annotations

import pytest

from stowage import Warehouse
from stowage.catalog.names import TableName, is_query
from stowage.errors import InvalidOption
from stowage.options import ReadOptions, WriteOptions


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("my-project.sales.orders", ("my-project", "sales", "orders")),
        ("my-project:sales.orders", ("my-project", "sales", "orders")),
        ("example.org:team.sales.orders", ("example.org:team", "sales", "orders")),
        ("sales.orders", ("main", "sales", "orders")),
        (" orders ", ("main", "shop", "orders")),
        ("sales.last year", ("main", "sales", "last year")),
        ("`p.sales.orders from 2023`", ("p", "sales", "orders from 2023")),
    ],
)
def test_parses_supported_table_name_formats(text, parts):
    assert TableName.parse(text, "main", "shop") == TableName(*parts)


@pytest.mark.parametrize(
    "text", ["", "``", "sales.", ".orders", "a:orders", "a..b", "../x.y.z"]
)
def test_rejects_malformed_table_names(text):
    with pytest.raises(InvalidOption):
        TableName.parse(text, "main", "shop")


def test_unqualified_table_name_requires_default_dataset():
    with pytest.raises(InvalidOption, match="no dataset"):
        TableName.parse("orders", "main")


def test_table_name_prevents_path_traversal():
    assert TableName.parse("a/b*{c}", "p/q", "d").folder == "p%2Fq/d/a%2Fb%2A%7Bc%7D"
    for project, dataset in (("..", "shop"), ("main", "..")):
        with pytest.raises(InvalidOption):
            str(TableName.parse("orders", project, dataset).folder)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("SELECT 1", True),
        ("  with a as (select 1)\nselect * from a", True),
        ("-- a comment\nselect\tx from t", True),
        ("sales.orders", False),
        ("sales.selected", False),
        ("sales.last year", False),
        ("`sales.orders from 2023`", False),
        ("", False),
    ],
)
def test_is_query_distinguishes_sql_from_table_names(text, expected):
    assert is_query(text) is expected


def test_options_normalize_keys_and_parse_string_values(spark):
    raw_options = {
        "viewsEnabled": "TRUE",
        "MAXPARALLELISM": "4",
        "NamedParameters.x": "INT64:1",
    }
    assert ReadOptions.parse(spark, raw_options) == ReadOptions(
        views_enabled=True, max_parallelism=4, named_parameters={"x": "INT64:1"}
    )
    write_options = WriteOptions.parse(
        spark, {"clusteredFields": "a, b", "partitionType": "hour"}
    )
    assert (write_options.clustered_fields, write_options.partition_type) == (
        ("a", "b"),
        "HOUR",
    )


def test_warehouse_falls_back_to_session_dataset(spark, settings, tmp_path):
    settings("spark.stowage.dataset", "shared")
    for dataset, expected in ((None, "shared"), ("own", "own")):
        warehouse = Warehouse(spark, str(tmp_path), dataset=dataset)
        assert warehouse.create_table("t", "id long").name.dataset == expected
        assert warehouse.drop("t")


def test_explicit_options_override_session_defaults(spark, settings):
    settings("spark.stowage.viewsEnabled", "true")
    settings("spark.stowage.labels.team", "rides")
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert ReadOptions.parse(spark, {}).views_enabled
    assert not ReadOptions.parse(spark, {"views_enabled": False}).views_enabled
    write_options = WriteOptions.parse(spark, {"labels": {"use": "test"}})
    assert write_options.labels == {"team": "rides", "use": "test"}
    assert write_options.partition_overwrite_mode == "DYNAMIC"


@pytest.mark.parametrize(
    "given",
    [
        {"partitionFeld": "day"},
        {"mode": "replace"},
        {"mode.x": "append"},
        {"intermediateFormat": "csv"},
        {"allowFieldAddition": "yes"},
        {"partitionRangeInterval": 0},
    ],
)
def test_rejects_unknown_options_and_invalid_values(spark, given):
    with pytest.raises(InvalidOption, match=next(iter(given))):
        WriteOptions.parse(spark, given)
