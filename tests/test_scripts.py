"""Tests that SQL scripts operate on the same tables as the rest of the Warehouse API."""

from __future__ import annotations

import pytest
from pyspark.errors import ParseException

from stowage import Kind
from stowage.catalog.partitioning import TimePartitioning
from stowage.errors import (
    AlreadyExists,
    InvalidOption,
    OperationNotAllowed,
    NotFound,
    ConstraintViolation,
    SchemaMismatch,
)
from stowage.jobs import catalogs
from tests.support import assert_rows_equal, collect_column, list_data_files


def test_created_tables_are_listed_readable_and_tracked_in_lineage(spark, warehouse):
    warehouse.write(spark.range(3), "numbers")
    warehouse.run_script(
        """
        CREATE NAMESPACE reports COMMENT 'Made at night 😀';
        -- select; this is no statement
        CREATE TABLE IDENTIFIER(:table) COMMENT 'A (small) table' TBLPROPERTIES ('team' = 'a') AS
        WITH large AS (SELECT * FROM numbers WHERE id > 0) SELECT id, :note AS note FROM large;
        CREATE TABLE IF NOT EXISTS reports.large AS SELECT 'ignored' AS id;
        CREATE VIEW reports.total AS SELECT sum(id) AS total FROM large;
        """,
        {"table": "reports.large", "note": "it's; \\ :note"},
    )
    assert warehouse.catalog.namespace_comment("reports") == "Made at night 😀"
    large_table, total_view = warehouse.catalog.tables("reports")
    assert (large_table.description, large_table.labels) == (
        "A (small) table",
        {"team": "a"},
    )
    assert_rows_equal(
        warehouse.read("reports.large"), [(1, "it's; \\ :note"), (2, "it's; \\ :note")]
    )
    assert_rows_equal(warehouse.sql(f"TABLE {total_view.name}"), [(3,)])
    assert collect_column(warehouse.lineage("reports.large"), "input_table") == [
        "main.shop.numbers"
    ]


def test_inserts_commit_new_versions_and_preserve_partitioning(warehouse):
    warehouse.run_script("""
        CREATE TABLE t (id bigint NOT NULL, at date, x double) PARTITIONED BY (months(at));
        INSERT INTO t VALUES (1, DATE '2024-01-05', 1.5), (2, DATE '2024-02-05', 2);
        INSERT INTO TABLE t (x, id) VALUES (NULL, 3);
        INSERT INTO t BY NAME SELECT at, id + 10 AS id FROM t WHERE id = 1;
        """)
    table = warehouse.table("t")
    assert (table.version, table.partitioning) == (4, TimePartitioning("at", "MONTH"))
    assert_rows_equal(
        warehouse.read("t").drop("at"), [(1, 1.5), (2, 2.0), (3, None), (11, None)]
    )
    assert_rows_equal(
        warehouse.partitions("t"), [("202401", 2), ("202402", 1), ("__NULL__", 1)]
    )
    warehouse.run_script("INSERT OVERWRITE t (SELECT * FROM t WHERE id = 2);")
    assert collect_column(warehouse.read("t"), "id") == [2]


@pytest.mark.parametrize(
    ("script", "error"),
    [
        ("INSERT INTO t VALUES ('1');", SchemaMismatch),
        ("INSERT INTO t VALUES (1, 2);", SchemaMismatch),
        ("INSERT INTO t SELECT array(1);", SchemaMismatch),
        ("INSERT INTO t VALUES (1), (NULL);", ConstraintViolation),
        ("INSERT INTO missing VALUES (1);", NotFound),
        ("DROP TABLE IF EXISTS missing; DROP TABLE missing; DROP TABLE t;", NotFound),
        ("CREATE TABLE t AS SELECT 1 AS id;", AlreadyExists),
        ("DROP TABLE t; ALTER TABLE t RENAME TO u;", OperationNotAllowed),
        ("DROP TABLE t; DROP;", ParseException),
        ("DROP TABLE IDENTIFIER(:unknown);", InvalidOption),
        ("DROP TABLE IDENTIFIER(:hostile);", InvalidOption),
    ],
)
def test_failed_script_has_no_side_effects(warehouse, script, error):
    created = warehouse.create_table("t", "id long NOT NULL")
    with pytest.raises(error):
        # The parameter value simulates a SQL injection attempt.
        warehouse.run_script(script, {"hostile": "t`; DROP TABLE `t"})
    assert (warehouse.catalog.tables("shop"), list_data_files(warehouse)) == (
        [created],
        set(),
    )


def test_field_mode_check_can_be_disabled(warehouse):
    warehouse.create_table("t", "one long NOT NULL, many array<long>")
    options = {"enableModeCheckForSchemaFields": "false"}
    warehouse.run_script("INSERT INTO t SELECT array(1), 2;", **options)
    for values, error_message in (
        ("1, 2", "more than one"),
        ("CAST(NULL AS int)", "is null"),
    ):
        with pytest.raises(ConstraintViolation, match=error_message):
            warehouse.run_script(f"INSERT INTO t SELECT array({values}), 2;", **options)
    assert_rows_equal(warehouse.read("t"), [(1, [2])])


def test_alias_reads_and_writes_target_table_without_copying_data(spark, warehouse):
    warehouse.write(spark.range(2), "other.t")
    files = list_data_files(warehouse)
    warehouse.run_script("CREATE TABLE m USING stowage OPTIONS (table 'other.t');")
    (alias,) = warehouse.catalog.tables("shop")
    assert (alias.kind, list_data_files(warehouse)) == (Kind.ALIAS, files)
    warehouse.run_script("INSERT INTO m SELECT id + 2 FROM m;")
    assert collect_column(warehouse.read("m"), "id") == [0, 1, 2, 3]
    warehouse.run_script("DROP NAMESPACE shop CASCADE; DROP NAMESPACE IF EXISTS shop;")
    assert (warehouse.exists("m"), warehouse.count("other.t")) == (False, 4)


def test_dropping_external_table_preserves_files(warehouse, tmp_path):
    (path := tmp_path / "it's here.csv").write_text("note\na;b\n")
    create_sql = (
        "CREATE TABLE t (note string) USING csv OPTIONS (header true) LOCATION :path;"
    )
    warehouse.run_script(create_sql, {"path": str(path)})
    assert_rows_equal(warehouse.read("t"), [("a;b",)])
    warehouse.run_script("DROP TABLE t;")
    assert path.exists() and not warehouse.exists("t")


def test_tables_persist_after_script_jobs_finish(spark, warehouse, data_root):
    data_dir = str(data_root / "sf0.001")
    report_df = catalogs.sql_script_nightly_load(spark, data_dir, into=warehouse)
    catalogs.catalog_create_as_select(spark, data_dir, "said", warehouse)
    table_names = [table.name.table for table in warehouse.catalog.tables("shop")]
    assert table_names == [
        "docks",
        "rides",
        "said",
        "said_source",
        "stations",
        "town_days",
    ]
    assert_rows_equal(warehouse.read("town_days"), report_df.drop("trips_before"))
    input_tables = collect_column(warehouse.lineage("town_days"), "input_table")
    assert input_tables == ["main.shop.rides", "main.shop.stations"]
