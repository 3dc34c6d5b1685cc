"""Catalog jobs that manage tables using SQL scripts and namespaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from stowage.jobs.inputs import TargetWarehouse, load, prepare_warehouse
from stowage.operators.sets import union_with_label
from stowage.session import run_concurrently, create_small_dataframe
from stowage.sources.parameters import substitute_parameters

CREATE_MAPPED_TABLE = (
    "CREATE TABLE IDENTIFIER(:mapped) USING stowage OPTIONS (table :source);"
)
DROP_MAPPED_TABLE = "DROP TABLE IDENTIFIER(:mapped);"

MENTIONS = """
    SELECT word, sum(word_count) AS word_count
    FROM IDENTIFIER(:mapped)
    WHERE word = 'spark'
    GROUP BY word
"""

CREATE_AS_SELECT = (
    f"{CREATE_MAPPED_TABLE} CREATE TABLE IDENTIFIER(:table) AS {MENTIONS};"
)

CREATE_AND_INSERT = """
    CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace);
    CREATE TABLE IDENTIFIER(:table) (id bigint, data string);
    INSERT INTO IDENTIFIER(:table) VALUES (1, 'one');
    INSERT INTO IDENTIFIER(:table) SELECT question_id, title FROM source.questions;
"""

DAILY_TOWN_TOTALS = """
    SELECT landmark, start_day, sum(trips) AS trips, sum(seconds) AS total_seconds
    FROM (
        SELECT start_station_id,
               date_from_unix_date(floor(unix_seconds(start_date) / 86400)) AS start_day,
               count(*) AS trips, sum(duration_sec) AS seconds
        FROM IDENTIFIER(:rides)
        GROUP BY ALL
    ) LEFT JOIN IDENTIFIER(:mapped) ON station_id = start_station_id
    GROUP BY ALL
"""

NIGHTLY_LOAD = f"""
    INSERT INTO IDENTIFIER(:rides) BY NAME
    SELECT * FROM IDENTIFIER(:delivery) LEFT ANTI JOIN IDENTIFIER(:rides) USING (trip_id);
    {CREATE_MAPPED_TABLE}
    CREATE TABLE IDENTIFIER(:report) AS {DAILY_TOWN_TOTALS};
    DROP TABLE IDENTIFIER(:delivery);
"""

NAMESPACES = {
    "rides": "Bike sharing",
    "texts": "Words and questions",
    "scratch": "Short-lived",
}
NAMESPACE_TABLES = {
    "rides.stations": "bike_stations",
    "rides.trips": "bike_trips",
    "texts.words": "corpus_words",
    "texts.asked": "questions",
    "scratch.stations": "bike_stations",
}


def catalog_create_as_select(
    spark: SparkSession,
    data_dir: str,
    table: str = "mentions",
    into: TargetWarehouse = None,
) -> DataFrame:
    """Register ``corpus_words`` as a mapped table and run CREATE TABLE AS SELECT against it.

    Demonstrates deriving a table in pure SQL. The source is not copied, and the target table is
    created even if the query returns no rows.
    """
    warehouse = prepare_warehouse(spark, data_dir, "corpus_words", into=into)
    params = {
        "source": "source.corpus_words",
        "mapped": f"{table}_source",
        "table": table,
    }
    warehouse.run_script(CREATE_AS_SELECT, params)
    return warehouse.read(table)


def catalog_create_and_insert(
    spark: SparkSession,
    data_dir: str,
    table: str = "titles",
    namespace: str = "custom",
    into: TargetWarehouse = None,
) -> DataFrame:
    """Create a table in the default namespace and one in a new namespace, and insert into both.

    Both tables use the same parameterized script, which inserts a literal row followed by the ID
    and title of every question.
    """
    warehouse = prepare_warehouse(spark, data_dir, "questions", into=into)
    dfs_by_kind = {}
    for kind, dataset in {
        "default": warehouse.catalog.dataset,
        "custom": namespace,
    }.items():
        params = {"namespace": dataset, "table": f"{dataset}.{table}"}
        warehouse.run_script(CREATE_AND_INSERT, params)
        dfs_by_kind[kind] = warehouse.read(params["table"])
    return union_with_label("namespace_kind", dfs_by_kind)


def catalog_mapped_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "words",
    into: TargetWarehouse = None,
) -> DataFrame:
    """Query ``corpus_words`` through a mapped table, drop the mapping, and count the source rows.

    A mapped table only references its source; the count confirms that dropping it deletes no data.
    """
    warehouse = prepare_warehouse(spark, data_dir, "corpus_words", into=into)
    params = {"source": "source.corpus_words", "mapped": table}
    warehouse.run_script(CREATE_MAPPED_TABLE, params)
    mentions_df = warehouse.sql(substitute_parameters(MENTIONS, params)).toDF(
        "word", "total_count"
    )
    warehouse.run_script(DROP_MAPPED_TABLE, params)
    return mentions_df.withColumn(
        "source_rows", lit(warehouse.count(params["source"])).cast("long")
    )


def sql_script_nightly_load(
    spark: SparkSession,
    data_dir: str,
    table: str = "town_days",
    into: TargetWarehouse = None,
) -> DataFrame:
    """Incrementally load new trips with a SQL script and return its report of daily town totals.

    The script's input tables are written, and its output is read, through the Python API.
    ``trips_before`` is the trip count from a snapshot taken before the script's insert.
    """
    warehouse = prepare_warehouse(spark, into=into)
    inputs = {
        "rides": "bike_trips",
        "delivery": "trip_reloads",
        "stations": "bike_stations",
    }

    def populate_table(name: str) -> int:
        df = load(spark, data_dir, inputs[name])
        partition_col = "start_date" if name == "rides" else None
        return warehouse.write(df, name, partition_field=partition_col).commit_time_ms

    snapshot_time_ms = max(run_concurrently(spark, populate_table, inputs))
    params = {
        "rides": "rides",
        "delivery": "delivery",
        "source": "stations",
        "report": table,
    }
    warehouse.run_script(NIGHTLY_LOAD, params | {"mapped": "docks"})

    report_query = substitute_parameters(
        DAILY_TOWN_TOTALS, params | {"mapped": "stations"}
    )
    before_df = warehouse.sql(
        report_query, snapshot_time_millis=snapshot_time_ms
    ).select(
        struct("landmark", "start_day").alias("key"), col("trips").alias("trips_before")
    )
    report_df = warehouse.read(table).withColumn("key", struct("landmark", "start_day"))
    return (
        report_df.join(before_df, "key", "left").drop("key").fillna(0, "trips_before")
    )


def catalog_namespace_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate three namespaces, drop one table and one namespace, and list the remaining tables.

    Row and column counts come from table metadata, so the listing does not scan any data.
    """
    warehouse = prepare_warehouse(spark)
    catalog = warehouse.catalog
    for namespace, comment in NAMESPACES.items():
        catalog.create_namespace(namespace, comment)

    def populate_table(table: str) -> None:
        warehouse.write(load(spark, data_dir, NAMESPACE_TABLES[table]), table)

    run_concurrently(spark, populate_table, NAMESPACE_TABLES)
    warehouse.drop("texts.asked")
    catalog.drop_namespace("scratch", cascade=True)

    table_stats = [
        (
            namespace,
            table.name.table,
            warehouse.count(str(table.name)),
            len(table.schema),
        )
        for namespace in catalog.namespaces()
        for table in catalog.tables(namespace)
    ]
    schema = (
        "namespace_name string, table_name string, row_count bigint, column_count int"
    )
    return create_small_dataframe(spark, table_stats, schema)
