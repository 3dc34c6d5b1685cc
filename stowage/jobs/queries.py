"""SQL query jobs: joins, parameters, views, wildcard tables, materialized results and functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stowage.functions.geography import register_geography
from stowage.jobs.inputs import TargetWarehouse, load, prepare_warehouse
from stowage.operators.sets import union_with_label

STATION_TRIPS = """
    SELECT *
    FROM source.bike_stations AS s
    JOIN source.bike_trips AS t ON s.station_id = t.start_station_id
"""

TOP_TAGS = """
    SELECT tag, count(*) AS c
    FROM source.questions LATERAL VIEW explode(split(tags, '[|]')) AS tag
    WHERE creation_date >= TIMESTAMP '2014-01-01 00:00:00Z'
    GROUP BY tag
    ORDER BY c DESC, tag
    LIMIT 10
"""

FREQUENT_WORDS_BY_NAME = """
    SELECT word, word_count FROM source.corpus_words
    WHERE corpus = @corpus AND word_count >= @min_word_count
"""

FREQUENT_WORDS_BY_POSITION = """
    SELECT word, word_count FROM source.corpus_words WHERE corpus = ? AND word_count >= ?
"""

ROUTE_COUNTS = """
    SELECT start_station_id, end_station_id, count(*) AS trips
    FROM source.bike_trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY start_station_id, end_station_id
"""

REPORTS_PER_DELIVERY = """
    SELECT _TABLE_SUFFIX AS delivery, state_name, count(*) AS reports,
           max(report_date) AS last_date, sum(probable_cases) AS probable_cases
    FROM `source.county_*`
    GROUP BY _TABLE_SUFFIX, state_name
"""

DEPARTURES = """
    SELECT start_station_id AS station_id, _PARTITIONSTART AS departure_day FROM trips
"""

WEEK_ON_WEEK = """
    SELECT station_id,
           count_if(departure_day < @week_start) AS week_before,
           count_if(departure_day >= @week_start) AS this_week
    FROM departures
    WHERE departure_day >= @week_start - INTERVAL 168 HOURS
      AND departure_day < @week_start + INTERVAL 168 HOURS
    GROUP BY station_id
"""

ROUTE_DISTANCES = """
    WITH rides AS (
        SELECT start_station_id, end_station_id, count(*) AS trips, avg(duration_sec) AS mean_sec
        FROM source.bike_trips
        WHERE duration_sec > 0
        GROUP BY start_station_id, end_station_id
    ), places AS (
        SELECT station_id, st_x(station_geom) AS lon, st_y(station_geom) AS lat
        FROM source.bike_stations
        WHERE abs(st_x(station_geom)) <= 180 AND abs(st_y(station_geom)) <= 90
    )
    SELECT rides.*, great_circle_meters(origin.lon, origin.lat, goal.lon, goal.lat) AS meters
    FROM rides
    JOIN places AS origin ON origin.station_id = start_station_id
    JOIN places AS goal ON goal.station_id = end_station_id
"""

RIDE_TIME_MODEL = """
    SELECT regr_intercept(mean_sec, meters) AS intercept, regr_slope(mean_sec, meters) AS slope
    FROM routes
"""

PREDICTED_RIDE_TIMES = """
    SELECT *, (SELECT intercept FROM ride_time_model)
            + (SELECT slope FROM ride_time_model) * meters AS predicted_sec
    FROM routes
"""


def station_trips_query_result(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Materialize the SQL join of stations and their departures as a table and read it back.

    Multiple readers can share the materialized result without recomputing the join. Trips with no
    matching station are dropped.
    """
    warehouse = prepare_warehouse(
        spark, data_dir, "bike_stations", "bike_trips", into=into
    )
    table_name = warehouse.write(
        warehouse.sql(STATION_TRIPS), "results.station_trips"
    ).name
    return warehouse.read(table_name.table, dataset=table_name.dataset)


def top_question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used tags since 2014, passing a SQL query in place of a table name.

    Tags are not normalized, and the empty tag is counted. Ties are broken by ascending tag.
    """
    warehouse = prepare_warehouse(spark, data_dir, "questions")
    return warehouse.read(
        TOP_TAGS, views_enabled=True, cache_expiration_time_in_minutes=0
    )


def read_query_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the frequent words in one corpus using both named and positional parameters.

    Values are bound as typed parameters and never interpolated into the SQL text, so user input
    cannot cause SQL injection.
    """
    warehouse = prepare_warehouse(spark, data_dir, "corpus_words")
    params = {"corpus": "STRING:gatheredverse", "min_word_count": "INT64:250"}
    named = warehouse.sql(FREQUENT_WORDS_BY_NAME, named_parameters=params)
    positional = warehouse.sql(
        FREQUENT_WORDS_BY_POSITION, positional_parameters=params.values()
    )
    return union_with_label("style", {"named": named, "positional": positional})


def read_view(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Find the corpora that contain a word, using both a view and a materialized view.

    Both return the same rows: the view runs its query, and the materialized view reads stored rows.
    """
    warehouse = prepare_warehouse(spark, data_dir, "corpus_words", into=into)
    corpora_by_view = {}
    for view, materialized in (("view", False), ("materialized_view", True)):
        warehouse.create_view(view, "SELECT * FROM source.corpus_words", materialized)
        words = warehouse.read(view, views_enabled=True)
        corpora_by_view[view] = words.filter(col("word") == "spark").select("corpus")
    return union_with_label("view_kind", corpora_by_view)


def read_wildcard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch of county reports with a single wildcard table query.

    Tables are unioned by column name, so columns added later are null for older batches.
    """
    warehouse = prepare_warehouse(spark, data_dir, "county_cases", "county_revisions")
    return warehouse.sql(REPORTS_PER_DELIVERY)


def query_pruned_partitions(
    spark: SparkSession,
    data_dir: str,
    week_start: str = "2024-01-01",
    into: TargetWarehouse = None,
) -> DataFrame:
    """Compare two weeks of departures in SQL, scanning only those 14 daily partitions.

    The table requires a partition filter. The query parameter supplies it through a view that
    exposes each trip's partition start, and Spark's native partition pruning applies the filter.
    """
    warehouse = prepare_warehouse(spark, into=into)
    trips = load(spark, data_dir, "bike_trips")
    warehouse.write(
        trips, "trips", partition_field="start_date", partition_require_filter=True
    )
    warehouse.create_view("departures", DEPARTURES)
    return warehouse.sql(
        WEEK_ON_WEEK, named_parameters={"week_start": f"TIMESTAMP:{week_start}"}
    )


def materialized_query_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outbound and inbound routes per station from one materialized query result.

    The second read uses identical SQL text, so it reuses the cached result instead of rescanning
    the trips table.
    """
    warehouse = prepare_warehouse(spark, data_dir, "bike_trips")

    def agg_by_station(station_col: str) -> DataFrame:
        routes = warehouse.read(ROUTE_COUNTS, views_enabled=True)
        return routes.groupBy(col(station_col).alias("station_id")).agg(
            count("*").alias("routes"),
            F.sum("trips").alias("trips"),
            F.max("trips").alias("busiest_route"),
        )

    group_keys = {"out": "start_station_id", "in": "end_station_id"}
    return union_with_label(
        "direction",
        {direction: agg_by_station(key) for direction, key in group_keys.items()},
    )


def warehouse_native_query(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Return each route's distance, mean ride time and ride time predicted from the distance.

    Every step runs as warehouse SQL: a geography function computes route distances, a linear
    regression is fitted and stored as a table, and a final query applies that model.
    """
    register_geography(spark)
    warehouse = prepare_warehouse(
        spark, data_dir, "bike_stations", "bike_trips", into=into
    )
    warehouse.write(warehouse.sql(ROUTE_DISTANCES), "routes")
    warehouse.write(warehouse.sql(RIDE_TIME_MODEL), "ride_time_model")
    return warehouse.sql(PREDICTED_RIDE_TIMES)
