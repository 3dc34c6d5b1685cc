"""Sorting, ranking, window aggregation and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    desc_nulls_last,
    row_number,
    try_divide,
    try_subtract,
    unix_date,
)

from stowage.functions.columns import not_null
from stowage.jobs.inputs import load
from stowage.operators.ordering import (
    MovingAggregate,
    descending,
    with_window_aggregates,
    number_rows,
    rank_in_groups,
)
from stowage.operators.selection import random_sample


def sort_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to trips by descending duration, without a single-partition sort.

    Null durations sort last. Ties are broken by start time (nulls first), then by trip ID.
    """
    trips = load(spark, data_dir, "bike_trips").select(
        "duration_sec", "start_date", "trip_id"
    )
    sort_keys = [*descending("duration_sec"), "start_date", "trip_id"]
    return number_rows(trips, sort_keys, "row_no").select("row_no", *trips.columns)


def top_viewed_questions(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the ``count`` most viewed questions, ranked within that set by views and by age.

    Each task keeps only its top ``count`` rows, which avoids a full sort. Ties are broken by
    ascending question ID.
    """
    by_views = [desc_nulls_last("view_count"), "question_id"]
    by_age = [asc_nulls_first("creation_date"), "question_id"]
    # Unpartitioned windows are safe here because they are applied after the limit.
    return (
        load(spark, data_dir, "questions")
        .select("question_id", "view_count", "creation_date")
        .orderBy(*by_views)
        .limit(count)
        .withColumn("view_place", row_number().over(Window.orderBy(*by_views)))
        .withColumn("age_place", row_number().over(Window.orderBy(*by_age)))
    )


def word_ranks_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words within each corpus in four ways and compute their share of the corpus total.

    ``place`` breaks ties by word, ``tied_rank`` leaves gaps after ties and ``gapless_rank`` does
    not. ``rank_fraction`` ranges from 0 to 1. A large corpus is ranked across multiple tasks.
    """
    words = load(spark, data_dir, "corpus_words")
    totals = words.groupBy("corpus", "word").agg(F.sum("word_count").alias("total"))
    return rank_in_groups(totals, ["corpus"], "total", ties=["word"]).select(
        *totals.columns,
        col("row_number").alias("place"),
        col("rank").alias("tied_rank"),
        col("dense_rank").alias("gapless_rank"),
        col("percent_rank").alias("rank_fraction"),
        try_divide("total", "group_total").alias("share"),
    )


def running_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running and moving ride time aggregates per station, tolerating skewed stations.

    Each departure gets the running total, the mean of the previous two rows, the maximum within
    three rows on either side, and the number of remaining departures. Rows are deduplicated first.
    """
    departures = (
        load(spark, data_dir, "bike_trips")
        .select(
            "trip_id", "loaded_at", "start_station_id", "start_date", "duration_sec"
        )
        .filter(not_null("start_station_id", "start_date"))
        .distinct()
    )
    duration = col("duration_sec")
    return with_window_aggregates(
        departures,
        group=["start_station_id"],
        order=["start_date", "trip_id", "loaded_at"],
        running_sums={"running_sec": duration},
        moving={
            "previous_mean": MovingAggregate(avg(duration), -2, -1),
            "nearby_max": MovingAggregate(F.max(duration), -3, 3),
        },
    ).drop("start_date", "duration_sec", "earlier_rows")


def moving_case_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day case statistics per county.

    A range frame keeps missing dates from widening the window. Reports are pre-aggregated to one
    row per county and day, so the number of days bounds the size of each window partition.
    """
    keys = ["state_name", "county", "report_date"]
    cases = col("confirmed_cases")
    daily_stats = (
        load(spark, data_dir, "county_cases")
        .filter(not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("reports"),
            F.count(cases).alias("counts"),
            F.sum(cases.cast("double")).alias("total"),
            F.min(cases).alias("least"),
            F.max(cases).alias("greatest"),
        )
        .withColumn("day", unix_date("report_date"))
    )
    window = (
        Window.partitionBy("state_name", "county").orderBy("day").rangeBetween(-6, 0)
    )
    spread = try_subtract(F.max("greatest").over(window), F.min("least").over(window))
    return daily_stats.select(
        *keys,
        F.sum("reports").over(window).alias("week_rows"),
        try_divide(F.sum("total").over(window), F.sum("counts").over(window)).alias(
            "week_mean"
        ),
        spread.alias("week_spread"),
    )


def random_row_sample(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return a random sample of questions (10% by default) that is deterministic for a given seed.

    Sampling is keyed on the question ID, so task retries and file layout do not affect the result.
    """
    questions = load(spark, data_dir, "questions").select("question_id", "score")
    return random_sample(questions, share, seed, key="question_id")
