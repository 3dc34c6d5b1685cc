"""Aggregation jobs: basic and distinct aggregates, subtotals, and summary statistics."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    covar_pop,
    covar_samp,
    expr,
    grouping,
    grouping_id,
    lit,
    lower,
    month,
    regr_count,
    soundex,
    stddev_pop,
    stddev_samp,
    struct,
    sum_distinct,
    try_divide,
    var_pop,
    var_samp,
    when,
    year,
)

from stowage.functions.columns import not_null
from stowage.functions.numeric import exact_mean, exact_sum, finite_or_null
from stowage.functions.temporal import utc_date
from stowage.functions.text import full_match
from stowage.jobs.inputs import load
from stowage.operators.ordering import number_rows
from stowage.operators.statistics import correlation, describe
from stowage.session import materialize, create_small_dataframe

MEASURES = ("confirmed_cases", "deaths")


def station_trip_summary(
    spark: SparkSession, data_dir: str, least_trips: int = 5
) -> DataFrame:
    """Aggregate trip counts and durations by start station.

    Stations with fewer than ``least_trips`` rows are excluded because their means are unreliable.
    Trips with a null station form one group. Distinct aggregates use each unique duration once.
    """
    duration = col("duration_sec")
    return (
        load(spark, data_dir, "bike_trips")
        .groupBy("start_station_id")
        .agg(
            F.count("*").alias("trips"),
            F.count(duration).alias("timed_trips"),
            count_distinct("bike_number").alias("bikes"),
            F.sum(duration).alias("total_sec"),
            avg(duration).alias("mean_sec"),
            F.min(duration).alias("min_sec"),
            F.max(duration).alias("max_sec"),
            sum_distinct(duration).alias("distinct_total_sec"),
            expr("avg(DISTINCT duration_sec)").alias("distinct_mean_sec"),
        )
        .filter(col("trips") >= least_trips)
    )


def trip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips by year, month and subscriber type, with subtotals and a grand total.

    ``depth`` is the number of columns a row is grouped by, which distinguishes subtotals from
    groups with a null key. Years and months are in UTC.
    """
    trip_date = utc_date("start_date")
    group_cols = ["start_year", "start_month", "subscriber_type"]
    # Rollup duplicates each input row per level, so pre-aggregate by bike to reduce its input.
    per_bike_df = (
        load(spark, data_dir, "bike_trips")
        .withColumns({"start_year": year(trip_date), "start_month": month(trip_date)})
        .groupBy(*group_cols, "bike_number")
        .agg(F.count("*").alias("trips"), F.sum("duration_sec").alias("total_sec"))
    )
    measures = {
        "trips": F.sum("trips"),
        "total_sec": F.sum("total_sec"),
        "bikes": count_distinct("bike_number"),
    }
    depth = (len(group_cols) - bit_count(grouping_id())).alias("depth")
    rollup = _with_empty_group(per_bike_df, "trips").rollup(*group_cols)
    totals_df = rollup.agg(
        depth, *(measure.alias(name) for name, measure in measures.items())
    )
    return totals_df.filter("trips > 0 OR depth = 0").select(
        "depth", *group_cols, *measures
    )


def pricing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items over every combination of return flag and line status.

    ``grouped_by`` identifies each row's grouping set. NaN and infinite values are ignored so that
    one bad line item cannot corrupt every total that includes it.
    """
    group_cols = ["l_returnflag", "l_linestatus"]
    measures = {
        "line_count": F.count("*"),
        "quantity": F.sum(finite_or_null(col("l_quantity"))),
        "revenue": F.sum(
            finite_or_null(col("l_extendedprice") * (1 - col("l_discount")))
        ),
    }
    # Pre-aggregate before the cube so each line item is aggregated once instead of four times.
    base_agg = load(spark, data_dir, "lineitem").groupBy(*group_cols)
    base_agg = base_agg.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    grouped_by = lit(["both", "flag", "status", "none"])[grouping_id()].alias(
        "grouped_by"
    )
    return (
        _with_empty_group(base_agg, "line_count")
        .cube(*group_cols)
        .agg(grouped_by, *(F.sum(name).alias(name) for name in measures))
        .filter("line_count > 0 OR grouped_by = 'none'")
        .select("grouped_by", *group_cols, *measures)
    )


def _with_empty_group(totals_df: DataFrame, count: str) -> DataFrame:
    """Append a zero-count row to guarantee a grand total, which Spark omits for empty input."""
    placeholder_df = create_small_dataframe(
        totals_df.sparkSession, [(0,)], f"{count} bigint"
    )
    return totals_df.unionByName(placeholder_df, allowMissingColumns=True)


def county_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure county report completeness by state, by county and by date in a single pass.

    The result shows where reports or death counts are missing. ``grouped_by`` identifies each
    row's grouping set. Counties are keyed by state and county name.
    """
    group_cols = ["state_name", "county", "report_date"]
    grouping_sets = [["state_name"], ["state_name", "county"], ["report_date"]]
    grouped_by = (
        when(grouping("report_date") == 0, "date")
        .when(grouping("county") == 0, "county")
        .otherwise("state")
    )
    return (
        load(spark, data_dir, "county_cases")
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            grouped_by.alias("grouped_by"),
            F.count("*").alias("reports"),
            F.count("deaths").alias("death_reports"),
            F.max("confirmed_cases").alias("peak_cases"),
        )
        .select("grouped_by", *group_cols, "reports", "death_reports", "peak_cases")
    )


def dispersion_and_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion of case counts and their correlation with deaths for each state.

    Covariance and correlation use only rows where both counts are non-null. Undefined statistics,
    such as the correlation for a state that reports only zeros, are null.
    """
    cases = col("confirmed_cases")
    deaths = col("deaths")
    return (
        load(spark, data_dir, "county_cases")
        .groupBy("state_name")
        .agg(
            F.count(cases).alias("n"),
            var_pop(cases).alias("pop_variance"),
            var_samp(cases).alias("sample_variance"),
            stddev_pop(cases).alias("pop_deviation"),
            stddev_samp(cases).alias("sample_deviation"),
            regr_count(deaths, cases).alias("pairs"),
            covar_pop(cases, deaths).alias("pop_covariance"),
            covar_samp(cases, deaths).alias("sample_covariance"),
            correlation(cases, deaths).alias("correlation"),
        )
    )


def county_cases_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for cases and deaths.

    Intended for initial profiling of a new batch. Only the quartiles are approximate, which avoids
    sorting the entire table.
    """
    return describe(load(spark, data_dir, "county_cases"), MEASURES)


def state_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per confirmed case for each state.

    The reported cumulative counts are summed as is across all dates. The rate is null for states
    with no cases.
    """
    reports_df = load(spark, data_dir, "county_cases").filter(not_null("state_name"))
    totals_df = reports_df.groupBy("state_name").agg(*map(_sum_or_zero, MEASURES))
    return totals_df.withColumn("death_rate", try_divide("deaths", "confirmed_cases"))


def county_totals_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure-by-county matrix of totals in long format, with one row per cell.

    County cardinality is unbounded, so counties are assigned column numbers instead of pivoted.
    """
    county_keys = ["state_name", "county"]
    reports_df = load(spark, data_dir, "county_cases").filter(not_null(*county_keys))
    totals_df = materialize(
        reports_df.groupBy(*county_keys).agg(*map(_sum_or_zero, MEASURES))
    )
    return (
        number_rows(totals_df, county_keys, "column_no")
        .unpivot(["column_no", *county_keys], list(MEASURES), "measure", "total")
        .select("measure", "column_no", *county_keys, "total")
    )


def _sum_or_zero(measure: str) -> Column:
    return coalesce(F.sum(measure), lit(0)).alias(measure)


def exact_decimal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact decimal sums and means over ``persons``, grouped by friend count.

    No floating-point arithmetic is used, so results are independent of row order.
    ``overflow_rows`` counts the products that would overflow decimal(7,2).
    """
    persons_df = load(spark, data_dir, "persons")
    amount, rate = col("num"), col("bignum")
    product = amount * rate
    is_overflow = product.isNotNull() & product.try_cast("decimal(7,2)").isNull()
    return persons_df.groupBy(array_size("friends").alias("friend_count")).agg(
        exact_sum(amount, 1).alias("total_num"),
        exact_sum(product, 6).alias("total_product"),
        exact_mean(rate, persons_df.schema["bignum"].dataType).alias("mean_bignum"),
        count_if(is_overflow).alias("overflow_rows"),
    )


def top_word_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent word in each corpus, lowercased and excluding English stop words.

    This is a rough indicator of topic. Rows are ranked individually, without summing counts per
    word. Ties go to the lexicographically greatest word.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return (
        load(spark, data_dir, "corpus_words")
        .withColumn("word", lower("word"))
        .filter(~col("word").isin(stop_words))
        .groupBy("corpus")
        .agg(F.max(struct("word_count", "word")).alias("top"))
        .select("corpus", "top.word", "top.word_count")
    )


def soundex_word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group words by Soundex code to find phonetically similar spellings.

    Soundex is only defined for the letters A-Z, so words with other characters are excluded.
    """
    spellings_df = (
        load(spark, data_dir, "corpus_words")
        .filter(full_match(col("word"), "[A-Za-z]+"))
        .groupBy(lower("word").alias("spelling"))
        .agg(F.sum("word_count").alias("word_count"))
    )
    return spellings_df.groupBy(soundex("spelling").alias("sound_code")).agg(
        F.count("*").alias("spellings"),
        F.min("spelling").alias("first_spelling"),
        F.sum("word_count").alias("total_count"),
    )
