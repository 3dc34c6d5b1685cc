"""Joins, subqueries and set operations. Large inputs are pre-aggregated where results stay exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    try_divide,
    unix_micros,
    when,
)

from stowage.functions.columns import not_null
from stowage.functions.numeric import exact_sum, is_finite, integer_divide
from stowage.functions.temporal import (
    MICROS_PER_SECOND,
    timestamp_ntz_literal,
    utc_date,
)
from stowage.jobs.inputs import load
from stowage.operators.intervals import find_overlapping_pairs
from stowage.operators.joins import skew_safe_join
from stowage.operators.selection import top_n_per_group
from stowage.operators.sets import count_row_occurrences, explode_by_condition


def top_customers_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's top three customers by revenue from orders placed in 1996 and 1997.

    Revenue is aggregated per order and then per customer before each join, so both joins are
    one-to-one regardless of the number of line items per order or orders per customer.
    """
    price = col("l_extendedprice")
    discount = col("l_discount")
    order_date = col("o_orderdate")
    order_revenue = (
        load(spark, data_dir, "lineitem")
        .filter(
            col("l_returnflag").isin("A", "N") & is_finite(price) & is_finite(discount)
        )
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(F.sum(price * (1 - discount)).alias("revenue"))
    )
    orders = load(spark, data_dir, "orders").filter(
        (order_date >= timestamp_ntz_literal("1996-01-01"))
        & (order_date < timestamp_ntz_literal("1998-01-01"))
    )
    customers = (
        order_revenue.join(orders, "o_orderkey")
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(load(spark, data_dir, "customer"), "c_custkey")
    )
    sort_keys = [F.round("revenue", 2).desc(), "c_custkey"]
    return (
        top_n_per_group(customers, ["c_nationkey"], sort_keys, 3, "place")
        .join(load(spark, data_dir, "nation"), col("c_nationkey") == col("n_nationkey"))
        .select("n_name", "c_custkey", "c_name", "revenue", "place")
    )


def join_outer_station_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures per station for left, right and full outer joins.

    Only the full outer join is executed, since the left and right results are subsets of it.
    """
    departures = load(spark, data_dir, "bike_trips").groupBy("start_station_id").count()
    stations = load(spark, data_dir, "bike_stations")
    usage = stations.join(
        departures, col("station_id") == col("start_station_id"), "full"
    )
    join_type_filters = {
        "left": col("station_id").isNotNull(),
        "right": col("count").isNotNull(),
        "full": lit(True),
    }
    trip_count = coalesce("count", lit(0)).alias("trips")
    return explode_by_condition(usage, "join_type", join_type_filters).select(
        "join_type", "station_id", "start_station_id", "station_name", trip_count
    )


def join_full_revision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile county reports with their revisions using a full outer join.

    The join keys are date, state and county, and null keys never match. ``status`` indicates
    whether the case counts agree, or which side is missing.
    """
    join_keys = ["report_date", "state_name", "county"]
    reports, revisions = (
        load(spark, data_dir, table).select(
            *join_keys, struct("confirmed_cases").alias(side)
        )
        for table, side in (("county_cases", "old"), ("county_revisions", "new"))
    )
    old_cases = col("old.confirmed_cases")
    new_cases = col("new.confirmed_cases")
    status = (
        when(col("new").isNull(), "only_reported")
        .when(col("old").isNull(), "only_revised")
        .when(old_cases.eqNullSafe(new_cases), "same")
        .otherwise("changed")
    )
    return skew_safe_join(reports, revisions, join_keys, "full").select(
        *join_keys,
        old_cases.alias("old_cases"),
        new_cases.alias("new_cases"),
        status.alias("status"),
    )


def join_semi_anti_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reloaded trips as known or new, and flag those with no matching station.

    One left join per lookup table provides both the semi-join and the anti-join result.
    """
    trip_ids = load(spark, data_dir, "bike_trips").select("trip_id").distinct()
    stations = load(spark, data_dir, "bike_stations").select(
        col("station_id").alias("start_station_id")
    )
    columns = ["trip_id", "start_station_id", "loaded_at"]
    joined_df = reloads = load(spark, data_dir, "trip_reloads").select(*columns)
    for flag_column, keys_df in (("is_known", trip_ids), ("has_station", stations)):
        lookup_df = keys_df.withColumn(flag_column, lit(True))
        joined_df = skew_safe_join(
            joined_df, lookup_df, keys_df.columns, "left", {"left": reloads}
        )
    finding_filters = {
        "known": col("is_known").isNotNull(),
        "new": col("is_known").isNull(),
        "no_station": col("has_station").isNull(),
    }
    return explode_by_condition(joined_df, "finding", finding_filters).select(
        "finding", *columns
    )


def join_cross_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures for every station on every day that has trips, filling gaps with zero.

    Avoids a cross join by exploding an array of dates per station. The date range bounds its size.
    """
    daily_counts = (
        load(spark, data_dir, "bike_trips")
        .filter(not_null("start_date"))
        .groupBy(
            col("start_station_id").alias("station_id"),
            utc_date("start_date").alias("start_day"),
        )
        .agg(F.count("*").alias("trips"))
    )
    days = daily_counts.agg(collect_set("start_day")).scalar()
    stations = load(spark, data_dir, "bike_stations").select(
        "station_id", days.alias("days")
    )
    station_days = stations.select("station_id", explode("days").alias("start_day"))
    return station_days.join(daily_counts, ["station_id", "start_day"], "left").fillna(
        0, "trips"
    )


def join_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping trips on the same bike, with the overlap in seconds.

    Each pair indicates a data quality error. Trips that only share an endpoint do not overlap.
    If a trip has multiple versions, the longest overlap is reported.
    """
    trip_intervals = load(spark, data_dir, "bike_trips").select(
        "bike_number",
        "trip_id",
        unix_micros("start_date").alias("start"),
        unix_micros("end_date").alias("end"),
    )
    return find_overlapping_pairs(trip_intervals, "bike_number", "trip_id").select(
        "bike_number",
        col("low").alias("low_trip_id"),
        col("high").alias("high_trip_id"),
        integer_divide(col("overlap"), MICROS_PER_SECOND).alias("overlap_sec"),
    )


def route_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the union, intersection and difference of two batches' routes in one aggregation.

    A route is a start and end station pair, compared with null-safe equality. ``copies`` is 1
    except for ``union_all``, which keeps duplicates.
    """
    trip_routes, reload_routes = (
        load(spark, data_dir, table).select("start_station_id", "end_station_id")
        for table in ("bike_trips", "trip_reloads")
    )
    trip_count = col("in_first")
    reload_count = col("in_second")
    operation_filters = {
        "union_all": lit(True),
        "union": lit(True),
        "intersect": (trip_count > 0) & (reload_count > 0),
        "except": reload_count == 0,
    }
    route_counts = count_row_occurrences(in_first=trip_routes, in_second=reload_routes)
    copies = when(col("operation") == "union_all", trip_count + reload_count).otherwise(
        1
    )
    return explode_by_condition(route_counts, "operation", operation_filters).select(
        "operation", *trip_routes.columns, copies.alias("copies")
    )


def scalar_subquery_long_trips(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Return trips longer than ``factor`` times the mean duration, with their excess over the mean.

    These outliers are usually unreturned bikes. The threshold comparison uses exact arithmetic.
    """
    trips = load(spark, data_dir, "bike_trips").select("trip_id", "duration_sec")
    duration = col("duration_sec")
    total = exact_sum(duration, 0)
    count = F.count(duration)
    # For an integer n, n > x if and only if n > floor(x), so the threshold needs no floating point.
    stats_struct = struct(
        _floor_divide(total * factor, count).alias("limit"),
        try_divide(total.cast("double"), count).alias("mean"),
    )
    duration_stats = trips.agg(stats_struct).scalar()
    return trips.filter(duration > duration_stats["limit"]).withColumn(
        "excess_sec", duration - duration_stats["mean"]
    )


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return when(divisor > 0, (dividend - pmod(dividend, divisor)) / divisor)
