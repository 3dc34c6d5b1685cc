"""Compare operators with native Spark or brute-force results on skewed and edge-case data."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    dense_rank,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    percent_rank,
    rank,
    spark_partition_id,
    when,
)

from stowage.errors import InvalidOption, EmptyTrainingSet
from stowage.functions.linalg import vector_cells
from stowage.jobs.inputs import load
from stowage.ml import classifier
from stowage.ml.scaling import with_scaled_vector
from stowage.operators.encoding import one_hot_encode, build_one_hot_index
from stowage.operators.intervals import find_overlapping_pairs
from stowage.operators.joins import skew_safe_join
from stowage.operators.ordering import (
    MovingAggregate,
    descending,
    with_window_aggregates,
    number_rows,
    rank_in_groups,
)
from stowage.operators.selection import (
    latest_per_key,
    random_sample,
    summarize_matches,
    top_n_per_group,
)
from stowage.operators.sets import count_row_occurrences
from stowage.operators.statistics import correlation, describe
from stowage.session import materialize, create_small_dataframe
from tests.support import (
    assert_rows_equal,
    collect_column,
    get_physical_plan,
    get_output_row_counts,
)

GROUPED_SCHEMA = "grp string, id long, value long"


def make_grouped_df(spark, num_rows: int):
    """Create a DataFrame with ties, nulls, a null group and about half its rows in one group."""
    rng = random.Random(num_rows)
    groups = ["hot"] * 5 + [None, "a", "b", "y", "z"]
    values = [None, -1, 0, 1, 1, 1, 2, 50]
    rows = [
        (rng.choice(groups), row_id, rng.choice(values)) for row_id in range(num_rows)
    ]
    return create_small_dataframe(spark, rows, GROUPED_SCHEMA)


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def no_shortcuts(settings):
    """Disable auto-broadcast and partition coalescing so small inputs run like large ones."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


SIZES = [(0, 4), (1, 4), (9, 16), (300, 1), (300, 13)]


@pytest.mark.parametrize(("count", "tasks"), SIZES)
def test_row_numbers_match_native_window(spark, count, tasks):
    df = make_grouped_df(spark, count).drop("id")
    row_number = F.row_number().over(Window.orderBy(desc_nulls_last("value"), "grp"))
    numbered_df = number_rows(df, [*descending("value"), "grp"], "n", tasks)
    assert_rows_equal(numbered_df, df.withColumn("n", row_number))


@pytest.mark.parametrize(("count", "tasks"), SIZES)
def test_ranks_match_native_window(spark, count, tasks):
    df = make_grouped_df(spark, count)
    group_window = Window.partitionBy("grp")
    rank_window = group_window.orderBy(desc("value"))
    expected_df = df.select(
        "*",
        F.row_number().over(group_window.orderBy(desc("value"), "id")),
        *(rank_fn().over(rank_window) for rank_fn in (rank, dense_rank, percent_rank)),
        F.sum("value").over(group_window),
    )
    assert_rows_equal(rank_in_groups(df, ["grp"], "value", ["id"], tasks), expected_df)


@pytest.mark.parametrize(("count", "tasks"), SIZES)
def test_window_aggregates_match_native_window(spark, count, tasks):
    df = make_grouped_df(spark, count)
    value = col("value")
    moving_aggs = {
        "before": MovingAggregate(avg(value), -2, -1),
        "around": MovingAggregate(F.max(value), -5, 3),
        "after": MovingAggregate(F.count(value), 1, 2),
    }
    window = Window.partitionBy("grp").orderBy(desc("id"))
    expected_df = df.select(
        "*",
        F.sum(value).over(window),
        *(
            agg.over(window.rowsBetween(start, end))
            for agg, start, end in moving_aggs.values()
        ),
        F.row_number().over(window) - 1,
        F.count("*").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    result_df = with_window_aggregates(
        df, ["grp"], descending("id"), {"so_far": value}, moving_aggs, tasks
    )
    assert_rows_equal(result_df, expected_df)


def test_partition_boundaries_are_exact_for_extreme_timestamps_and_strings(
    spark, data_folders, settings
):
    settings("spark.sql.session.timeZone", "America/St_Johns")
    order_cols = ["ts", "dt", "cal_date", "str", "flt", "bin_val", "int_null"]
    df = (
        load(spark, data_folders["extreme"], "all_types")
        .select("bl", *order_cols)
        .distinct()
    )
    moving_aggs = {
        "next": MovingAggregate(F.max("int_null"), 1, 1),
        "last": MovingAggregate(F.max("str"), -1, -1),
    }
    multi_partition_df, single_partition_df = (
        with_window_aggregates(df, ["bl"], order_cols, {}, moving_aggs, tasks)
        for tasks in (70, 1)
    )
    assert_rows_equal(multi_partition_df, single_partition_df)


def test_skewed_ties_and_duplicates_are_spread_across_partitions(spark, no_shortcuts):
    df = spark.range(24_000, numPartitions=24).select(
        lit("hot").alias("grp"), "id", lit(1).alias("value")
    )
    assert (
        get_max_partition_fraction(rank_in_groups(df, ["grp"], "value", ["id"])) < 0.25
    )
    assert (
        get_max_partition_fraction(
            with_window_aggregates(df, ["grp"], ["id"], {"s": col("id")}, {})
        )
        < 0.25
    )
    assert (
        get_max_partition_fraction(number_rows(df.drop("id"), ["grp", "value"], "n"))
        < 0.3
    )


def make_skewed_join_inputs(spark):
    """Create join inputs with hot keys: 0 (left), 1 (right), 2 (both), and 3, 4, null (unmatched)."""

    def make_input_df(value_col: str, key_counts: dict):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        # Use few distinct values so that some salt buckets of a hot key stay empty.
        rows = [(key, "x", i % 2) for i, key in enumerate(keys)]
        return create_small_dataframe(
            spark, rows, f"key long, kind string, {value_col} long"
        ).coalesce(1)

    left_df = make_input_df(
        "a", {0: 3000, 1: 2, 2: 510, 3: 1500, None: 1500, 5: 1, 6: 1}
    )
    right_df = make_input_df(
        "b", {0: 2, 1: 3000, 2: 510, 4: 1500, None: 1500, 5: 1, 7: 1}
    )
    return left_df, right_df


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_skew_safe_join_matches_native_join(spark, no_shortcuts, how):
    left_df, right_df = make_skewed_join_inputs(spark)
    result_df = skew_safe_join(left_df, right_df, ["key", "kind"], how)
    expected_df = left_df.join(right_df, ["key", "kind"], how)
    assert (
        result_df.columns == expected_df.columns
        and "_left_piece" in get_physical_plan(result_df)
    )
    assert (
        count_row_occurrences(found=result_df, wanted=expected_df)
        .where("found != wanted")
        .count()
        == 0
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_join_key_is_spread_across_partitions(spark, no_shortcuts, hot_key):
    key = when(col("id") < 20_000, hot_key).otherwise(col("id"))
    left_df = spark.range(40_000).withColumn("key", key)
    right_df = spark.range(100).toDF("key")
    assert get_max_partition_fraction(left_df.join(right_df, "key", "full")) > 0.5
    assert (
        get_max_partition_fraction(skew_safe_join(left_df, right_df, ["key"], "full"))
        < 0.3
    )


def test_join_skips_salting_for_broadcastable_or_unskewed_inputs(spark, settings):
    left_df, right_df = make_skewed_join_inputs(spark)
    assert "_piece" not in get_physical_plan(
        skew_safe_join(left_df, right_df, ["key"], "left")
    )
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    uniform_df = spark.range(5000)
    assert "_piece" not in get_physical_plan(
        skew_safe_join(uniform_df, uniform_df, ["id"], "full")
    )


@pytest.mark.parametrize(("seed", "piece_rows"), [(0, 10**6), (1, 50), (2, 7)])
def test_overlaps_match_brute_force_for_mixed_interval_lengths(
    spark, no_shortcuts, settings, seed, piece_rows
):
    settings("spark.stowage.pieceRows", piece_rows)
    rng = random.Random(seed)
    rows = [
        (1, 0, -(2**63), 2**63 - 1),
        (None, 1, 0, 9),
        (None, 2, 0, 9),
        (1, 3, None, 9),
    ]
    for _ in range(250):
        start = rng.randrange(-2000, 2000)
        length = rng.choice([-1, 0, 1, 1, 2, 3, 5, 8, 16, 700, 5000, 10**12])
        trip = rng.randrange(3), rng.randrange(1, 200), start, start + length
        rows += [trip] * rng.choice([1, 2])

    max_overlaps = {}
    for a, b in combinations([row for row in rows if None not in row], 2):
        overlap = min(a[3], b[3]) - max(a[2], b[2])
        if a[0] == b[0] and a[1] != b[1] and overlap > 0:
            pair = a[0], *sorted((a[1], b[1]))
            max_overlaps[pair] = max(overlap, max_overlaps.get(pair, 0))
    intervals_df = create_small_dataframe(
        spark, rows, "bike long, trip long, start long, end long"
    )
    result_df = find_overlapping_pairs(intervals_df, "bike", "trip")
    assert_rows_equal(
        result_df, [(*pair, overlap) for pair, overlap in max_overlaps.items()]
    )
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_overlap_search_avoids_quadratic_work_on_large_group(spark):
    num_rows = 300_000
    intervals_df = spark.range(num_rows).selectExpr(
        "0 AS bike", "id", "id * 10 AS start", "id * 10 + 11 AS end"
    )
    assert find_overlapping_pairs(intervals_df, "bike", "id").count() == num_rows - 1
    assert find_overlapping_pairs(intervals_df.limit(0), "bike", "id").count() == 0


def test_mixed_short_and_long_intervals_yield_only_overlapping_pairs(spark):
    long_df = spark.range(1, 300_000).selectExpr(
        "id bike", "id", "0L start", "1000000000L end"
    )
    short_df = spark.range(64_000).selectExpr(
        "0L", "id", "id * 10", "id * 10 + 10 + int(id = 7)"
    )
    assert_rows_equal(
        find_overlapping_pairs(long_df.union(short_df), "bike", "id"), [(0, 7, 8, 1)]
    )


@pytest.mark.parametrize("every", [1, 500])
def test_overlap_search_explodes_and_aggregates_only_overlapping_intervals(
    spark, settings, every
):
    settings("spark.sql.adaptive.enabled", False)
    intervals_df = spark.range(20_001).selectExpr(
        "0 bike", "id", "id * 10 start", f"id * 10 + 10 + int(id % {every} = 0) end"
    )
    expected_pairs = [
        (0, left_id, left_id + 1, 1) for left_id in range(0, 20_000, every)
    ]
    result_df = find_overlapping_pairs(intervals_df, "bike", "id")
    assert_rows_equal(result_df, expected_pairs)
    assert max(get_output_row_counts(result_df, "HashAggregate", after="Sort")) == len(
        expected_pairs
    )
    assert max(get_output_row_counts(result_df, "Generate", after="Sort")) <= 4 * len(
        expected_pairs
    )


def test_partition_planning_runs_one_job_and_respects_configured_size(spark, settings):
    settings("spark.stowage.pieceRows", 2_000)
    settings("spark.sql.adaptive.enabled", False)
    sc = spark.sparkContext
    sc.setJobGroup("planning", "")
    numbered_df = number_rows(spark.range(60_000), ["id"], "n")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 25 <= numbered_df.rdd.getNumPartitions() <= 35
    assert len(sc.statusTracker().getJobIdsForGroup("planning")) == 1


def test_quartiles_preserve_large_integer_precision(spark):
    values = [2**53 + 1 + 2 * step for step in range(9)]
    summary_df = describe(create_small_dataframe(spark, zip(values), "x long"), ["x"])
    assert_rows_equal(
        summary_df.select("q25", "q50", "q75"), [(values[2], values[4], values[6])]
    )


def test_classifier_rejects_empty_training_set(spark, tmp_path):
    with pytest.raises(EmptyTrainingSet):
        classifier.train(
            create_small_dataframe(spark, [], "text string, label double"),
            str(tmp_path / "m"),
        )
    assert not (tmp_path / "m").exists()


def test_one_hot_encodes_skewed_values_with_balanced_partitions(spark, no_shortcuts):
    category = when(col("id") % 3 == 0, "0").when(
        col("id") % 3 == 1, expr("string(id % 900)")
    )
    df = spark.range(24_000, numPartitions=48).withColumn("x", category)
    index_df = materialize(build_one_hot_index(df, ["x"]))
    encoded_df = one_hot_encode(df, ["x"], index_df)
    joined_df = df.join(index_df, df.x == index_df.value, "left")
    assert_rows_equal(
        encoded_df.drop("width"),
        joined_df.select("id", array_compact(array("indicator"))),
    )
    assert get_max_partition_fraction(encoded_df) < 0.25


def test_top_n_limit_is_applied_before_shuffle(spark):
    df = create_small_dataframe(
        spark, [("a", 1, 5), ("a", 2, None), ("a", 3, 4), (None, 4, 1)], GROUPED_SCHEMA
    )
    latest_df = latest_per_key(df, ["grp"], "value")
    assert_rows_equal(latest_df, [("a", 1, 5), (None, 4, 1)])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    with pytest.raises(InvalidOption):
        top_n_per_group(df, ["grp"], ["id"], 10**6, "place")


def test_keyed_sample_is_independent_of_partitioning(spark):
    samples = [
        random_sample(spark.range(999, numPartitions=n), 0.5, 1, "id") for n in (1, 7)
    ]
    assert_rows_equal(*samples)
    assert 400 < random_sample(spark.range(999), 0.5, seed=1).count() < 600


def test_undefined_statistics_are_null(spark):
    df = create_small_dataframe(
        spark, [(1, None, 3), (2, None, 3)], "x long, nothing long, constant long"
    )
    assert_rows_equal(describe(df, ["nothing"]), [("nothing", 0, *[None] * 7)])
    assert_rows_equal(
        describe(df.limit(1), ["x"]), [("x", 1, 1.0, None, 1, 1, 1, 1, 1)]
    )
    coefficients = [correlation(col("x"), col(name)).alias(name) for name in df.columns]
    assert_rows_equal(df.agg(*coefficients), [(1.0, None, None)])


def test_correlation_with_constant_is_null_across_partitions(spark):
    for constant in (7, 13, 1_000_003):
        df = spark.range(1_000, numPartitions=21).withColumn("constant", lit(constant))
        assert df.agg(correlation(col("id"), col("constant"))).first()[0] is None


def test_matches_are_summarized_per_condition(spark):
    df = make_grouped_df(spark, 300).repartition(7)
    value = col("value")
    conditions = {"one": value == 1, "positive": value > 0, "null": value.isNull()}
    conditions["never"] = value > 99
    expected = []
    for name, condition in conditions.items():
        groups = collect_column(df.where(condition), "grp")
        expected.append((name, len(groups), sorted(set(groups) - {None})[:2]))
    assert_rows_equal(summarize_matches(df, conditions, "grp", 2), expected)


def test_one_hot_index_is_ordered_by_column_then_value(spark):
    rows = [("b", "B", 1), ("B", None, 2), (None, None, 3)]
    df = create_small_dataframe(spark, rows, "x string, y string, n int")
    index_df = build_one_hot_index(df, ["x", "y"])
    assert_rows_equal(
        index_df.select("indicator", "name"), [(0, "x_B"), (1, "x_b"), (2, "y_B")]
    )
    encoded_df = one_hot_encode(df, ["x", "y"], index_df)
    assert_rows_equal(encoded_df, [(1, [1, 2], 3), (2, [0], 3), (3, [], 3)])


def test_scaling_preserves_large_integer_precision(spark):
    max_long = 2**63 - 1
    rows = [
        (max_long - 2, -max_long, 5),
        (max_long - 1, 0, 5),
        (max_long, max_long, 5),
        (0, None, 5),
    ]
    features_df = create_small_dataframe(
        spark, rows, "close long, wide long, constant long"
    )
    scaled_df = with_scaled_vector(features_df, features_df.columns, "v").select(
        vector_cells(col("v"))
    )
    assert_rows_equal(
        scaled_df, [([0.0, 0.0, 0.5],), ([0.5, 0.5, 0.5],), ([1.0, 1.0, 0.5],)]
    )


@pytest.mark.parametrize("tasks", [3, 16])
def test_moving_aggregates_handle_duplicate_rows(spark, tasks):
    values = [0, 1, *[2] * 9, 3, 4, *[5] * 7, 6, 6, 7, 8, 9]
    df = spark.range(1).select(explode(lit(values)).alias("value"))
    moving_aggs = {"around": MovingAggregate(F.sum("value"), -2, 1)}
    result_df = with_window_aggregates(df, [], ["value"], {}, moving_aggs, tasks)
    expected = [(i, sum(values[max(i - 2, 0) : i + 2])) for i in range(len(values))]
    assert_rows_equal(result_df.select("earlier_rows", "around"), expected)
