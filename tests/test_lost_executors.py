"""Test that results stay correct when shuffle output is lost mid-stage and recomputed."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stowage.operators.joins import skew_safe_join
from stowage.operators.ordering import (
    MovingAggregate,
    with_window_aggregates,
    number_rows,
    rank_in_groups,
)
from stowage.plans.metrics import ReadMeter

OPERATORS = {
    "numbers of copies": lambda df: number_rows(df.drop("id"), ["key"], "n"),
    "ranks": lambda df: rank_in_groups(df, [], "key", ["id"]),
    "frames": lambda df: with_window_aggregates(
        df,
        ["key"],
        ["id"],
        {"so_far": col("id")},
        {"near": MovingAggregate(F.sum("id"), -2, 2)},
    ),
    "salted join": lambda df: skew_safe_join(df, df.filter("id < 4"), ["key"], "full"),
}


def collect_with_shuffle_loss(df: DataFrame) -> Counter:
    """Run half of the final stage's tasks, unregister all shuffle output, then run the rest."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partition_ids = list(range(rdd.getNumPartitions()))
    assert len(partition_ids) > 1
    rows_before_loss = sc.runJob(rdd, list, partition_ids[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return Counter(rows_before_loss + sc.runJob(rdd, list, partition_ids[1::2]))


@pytest.fixture
def skewed(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(9_000, numPartitions=5).withColumn("key", key)


@pytest.mark.parametrize("operator", OPERATORS)
def test_operator_returns_same_rows_after_shuffle_loss(skewed, operator):
    shuffled_df = skewed.repartition(7)
    expected = Counter(OPERATORS[operator](shuffled_df).collect())
    assert collect_with_shuffle_loss(OPERATORS[operator](shuffled_df)) == expected


def test_read_meter_counts_recomputed_rows_once(skewed):
    meter = ReadMeter(skewed)
    key_counts_df = meter.rows.groupBy("key").count()
    assert collect_with_shuffle_loss(key_counts_df) == Counter(key_counts_df.collect())
    assert meter.result().row_count == 9_000
