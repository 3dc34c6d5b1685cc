"""Distributed connected components using iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from stowage.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two node columns. Edge direction, duplicates, self-loops and edges with a
    null endpoint are ignored. In each iteration, a node's parent is its smallest neighbour; the
    node is reattached to its grandparent and its other edges move to their endpoints' parents. The
    edge count never grows, and each component converges to a star in O(log^2 n) iterations (Liu and
    Tarjan, 2019). Each iteration is materialized to shared storage, so both sides of every join
    are plain scans and adaptive query execution can split partitions skewed by hot nodes.
    """
    endpoints = [input_edges[name] for name in input_edges.columns]
    edges = materialize(
        input_edges.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "beyond"), "root", "left"
        )
        root = col("root")
        parent = col("parent")
        new_dst = coalesce("beyond", "root")
        new_src = when(root == parent, col("node")).otherwise(parent)
        next_edges = materialize(
            joined.filter(new_src != new_dst)
            .select(
                greatest(new_src, new_dst).alias("node"),
                least(new_src, new_dst).alias("root"),
                ((root != parent) | (new_dst != root)).alias("moved"),
            )
            .groupBy("node", "root")
            .agg(bool_or("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges
