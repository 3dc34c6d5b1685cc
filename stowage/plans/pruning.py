"""Partition pruning for table reads.

Spark prunes directories only by predicates on the partition column itself, while users filter on
the timestamp or integer column it was derived from. This module translates simple comparisons with
literals into partition filters. For other cases, use ``_PARTITIONSTART``, which Spark prunes natively.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, unix_date
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from stowage.catalog.names import TableName
from stowage.catalog.partitioning import (
    PARTITION_COLUMN,
    PARTITION_START,
    PARTITION_TIME,
    PSEUDO_COLUMN_TYPES,
    TimePartitioning,
)
from stowage.catalog.table import Table
from stowage.errors import InvalidOption, OperationNotAllowed
from stowage.functions.columns import top_level
from stowage.functions.temporal import MICROS_PER_DAY
from stowage.plans.inspection import analyzed_plan, items, optimized_plan, walk
from stowage.session import overridden_setting

# For "column OP value": offsets of the inclusive lower and upper bounds from the value (None if unbounded).
_COMPARISON_BOUNDS = {
    "EqualTo": (0, 0),
    "EqualNullSafe": (0, 0),
    "GreaterThan": (1, None),
    "GreaterThanOrEqual": (0, None),
    "LessThan": (None, -1),
    "LessThanOrEqual": (None, 0),
}
_MAX_LONG = 2**63 - 1
_CONSTRAINT_PROPAGATION_SETTING = "spark.sql.constraintPropagation.enabled"


class TablePlaceholders:
    """Empty placeholder DataFrames that replace tables in a draft query.

    The draft is never executed. Spark's optimizer pushes its predicates down through views, joins
    and subqueries to the table scans, where they can be extracted from the plan.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[TableName, Table] = {}
        self._names: dict[int, TableName] = {}

    def __bool__(self) -> bool:
        return bool(self._tables)

    def of(self, table: Table, with_start: bool = False) -> DataFrame:
        """Register and return a placeholder with the same columns as a scan of ``table``."""
        pseudo_columns = table.partitioning.pseudo_columns if table.partitioning else ()
        schema = StructType(
            [
                *table.schema,
                *(StructField(n, PSEUDO_COLUMN_TYPES[n]) for n in pseudo_columns),
            ]
        )
        if with_start and table.partitioning:
            is_time_partitioned = isinstance(table.partitioning, TimePartitioning)
            schema.add(
                PARTITION_START, TimestampType() if is_time_partitioned else LongType()
            )
        # Use an empty RDD: an empty list of rows would be optimized away along with its predicates.
        df = self._spark.createDataFrame(
            self._spark.sparkContext.emptyRDD(), schema.toNullable()
        )
        self._tables[table.name] = table
        self._names[analyzed_plan(df).rdd().id()] = table.name
        return df

    def narrowed(self, draft_df: DataFrame) -> dict[TableName, Table]:
        """Return each table pruned to the files that ``draft_df`` may read.

        Raises if a table requires a partition filter and the draft reads its columns without one.
        """
        usages = self._uses(draft_df)
        for name, table in self._tables.items():
            if table.require_partition_filter and not usages[name].are_filtered(
                table, False
            ):
                # Spark infers IS NOT NULL for join keys. Only an explicit one counts as a filter.
                with overridden_setting(
                    self._spark, _CONSTRAINT_PROPAGATION_SETTING, False
                ):
                    explicit_usage = self._uses(draft_df.select("*"))[name]
                if not explicit_usage.are_filtered(table, by_not_null=True):
                    raise OperationNotAllowed(
                        f"Table {name} can only be read with a condition on "
                        f"{table.partitioning.field or PARTITION_TIME} in every branch of an OR, "
                        "given as the filter option or in the query"
                    )
        return {
            name: usages[name].narrowed(table) for name, table in self._tables.items()
        }

    def _uses(self, draft_df: DataFrame) -> dict[TableName, _TableUsage]:
        usages = defaultdict(_TableUsage)
        for node in walk(optimized_plan(draft_df)):
            if node.nodeName() == "Filter":
                usages[self._name_of(node.child())].conditions.append(node.condition())
            elif node.nodeName() == "Project" and node.references().isEmpty():
                usages[self._name_of(node.child())].without_columns += 1
            usages[self._name_of(node)].total += 1
        return usages

    def _name_of(self, node: JavaObject) -> TableName | None:
        return (
            self._names.get(node.rdd().id())
            if node.nodeName() == "LogicalRDD"
            else None
        )


@dataclass
class _TableUsage:
    """A table's usage in a plan: total scans, count-only scans and pushed-down predicates."""

    total: int = 0
    without_columns: int = 0
    conditions: list[JavaObject] = field(default_factory=list)

    def are_filtered(self, table: Table, by_not_null: bool) -> bool:
        filtered_scans = sum(
            _has_partition_filter(table, predicate, by_not_null)
            for predicate in self.conditions
        )
        return filtered_scans + self.without_columns == self.total

    def narrowed(self, table: Table) -> Table:
        if not self.total:
            return replace(table, batches=(), files=None)
        if table.partitioning is None or self.total > len(self.conditions):
            return table
        partitions = table.partitions
        return table.only(
            set().union(
                *(_prune_partitions(table, partitions, c) for c in self.conditions)
            )
        )


def _has_partition_filter(
    table: Table, predicate: JavaObject, by_not_null: bool
) -> bool:
    """Return whether every OR branch includes a predicate that references only the partition column."""
    node_type = predicate.nodeName()
    if node_type in ("And", "Or"):
        branches = (
            _has_partition_filter(table, child, by_not_null)
            for child in items(predicate.children())
        )
        return any(branches) if node_type == "And" else all(branches)
    references = items(predicate.references().toSeq())
    is_partition_ref = [
        _is_partition_column(table, c) or c.name().upper() == PARTITION_START
        for c in references
    ]
    return (
        bool(is_partition_ref)
        and all(is_partition_ref)
        and (by_not_null or node_type != "IsNotNull")
    )


def _prune_partitions(table: Table, partitions: set, predicate: JavaObject) -> set:
    """Return the ``partitions`` that may contain matching rows. Unsupported predicates prune nothing."""
    node_type = predicate.nodeName()
    operands = items(predicate.children())
    if node_type in ("And", "Or"):
        left, right = (
            _prune_partitions(table, partitions, operand) for operand in operands
        )
        return left & right if node_type == "And" else left | right

    non_literals = [operand for operand in operands if operand.nodeName() != "Literal"]
    if len(non_literals) != 1 or not _is_partition_column(table, non_literals[0]):
        return partitions
    if node_type == "IsNull":
        return table.partitioning.holding_null(partitions)
    intervals = _predicate_to_intervals(predicate, operands)
    if intervals is None:
        return partitions
    scale = MICROS_PER_DAY if non_literals[0].dataType().typeName() == "date" else 1
    matched = set()
    for interval in intervals:
        lower, upper = (
            bound and max(-_MAX_LONG, min(bound * scale, _MAX_LONG))
            for bound in interval
        )
        matched |= table.partitioning.holding(partitions, lower, upper)
    return matched


def _predicate_to_intervals(
    predicate: JavaObject, operands: list[JavaObject]
) -> list[tuple] | None:
    """Convert a comparison of one column with literals to closed intervals, or None if unsupported."""
    node_type = predicate.nodeName()
    values = [
        operand.value() for operand in operands if operand.nodeName() == "Literal"
    ]
    column_first = operands[0].nodeName() != "Literal"
    if node_type == "IsNotNull":
        return [(None, None)]
    if node_type in ("In", "InSet") and column_first:
        values = values if node_type == "In" else items(predicate.hset().toIndexedSeq())
        return [(value, value) for value in values if value is not None]
    if node_type in _COMPARISON_BOUNDS and values[0] is not None:
        offsets = (
            _COMPARISON_BOUNDS[node_type]
            if column_first
            else [x and -x for x in reversed(_COMPARISON_BOUNDS[node_type])]
        )
        return [
            tuple(None if offset is None else values[0] + offset for offset in offsets)
        ]
    return None


def _is_partition_column(table: Table, node: JavaObject) -> bool:
    column = table.partitioning.field
    names = {name.lower() for name in ([column] if column else PSEUDO_COLUMN_TYPES)}
    return node.nodeName() == "AttributeReference" and node.name().lower() in names


def find_partitions_for_values(table: Table, values_df: DataFrame) -> set:
    """Return the partitions of ``table`` that the non-null values of a single-column DataFrame map to.

    Spark reduces the values to distinct partition IDs within the table's range, so the number of
    rows collected to the driver is bounded regardless of the input size.
    """
    if table.partitioning is None:
        raise InvalidOption(
            f"Option partitionsOf needs a partitioned table, unlike {table.name}"
        )
    partitions = table.partitions - {None}
    if not partitions:
        return set()
    (value_field,) = values_df.schema
    value = top_level(value_field.name)
    partitioning = table.partitioning
    partition_id = partitioning.number(value, value_field.dataType)
    if (
        getattr(partitioning, "period", None) == "HOUR"
        and value_field.dataType == DateType()
    ):
        first_hour = unix_date(value).cast("long") * 24
        partition_id = explode(sequence(first_hour, first_hour + 23))
    ids_df = values_df.filter(value.isNotNull()).select(
        partition_id.alias(PARTITION_COLUMN)
    )
    in_range_df = ids_df.filter(
        col(PARTITION_COLUMN).between(min(partitions), max(partitions))
    ).distinct()
    return partitions & {row[PARTITION_COLUMN] for row in in_range_df.collect()}
