"""Read-only helpers for inspecting Spark logical plans without building or rewriting them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

_ORDER_PRESERVING_NODES = ("Project", "Filter", "GlobalLimit", "LocalLimit", "Offset")
_QUERY_START = re.compile(r"\(|\b(?:SELECT|WITH|VALUES|TABLE|FROM)\b", re.IGNORECASE)


class TableReference(NamedTuple):
    """A table name and its character offsets in the SQL text."""

    name: str
    start: int
    end: int


class Statement(NamedTuple):
    """The source text and parsed plan of one statement in a SQL script."""

    text: str
    plan: JavaObject


def items(sequence: JavaObject) -> list:
    """Convert a Scala sequence to a Python list."""
    return [sequence.apply(index) for index in range(sequence.size())]


def walk(
    plan: JavaObject, stop_at: Callable[[JavaObject], object] = lambda _: False
) -> Iterator[JavaObject]:
    """Yield the nodes of a plan and its subqueries, skipping descendants of ``stop_at`` matches."""
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        if not stop_at(node):
            stack += items(node.children()) + items(node.innerChildren())


def analyzed_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().analyzed()


def optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate for ``df`` that Spark uses to plan broadcast joins."""
    return int(optimized_plan(df).stats().sizeInBytes())


def is_sorted(df: DataFrame) -> bool:
    """Check whether the plan ends in a sort, ignoring order-preserving operators."""
    node = optimized_plan(df)
    while node.nodeName() in _ORDER_PRESERVING_NODES:
        node = node.child()
    return node.nodeName() == "Sort"


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target shuffle partition size for adaptive query execution, in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def scanned_files(node: JavaObject) -> JavaObject | None:
    """Return the plan node's ``FileIndex``, or ``None`` if it is not a file scan."""
    if node.nodeName() != "LogicalRelation":
        return None
    relation = node.relation()
    is_file_scan = relation.getClass().getSimpleName() == "HadoopFsRelation"
    return relation.location() if is_file_scan else None


def scanned_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the input files of ``df``."""
    file_indexes = map(scanned_files, walk(analyzed_plan(df)))
    return sum(index.sizeInBytes() for index in file_indexes if index is not None)


def find_table_references(spark: SparkSession, query: str) -> list[TableReference]:
    """Return the table references Spark's parser finds in ``query``, in order of appearance.

    Any statement other than a query raises a syntax error, so a read cannot modify anything.
    """
    references = set()
    for node in walk(_get_sql_parser(spark).parseQuery(query)):
        if node.nodeName() == "UnresolvedRelation":
            start = node.origin().startIndex().get()
            stop = node.origin().stopIndex().get()
            references.add(
                TableReference(
                    node.multipartIdentifier().mkString("."), start, stop + 1
                )
            )
    return sorted(references, key=lambda reference: reference.start)


def find_cte_names(spark: SparkSession, query: str) -> set[str]:
    """Return the names of all CTEs defined in ``query``, including nested ones."""
    nodes = walk(_get_sql_parser(spark).parseQuery(query))
    clauses = (
        node.cteRelations() for node in nodes if node.nodeName() == "UnresolvedWith"
    )
    return {definition._1() for clause in clauses for definition in items(clause)}


def parse_statements(spark: SparkSession, script: str) -> list[Statement]:
    """Parse a SQL script of semicolon-terminated statements."""
    block = f"BEGIN\n{script}\nEND"
    return [
        Statement(
            block[
                node.origin().startIndex().get() : node.origin().stopIndex().get() + 1
            ],
            node.parsedPlan() if node.nodeName() == "SingleStatement" else node,
        )
        for node in items(_get_sql_parser(spark).parsePlan(block).collection())
    ]


def extract_trailing_query(spark: SparkSession, statement: Statement) -> str:
    """Return the statement's longest suffix that parses to the same node type as its query."""
    for match in _QUERY_START.finditer(statement.text):
        suffix = statement.text[match.start() :]
        with suppress(ParseException):
            if (
                _get_sql_parser(spark).parseQuery(suffix).nodeName()
                == statement.plan.query().nodeName()
            ):
                return suffix
    raise ValueError(f"No query ends this statement: {statement.text}")


def _get_sql_parser(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().sqlParser()
