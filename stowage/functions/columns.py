"""Type-agnostic helpers for column references and expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

#: Prefix for internal columns added alongside a table's data columns.
RESERVED_PREFIX = "_stowage_"


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def top_level(name: str) -> Column:
    """Return the top-level column ``name`` without treating dots as nested field access."""
    return col(quoted(name))


def not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, (top_level(column).isNotNull() for column in columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` per element inside a lambda."""
    return transform(array(value), func)[0]
