"""Run SQL queries against warehouse tables and cache their results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from contextlib import ExitStack
from time import monotonic
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from stowage.functions.columns import RESERVED_PREFIX, quoted
from stowage.options import ReadOptions
from stowage.plans import lineage
from stowage.plans.inspection import find_cte_names, is_sorted, find_table_references
from stowage.session import materialize, create_owned_scratch, temporary_view
from stowage.sources import parameters
from stowage.storage import ManagedPath


def run_query(
    spark: SparkSession,
    query: str,
    options: ReadOptions,
    find_table: Callable[[str], DataFrame | None],
) -> DataFrame:
    """Return a lazy DataFrame for ``query``.

    Tables resolved by ``find_table`` are defined as CTEs around the query. Spark resolves all
    other names, so the query's own CTEs and the session's tables work as usual.
    """
    sql_args = parameters.build_sql_args(options)
    sql = parameters.convert_parameter_markers(query).strip().rstrip(";")
    table_refs = find_table_references(spark, sql)
    tables = {
        name: find_table(name) for name in sorted({ref.name for ref in table_refs})
    }
    aliases = _assign_table_aliases(list(tables), find_cte_names(spark, sql))
    resolved_tables = {name: df for name, df in tables.items() if df is not None}
    if not resolved_tables:
        return spark.sql(sql, args=sql_args)

    for ref in reversed(table_refs):
        if ref.name in resolved_tables:
            sql = sql[: ref.start] + aliases[ref.name] + sql[ref.end :]
    with ExitStack() as stack:
        ctes = ", ".join(
            f"{aliases[name]} AS (TABLE {stack.enter_context(temporary_view(df))})"
            for name, df in resolved_tables.items()
        )
        return spark.sql(f"WITH {ctes} (\n{sql}\n)", args=sql_args)


def _assign_table_aliases(names: list[str], cte_names: set[str]) -> dict[str, str]:
    """Alias each table to its unqualified name, so that ``table.column`` resolves.

    Falls back to the full name if the alias would collide with another table or a CTE in the query.
    """
    short_names = {name: name.rpartition(".")[2] for name in names}
    counts = Counter(alias.lower() for alias in [*short_names.values(), *cte_names])
    return {
        name: quoted(alias if counts[alias.lower()] == 1 else name)
        for name, alias in short_names.items()
    }


class _CacheEntry(NamedTuple):
    rows: DataFrame
    folder: ManagedPath
    kept_at: float
    lifetime: float


class QueryResultCache:
    """A TTL cache of query results, materialized in shared scratch space.

    The cache key includes the query text, parameters and input table states, so a change to any
    of them takes effect immediately.
    """

    def __init__(self):
        self._results: dict[str, list[_CacheEntry]] = {}

    def serve(
        self, query: str, options: ReadOptions, df: DataFrame, input_states: dict
    ) -> DataFrame:
        """Return the cached result of ``query``, materializing ``df`` if missing or expired."""
        ttl_seconds = options.cache_expiration_time_in_minutes * 60
        params = options.named_parameters, options.positional_parameters
        entries = self._results.setdefault(
            repr((query, params, df.columns, input_states)), []
        )
        if not entries or monotonic() - entries[-1].kept_at >= ttl_seconds:
            folder = create_owned_scratch(df.sparkSession)
            cached_df = lineage.tag(
                _materialize_result(df, folder), lineage.get_direct_inputs(df)
            )
            entries.append(_CacheEntry(cached_df, folder, monotonic(), ttl_seconds))
        entries[-1] = entries[-1]._replace(
            lifetime=max(ttl_seconds, entries[-1].lifetime)
        )
        return entries[-1].rows

    def free_expired(self) -> int:
        """Evict expired results and return the number of bytes freed."""
        freed_bytes = 0
        for entries in self._results.values():
            while entries and monotonic() - entries[0].kept_at >= entries[0].lifetime:
                freed_bytes += entries.pop(0).folder.free()
        self._results = {
            key: entries for key, entries in self._results.items() if entries
        }
        return freed_bytes


def _materialize_result(df: DataFrame, folder: ManagedPath) -> DataFrame:
    """Materialize ``df``, with row positions if sorted, because Spark reads files largest first."""
    if not is_sorted(df):
        return materialize(df, folder)
    position_col = f"{RESERVED_PREFIX}position"
    stored_df = materialize(
        df.withColumn(position_col, monotonically_increasing_id()), folder
    )
    return stored_df.orderBy(position_col).drop(position_col)
