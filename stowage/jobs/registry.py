"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stowage.jobs import (
    aggregates,
    catalogs,
    columns,
    evolution,
    exports,
    history,
    joins,
    learning,
    overwrites,
    partitions,
    queries,
    rankings,
    reads,
    scalars,
    streams,
    writes,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reads,
    queries,
    exports,
    writes,
    partitions,
    overwrites,
    evolution,
    columns,
    history,
    streams,
    catalogs,
    joins,
    aggregates,
    rankings,
    scalars,
    learning,
)

#: A job is a public function in these modules whose first two parameters are ``(spark, data_dir)``.
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
