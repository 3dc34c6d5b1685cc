"""SparkSession setup, shared scratch storage and session utilities."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowage.errors import InvalidOption
from stowage.plans.inspection import estimate_size_bytes, advisory_partition_bytes
from stowage.storage import ManagedPath, Storage

Item = TypeVar("Item")
Result = TypeVar("Result")

SCRATCH_SETTING = "spark.checkpoint.dir"
KEEP_SCRATCH_SETTING = "spark.stowage.keepScratch"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEAST_TASK_BYTES = 2**19

_defaults_lock = threading.Lock()
_override_lock = threading.RLock()
_defaults_in_use: Counter = Counter()


def build_session(
    app_name: str = "stowage", settings: dict | None = None
) -> SparkSession:
    """Get or create a session in UTC with the Spark UI disabled, unless overridden by ``settings``.

    The master and resources come from ``settings`` or ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=_SESSION_DEFAULTS | (settings or {})).getOrCreate()


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch directory under ``spark.checkpoint.dir``, accessible to all executors.

    It is removed when the application ends, unless ``spark.stowage.keepScratch`` is true.
    """
    return create_owned_scratch(spark).path


def create_owned_scratch(spark: SparkSession) -> ManagedPath:
    """Like :func:`create_scratch_folder`, but return a handle that allows early cleanup."""
    storage = Storage(spark, _get_checkpoint_dir(spark))
    scratch_dir = ManagedPath(storage, storage.root, prefix="stowage-")
    if spark.conf.get(KEEP_SCRATCH_SETTING, "false").lower() != "true":
        scratch_dir.make_temporary_folder()
    return scratch_dir


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir():
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise InvalidOption(
            f"Set {SCRATCH_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stowage-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, scratch_dir: ManagedPath | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so the result survives executor loss.

    Shuffle file cleanup is enabled by default for the write, as those files are not needed afterwards.
    """
    spark = rows.sparkSession
    path = f"{(scratch_dir or create_owned_scratch(spark)).path}/rows"
    with standard_timestamps(spark), default_setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to parallelize expensive per-row work when the input is too small to use all cores."""
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    cores = spark.sparkContext.defaultParallelism
    num_tasks = min(cores, size_bytes // _LEAST_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < cores * advisory_partition_bytes(spark)
        else rows
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def temporary_view(rows: DataFrame) -> Iterator[str]:
    """Register ``rows`` as a temporary view within the context and yield its unique name."""
    name = f"stowage_{uuid.uuid4().hex}"
    rows.createTempView(name)
    try:
        yield name
    finally:
        # The public dropTempView would also unpersist the DataFrame if the user has cached it.
        rows.sparkSession._jsparkSession.sessionState().catalog().dropTempView(name)


def get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix stripped."""
    # spark.conf.getAll fetches each setting individually, which takes about 100 ms.
    keys = spark._jsparkSession.conf().getAll().keys().mkString("\n").splitlines()
    return {
        key.removeprefix(prefix): spark.conf.get(key)
        for key in keys
        if key.startswith(prefix)
    }


@contextmanager
def default_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set ``key`` to ``value`` unless the user has already set it. Thread-safe."""
    refcount_key = (id(spark), key)
    with _defaults_lock:
        uses_default = (
            refcount_key in _defaults_in_use or spark.conf.get(key, None) is None
        )
        if uses_default:
            _defaults_in_use[refcount_key] += 1
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if uses_default:
            with _defaults_lock:
                _defaults_in_use[refcount_key] -= 1
                if not _defaults_in_use[refcount_key]:
                    del _defaults_in_use[refcount_key]
                    spark.conf.unset(key)


@contextmanager
def overridden_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override ``key`` with ``value``. This holds a lock, so keep the block short."""
    with _override_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, str(value))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def standard_timestamps(spark: SparkSession) -> AbstractContextManager:
    """Write Parquet timestamps as TIMESTAMP_MICROS. Spark's default, INT96, has no statistics for pruning."""
    return default_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
