"""Shared fixtures for the Spark session, test datasets and warehouse."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from stowage import Warehouse
from stowage.session import build_session
from tests.extreme_tables import write_tables

# Tests run many short jobs, which the JVM's optimizing compiler only slows down.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "stowage-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("session-catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the dataset directories: standard, nulls and duplicates, extreme values, and empty."""
    provided_dirs = {name: str(data_root / name) for name in ("sf0.01", "odd")}
    generated_dirs = {
        name: write_tables(
            data_root / "sf0.001", tmp_path_factory.mktemp(name), row_count
        )
        for name, row_count in (("extreme", 150), ("empty", 0))
    }
    return provided_dirs | generated_dirs


@pytest.fixture(scope="module", params=["sf0.01", "odd", "extreme", "empty"])
def data_dir(request, spark, data_folders) -> Iterator[str]:
    """Yield each dataset path. Edge cases also vary Spark config, which must not affect results."""
    dataset_dir = data_folders[request.param]
    if request.param == "odd" and not Path(dataset_dir).is_dir():
        pytest.skip("the data folder has no odd tables")
    with _preserve_spark_conf(spark) as set_conf:
        if request.param in ("odd", "extreme"):
            set_conf("spark.sql.session.timeZone", "America/St_Johns")
        if request.param == "odd":
            set_conf("spark.sql.ansi.enabled", False)
            set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
        yield dataset_dir


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), dataset="shop")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    with _preserve_spark_conf(spark) as set_conf:
        yield set_conf


@contextmanager
def _preserve_spark_conf(spark):
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
