"""Helpers for loading job inputs and preparing the target warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.catalog.table import ExternalFiles
from stowage.session import create_scratch_folder
from stowage.sources.files import qualify_paths
from stowage.warehouse import Warehouse

#: Optional caller-provided warehouse, with a default dataset, for persisting a job's tables.
TargetWarehouse = Warehouse | None


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_revised_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the county revisions, keeping only the columns of the original reports."""
    return load(spark, data_dir, "county_revisions").drop("probable_cases", "revision")


def prepare_warehouse(
    spark: SparkSession,
    data_dir: str | None = None,
    *tables: str,
    into: TargetWarehouse = None,
) -> Warehouse:
    """Return ``into`` or a new scratch warehouse, with ``tables`` registered under ``source``."""
    warehouse = into or Warehouse(spark, create_scratch_folder(spark), dataset="work")
    for table in tables:
        name = f"source.{table}"
        files = qualify_paths(spark, ExternalFiles(table_path(data_dir, table)))
        if not (warehouse.exists(name) and warehouse.table(name).files == files):
            warehouse.create_external_table(name, files)
    return warehouse
