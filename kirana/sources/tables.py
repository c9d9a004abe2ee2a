"""Reading the raw retail tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw inputs the jobs receive, one Parquet file (or folder) each.
RETAIL_TABLES = ["order_lines", "products", "categories", "mart_orders", "state_points"]


def table_path(folder: str, name: str) -> str:
    """Path of ``<name>.parquet`` under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Column pruning and filter pushdown
    reach the scan through Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The named tables (default: all raw inputs) by name."""
    return {n: read_table(spark, folder, n) for n in (names or RETAIL_TABLES)}
