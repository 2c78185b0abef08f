"""Reading the extract tables a reconciliation compares."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WASHES_LEFT = "washes_left"
WASHES_RIGHT = "washes_right"
STATS_LEFT = "engine_stats_left"
STATS_RIGHT = "engine_stats_right"
RECON_SPECS = "recon_specs"

# The extract tables a job spec may name.
EXTRACT_TABLES = (WASHES_LEFT, WASHES_RIGHT, STATS_LEFT, STATS_RIGHT)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a lazy DataFrame.

    Parquet keeps column pruning and filter pushdown available to every job.
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=EXTRACT_TABLES) -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name; absent tables are left out."""
    found = {}
    for name in names:
        path = table_path(data_dir, name)
        if os.path.exists(path) or "://" in path:
            found[name] = read_table(spark, data_dir, name)
    return found
