"""Streaming reports: the right wash extract read as a stream, in the order its files arrived.

Each report starts its stream on the table's files, runs it until every
file present has been processed (``availableNow``), and returns the table
the stream wrote.  Checkpoints and outputs live in a fresh folder under the
session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.storage import fresh_dir
from ..sources.tables import WASHES_LEFT, WASHES_RIGHT, read_table, table_path
from ..streaming.washes import (
    read_landing,
    read_near_matches,
    read_presence_counts,
    start_daily_counts,
    start_near_matches,
    start_presence_counts,
    start_right_only,
)

# Enough for a batch's fixed costs not to count; its rows are spread over all executors.
BYTES_PER_BATCH = 1 << 30


def _right_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, WASHES_RIGHT)
    schema = read_table(spark, data_dir, WASHES_RIGHT).schema
    if os.path.isdir(path):
        return read_landing(spark, path, schema, bytes_per_batch=BYTES_PER_BATCH)
    return read_landing(spark, os.path.dirname(path), schema, file_glob=os.path.basename(path), bytes_per_batch=BYTES_PER_BATCH)


def streaming_right_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right wash rows whose key the left extract lacks, appended as they arrive."""
    work = fresh_dir(spark, "stream_right_only")
    left = read_table(spark, data_dir, WASHES_LEFT)
    out = os.path.join(work, "rows")
    start_right_only(_right_stream(spark, data_dir), left, out, os.path.join(work, "checkpoint")).awaitTermination()
    return spark.read.parquet(out)


def streaming_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-day wash counts of the right extract, late rows included."""
    work = fresh_dir(spark, "stream_daily_counts")
    out = os.path.join(work, "counts")
    start_daily_counts(_right_stream(spark, data_dir), out, os.path.join(work, "checkpoint")).awaitTermination()
    return spark.read.parquet(out)


def streaming_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near matches of arriving right-only rows with still-unmatched left rows of their group."""
    work = fresh_dir(spark, "stream_near_matches")
    left = read_table(spark, data_dir, WASHES_LEFT)
    out = os.path.join(work, "out")
    start_near_matches(_right_stream(spark, data_dir), left, out, os.path.join(work, "checkpoint")).awaitTermination()
    return read_near_matches(spark, out)


def streaming_presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running one-sided rows per wash day; a left row leaves its count once a partner arrives."""
    work = fresh_dir(spark, "stream_presence_counts")
    left = read_table(spark, data_dir, WASHES_LEFT)
    out = os.path.join(work, "out")
    start_presence_counts(_right_stream(spark, data_dir), left, out, os.path.join(work, "checkpoint")).awaitTermination()
    return read_presence_counts(spark, out)
