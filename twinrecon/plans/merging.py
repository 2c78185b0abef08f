"""One table of events from two extracts: gaps in one filled from the other."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._compat import to_col
from ..operators.columns import shared_column_names

# The text that exports write for a missing value.
MISSING_TEXT = "NULL"


def merge_events(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``status``, ``conflicts`` and the other shared columns: every event of either side once.

    An event is a distinct key without NULLs.  ``status`` names the tables that hold it: ``both``, ``left_only`` or ``right_only``.
    A value is that of the right side, or of the left side where the right has none; NULL and the text
    NULL count as none.  Of several values on one side the least counts.  ``conflicts`` counts columns whose two sides differ.
    """
    names = [c for c in shared_column_names(left, right) if c not in keys]
    columns = [to_col(c) for c in [*keys, *names]]
    both = left.select(F.lit(True).alias("_is_left"), *columns).unionByName(right.select(F.lit(False).alias("_is_left"), *columns))
    is_left = F.col("_is_left")

    def least(name: str, side: Column) -> Column:
        return F.min(F.when(side & (to_col(name) != MISSING_TEXT), to_col(name)))

    values = [F.struct(least(c, is_left).alias("left"), least(c, ~is_left).alias("right")).alias(f"_{i}") for i, c in enumerate(names)]
    events = both.dropna(subset=list(keys)).groupBy(*[to_col(k) for k in keys]).agg(
        F.max(is_left).alias("_in_left"), F.max(~is_left).alias("_in_right"), *values
    )
    status = F.when(~F.col("_in_right"), "left_only").when(~F.col("_in_left"), "right_only").otherwise("both")
    differs = [F.coalesce((F.col(f"_{i}.left") != F.col(f"_{i}.right")).cast("int"), F.lit(0)) for i in range(len(names))]
    merged = [F.coalesce(f"_{i}.right", f"_{i}.left").alias(c) for i, c in enumerate(names)]
    conflicts = reduce(lambda a, b: a + b, differs, F.lit(0))
    return events.select(*[to_col(k) for k in keys], status.alias("status"), conflicts.alias("conflicts"), *merged)


def run_merge(left: DataFrame, right: DataFrame, keys: Sequence[str], out_dir: str) -> DataFrame:
    """Write the merged events to ``merged`` under the new folder ``out_dir``, and return them.

    Rows whose key has a NULL name no event.  They go to ``unnamed`` whole, with their ``side``.
    """
    unnamed = reduce(lambda a, b: a | b, [to_col(k).isNull() for k in keys])
    aside = [df.where(unnamed).withColumn("side", F.lit(side)) for side, df in (("left", left), ("right", right))]
    aside[0].unionByName(aside[1], allowMissingColumns=True).write.parquet(os.path.join(out_dir, "unnamed"))
    path = os.path.join(out_dir, "merged")
    merge_events(left, right, keys).write.parquet(path)
    return left.sparkSession.read.parquet(path)
