"""Residuals of one presence run against those of the run before, so that only changes need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._compat import to_col
from .presence import PresenceSpec, reconcile_presence


def store_residuals(left: DataFrame, right: DataFrame, path: str, spec: PresenceSpec = PresenceSpec()) -> DataFrame:
    """Write a run's distinct residuals, tagged with their ``side``, to the new folder ``path`` and return them."""
    result = reconcile_presence(left, right, spec)
    columns = [to_col(c) for c in left.columns]
    tagged = [df.select(F.lit(side).alias("side"), *columns) for side, df in (("left", result.left_residual), ("right", result.right_residual))]
    tagged[0].unionByName(tagged[1]).distinct().write.parquet(path)
    return left.sparkSession.read.parquet(path)


def residual_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Every distinct residual of two runs with its ``change``: ``new``, ``settled``, or ``open`` if both runs have it.

    Residuals are the same if all columns are equal, NULLs alike.
    """
    both = before.withColumn("_now", F.lit(False)).unionByName(now.withColumn("_now", F.lit(True)))
    first, last = F.min("_now"), F.max("_now")
    change = F.when(first, "new").when(last, "open").otherwise("settled")
    return both.groupBy(*[to_col(c) for c in now.columns]).agg(change.alias("change"))
