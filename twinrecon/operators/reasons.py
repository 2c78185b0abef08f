"""Why the other side has no row of equal key: from unusable keys to events that are truly missing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._compat import to_col
from ..functions import parse_day
from .pairing import LEFT_N, distinct_with_counts, repeat_by
from .presence import DAY, SUFFIXES, covered_days, flag_one_sided, near_pairs_with_counts, one_sided


def explain_one_sided(
    left: DataFrame, right: DataFrame, keys: Sequence[str], group: Sequence[str], date: str, days: int = 7
) -> DataFrame:
    """``side``, the shared columns and ``reason`` of every row whose key the other side lacks, repeats kept.

    ``keys`` are an engine and its ``date``.  The reason is the first that applies:

    * ``incomplete``: part of the key is NULL.
    * ``unreadable``: the date text gives no day.
    * ``same_day``: the other side has an event of that engine and day, written differently.
    * ``drifted``: the presence job explains the row by a near match in ``group`` under ``days`` apart.
    * ``unknown_engine``: the other side has no event of that engine.
    * ``missing``: none of these.

    Reasons are looked up once per distinct row, so repeats of a hot key cost no more than one.
    """
    entity = [k for k in keys if k != date]
    columns = [c for c in left.columns if c in right.columns]
    left, right = (df.select(*[to_col(c) for c in columns]) for df in (left, right))
    left_rows, right_rows = (distinct_with_counts(df, columns, LEFT_N) for df in one_sided(left, right, keys))
    pairs = near_pairs_with_counts(left_rows, right_rows, group, date, days, [date])
    paired = pairs.select(*[to_col(g) for g in group], F.col(date + SUFFIXES[0]).alias(date))
    covered = covered_days(pairs, group, DAY + SUFFIXES[1], days)

    def reasons(side: str, rows: DataFrame, other: DataFrame, explained: DataFrame) -> DataFrame:
        rows = rows.withColumn(DAY, parse_day(date))
        other_days = other.select(*[to_col(e) for e in entity], parse_day(date).alias(DAY))
        rows = flag_one_sided(rows, other_days, [*entity, DAY], "other_day")
        rows = flag_one_sided(rows, explained, explained.columns, "unexplained")
        rows = flag_one_sided(rows, other, entity, "unknown")
        incomplete = reduce(lambda a, b: a | b, [to_col(k).isNull() for k in keys])
        reason = (
            F.when(incomplete, "incomplete").when(F.col(DAY).isNull(), "unreadable").when(~F.col("other_day"), "same_day")
            .when(~F.col("unexplained"), "drifted").when(F.col("unknown"), "unknown_engine").otherwise("missing")
        )
        return repeat_by(rows, F.col(LEFT_N)).select(F.lit(side).alias("side"), *[to_col(c) for c in columns], reason.alias("reason"))

    return reasons("left", left_rows, right, paired).unionByName(reasons("right", right_rows, left, covered))
