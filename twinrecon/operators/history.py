"""One history from two extracts: each event once, whichever side recorded it and on which day."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._compat import to_col
from ..functions import parse_day
from .presence import flag_one_sided, near_pairs_with_counts


def closest_partners(pairs: DataFrame, group: Sequence[str], date: str) -> DataFrame:
    """Of many-to-many near matches, the one-to-one ones: the closest first, then by left and right date text.

    A group's pairs are settled in one task.  They join distinct date texts less
    than a tolerance apart, so the calendar bounds them, not the number of rows.
    """
    left, right = f"{date}_left", f"{date}_right"
    columns = [*group, left, right, "date_diff"]

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, used = None, set()
        for batch in batches:
            taken = []
            for *key, a, b, _ in batch.itertuples(index=False, name=None):
                if key != current:
                    current, used = key, set()
                taken.append(("left", a) not in used and ("right", b) not in used)
                if taken[-1]:
                    used |= {("left", a), ("right", b)}
            yield batch[taken]

    narrow = pairs.select(*[to_col(c) for c in columns])
    ordered = narrow.repartition(*group).sortWithinPartitions(*group, "date_diff", left, right)
    return ordered.mapInPandas(settle, narrow.schema)


def merge_histories(
    left: DataFrame, right: DataFrame, keys: Sequence[str], group: Sequence[str], date: str, days: int = 7
) -> DataFrame:
    """``group``, ``<date>_left``, ``<date>_right``, ``status``, ``date_diff``: every event of either side once.

    An event is a distinct ``(group, date)``; NULLs are alike.  It is ``exact`` if the
    other side has its key.  Of the others, events of one group under ``days`` apart are
    linked one to one as ``drifted``; the rest are ``left_only`` or ``right_only``.
    """
    group = list(group)
    columns = list(dict.fromkeys([*group, *keys, date]))
    lefts, rights = (
        flag_one_sided(own.select(*[to_col(c) for c in columns]).distinct(), other, keys) for own, other in ((left, right), (right, left))
    )
    pairs = near_pairs_with_counts(lefts.where("one_sided"), rights.where("one_sided"), group, date, days, [date])
    a, b = F.col(f"{date}_left"), F.col(f"{date}_right")
    partners = closest_partners(pairs, group, date).select(
        *group, F.inline(F.array(
            F.struct(F.lit("left").alias("side"), a.alias(date), b.alias("partner"), "date_diff"),
            F.struct(F.lit("right").alias("side"), b.alias(date), a.alias("partner"), "date_diff"),
        )),
    )
    events = lefts.withColumn("side", F.lit("left")).unionByName(rights.where("one_sided").withColumn("side", F.lit("right")))
    linked = events.join(partners, [*group, "side", date], "left")
    is_left, drifted = F.col("side") == "left", F.col("partner").isNotNull()
    exact = ~F.col("one_sided")
    return linked.where(is_left | ~drifted).select(
        *group,
        F.when(is_left, to_col(date)).alias(f"{date}_left"),
        F.when(exact | ~is_left, to_col(date)).otherwise(F.col("partner")).alias(f"{date}_right"),
        F.when(exact, "exact").when(drifted, "drifted").otherwise(F.concat("side", F.lit("_only"))).alias("status"),
        F.when(exact & parse_day(date).isNotNull(), 0).otherwise(F.col("date_diff")).alias("date_diff"),
    )
