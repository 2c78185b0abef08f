"""Following date drift beyond single pairs: nearest gaps, transitive hops, clusters.

All three look at *distinct days* per entity or group rather than rows.  The
number of distinct days a group can hold is bounded by the time span of the
data, not by its volume, so the per-group windows below stay small even for
a pooled entity holding a large share of all rows.  Results are joined back
to the rows afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._compat import quote, to_col
from ..functions import parse_day
from .presence import DAY, SUFFIXES


def _not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(quote(c)).isNotNull()
    return cond


def nearest_missing_gap(
    left_only: DataFrame,
    right_only: DataFrame,
    entity: str,
    date: str,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """For each left one-sided row, the nearest right one-sided date of the same entity.

    One row per left row (repeats kept): ``entity``, ``<date>_left``,
    ``<date>_right`` and the signed ``date_diff`` (left day minus right day).
    A tie goes to the earlier right day.  With no left day or no right
    candidate the right date and the gap are NULL.

    Works on distinct days: the right days of an entity and the distinct
    left dates are ordered once per entity; ``last``/``first`` over the
    ordering give the closest right day before and after each left day.
    """
    ls, rs = suffixes
    lkeys = (
        left_only.select(to_col(entity), to_col(date))
        .where(_not_null([entity, date]))
        .distinct()
        .withColumn(DAY, parse_day(date))
        .where(F.col(DAY).isNotNull())
    )
    rdays = (
        right_only.select(to_col(entity), to_col(date))
        .where(_not_null([entity, date]))
        .withColumn(DAY, parse_day(date))
        .where(F.col(DAY).isNotNull())
        # Several right texts may share a day (a time suffix); keep the smallest text.
        .groupBy(entity, DAY)
        .agg(F.min(to_col(date)).alias("__rdate"))
    )
    nodes = lkeys.select(
        to_col(entity), F.col(DAY), to_col(date).alias("__ldate"), F.lit(None).cast("string").alias("__rdate"), F.lit(1).alias("__side")
    ).unionByName(
        rdays.select(to_col(entity), F.col(DAY), F.lit(None).cast("string").alias("__ldate"), F.col("__rdate"), F.lit(0).alias("__side"))
    )
    # Right nodes sort before left nodes of the same day, so "before" includes an equal day.
    w = Window.partitionBy(entity).orderBy(F.col(DAY), F.col("__side"))
    rday = F.when(F.col("__side") == 0, F.col(DAY))
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    located = nodes.select(
        to_col(entity),
        F.col(DAY),
        F.col("__ldate"),
        F.col("__side"),
        F.last(rday, ignorenulls=True).over(before).alias("__prev_day"),
        F.last(F.col("__rdate"), ignorenulls=True).over(before).alias("__prev_date"),
        F.first(rday, ignorenulls=True).over(after).alias("__next_day"),
        F.first(F.col("__rdate"), ignorenulls=True).over(after).alias("__next_date"),
    ).where(F.col("__side") == 1)
    prev_gap = F.datediff(F.col(DAY), F.col("__prev_day"))
    next_gap = F.datediff(F.col("__next_day"), F.col(DAY))
    use_prev = F.col("__prev_day").isNotNull() & (F.col("__next_day").isNull() | (prev_gap <= next_gap))
    best = located.select(
        to_col(entity),
        F.col("__ldate").alias(date),
        F.when(use_prev, F.col("__prev_date")).otherwise(F.col("__next_date")).alias(date + rs),
        F.when(use_prev, prev_gap).otherwise(-next_gap).cast("int").alias("date_diff"),
    )
    rows = left_only.select(to_col(entity), to_col(date))
    return rows.join(best, [entity, date], "left").select(
        to_col(entity), to_col(date).alias(date + ls), F.col(quote(date + rs)), F.col("date_diff")
    )


def transitive_right_residual(
    right_only: DataFrame,
    pairs_with_counts: DataFrame,
    group: Sequence[str],
    date: str,
    days: int = 7,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Right one-sided rows not reached from a paired right row by hops under ``days``.

    Starting from the right sides of near-match pairs, any right one-sided
    row of the same group with a day under ``days`` from an explained day is
    explained too, repeatedly.  Along one group's ordered distinct days that
    closure is exactly the runs of days whose consecutive gaps stay under
    ``days``; a run is explained when it holds a paired day.  One window over
    distinct days per group, no iteration.
    """
    group = list(group)
    rs = suffixes[1]
    seeds = pairs_with_counts.select(*[to_col(g) for g in group], F.col(DAY + rs).alias(DAY)).distinct().withColumn("__seed", F.lit(True))
    rdays = (
        right_only.select(*[to_col(g) for g in group], to_col(date))
        .where(_not_null(group))
        .withColumn(DAY, parse_day(date))
        .where(F.col(DAY).isNotNull())
        .select(*[to_col(g) for g in group], F.col(DAY))
        .distinct()
    )
    marked = rdays.join(seeds, [*group, DAY], "left")
    w = Window.partitionBy(*group).orderBy(DAY)
    gap = F.datediff(F.col(DAY), F.lag(F.col(DAY)).over(w))
    runs = marked.withColumn("__new_run", F.when(gap.isNull() | (gap >= days), 1).otherwise(0)).withColumn(
        "__run", F.sum("__new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    explained = (
        runs.withColumn("__run_seeded", F.max(F.coalesce(F.col("__seed"), F.lit(False))).over(Window.partitionBy(*group, "__run")))
        .where(F.col("__run_seeded"))
        .select(*[to_col(g) for g in group], F.col(DAY))
    )
    return right_only.withColumn(DAY, parse_day(date)).join(explained, [*group, DAY], "left_anti").select(
        *[to_col(c) for c in right_only.columns]
    )


def drift_clusters(
    left_only: DataFrame,
    right_only: DataFrame,
    group: Sequence[str],
    date: str,
    days: int = 7,
) -> DataFrame:
    """Clusters of one-sided days linked across sides by drift under ``days``.

    Nodes are distinct ``(side, group, day)``; a left and a right node of the
    same group are linked when their days differ by under ``days``.  Linked
    nodes between two linked days are themselves linked, so every cluster is
    a contiguous run of the group's day-ordered nodes.  A run ends before a
    node when no link crosses that boundary: the latest left day before it is
    ``days`` or more before the earliest right day from it on, and the same
    with sides swapped.  Returns clusters with at least one link: ``group``,
    ``first_day``, ``last_day``, ``left_nodes``, ``right_nodes``.
    """
    group = list(group)

    def nodes(df: DataFrame, side: int) -> DataFrame:
        return (
            df.select(*[to_col(g) for g in group], to_col(date))
            .where(_not_null(group))
            .withColumn(DAY, parse_day(date))
            .where(F.col(DAY).isNotNull())
            .select(*[to_col(g) for g in group], F.col(DAY))
            .distinct()
            .withColumn("__side", F.lit(side))
        )

    allnodes = nodes(left_only, 0).unionByName(nodes(right_only, 1))
    w = Window.partitionBy(*group).orderBy(DAY, "__side")
    upto_prev = w.rowsBetween(Window.unboundedPreceding, -1)
    from_here = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    lday = F.when(F.col("__side") == 0, F.unix_date(F.col(DAY)))
    rday = F.when(F.col("__side") == 1, F.unix_date(F.col(DAY)))
    staged = allnodes.select(
        "*",
        F.max(lday).over(upto_prev).alias("__l_before"),
        F.max(rday).over(upto_prev).alias("__r_before"),
        F.min(lday).over(from_here).alias("__l_from"),
        F.min(rday).over(from_here).alias("__r_from"),
    )
    crosses = ((F.col("__r_from") - F.col("__l_before")) < days) | ((F.col("__l_from") - F.col("__r_before")) < days)
    cut = F.when(F.coalesce(crosses, F.lit(False)), 0).otherwise(1)
    clustered = staged.withColumn("__cut", cut).withColumn(
        "__cluster", F.sum("__cut").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        clustered.groupBy(*group, "__cluster")
        .agg(
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.count_if(F.col("__side") == 0).cast("bigint").alias("left_nodes"),
            F.count_if(F.col("__side") == 1).cast("bigint").alias("right_nodes"),
        )
        .where((F.col("left_nodes") > 0) & (F.col("right_nodes") > 0))
        .drop("__cluster")
    )
