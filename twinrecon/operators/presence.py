"""Presence reconciliation: which events one side lacks, and which of those are date drift.

Two extracts that should hold the same events are compared on a key (an
entity plus a date text).  Rows without a partner of equal key are
*one-sided*.  One-sided rows of the two sides whose days lie less than
``days`` apart in the same *group* (entity plus kind) are *near matches*:
the same event recorded with drifted dates.  What remains are *residuals*.

Scale notes
-----------
* Equality is plain ``=``: NULL never matches, exactly like an anti join.
* The band join ``|day_l - day_r| < days`` runs as an equi-join on
  ``(group, day bucket)``.  Each side is first reduced to its distinct rows
  with a multiplicity, so repeated rows or a pooled entity with many events a
  day never multiply into the join; the right side is copied into three
  neighbouring buckets and the exact predicate is kept.  No cartesian product.
* "Near some paired day" tests become equi anti joins against the distinct
  paired days, each expanded to the ``2 * days - 1`` days it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._compat import quote, to_col
from ..functions import parse_day
from .pairing import LEFT_N, PAIRS_PER_TASK, RIGHT_N, distinct_with_counts, pair_within_groups, repeat_by

DAY = "__day"
BUCKET = "__bucket"
LEFT_COUNT = "__n_left"
RIGHT_COUNT = "__n_right"
SUFFIXES = ("_left", "_right")


def one_sided(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Whole rows whose key has no partner on the other side, both ways.

    Duplicates are kept, and a row with a NULL key part is always one-sided.
    Each anti join looks up the other side's *distinct* non-NULL keys, reduced
    by partial aggregation before the shuffle, so a key repeated on millions
    of rows costs one lookup entry instead of a hot task on the build side.
    """
    keys = list(keys)
    left_keys = distinct_keys(left, keys)
    right_keys = distinct_keys(right, keys)
    left_only = keep_order(left.join(right_keys, keys, "left_anti"), left)
    right_only = keep_order(right.join(left_keys, keys, "left_anti"), right)
    return left_only, right_only


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct key tuples of ``df`` without a NULL part (those never match).

    Joins with tuples of several columns sort both sides.  Spark judges a table by its compressed files,
    so it would broadcast the keys of nearly all events, and the driver would have to hold them.
    """
    found = df.select(*[to_col(k) for k in keys]).dropna().distinct()
    return found.hint("merge") if len(keys) > 1 else found


def keep_order(joined: DataFrame, like: DataFrame) -> DataFrame:
    """``joined`` with the columns of ``like`` in their order (a join on names puts keys first)."""
    return joined.select(*[to_col(c) for c in like.columns])


def flag_one_sided(df: DataFrame, other: DataFrame, keys: Sequence[str], flag: str = "one_sided") -> DataFrame:
    """``df`` with a boolean ``flag``: true when no row of ``other`` has an equal key."""
    keys = list(keys)
    hits = distinct_keys(other, keys).withColumn("__hit", F.lit(True))
    return df.join(hits, keys, "left").withColumn(flag, F.col("__hit").isNull()).drop("__hit")


def one_sided_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``left_rows``, ``right_rows``, ``left_only``, ``right_only``.

    A single aggregation over both sides, grouped by key, instead of two anti
    joins and four counts: map-side partial aggregation absorbs hot keys.
    """
    keys = list(keys)
    tagged = _tag_sides(left.select(*[to_col(k) for k in keys]), right.select(*[to_col(k) for k in keys]))
    any_null = _any_null(keys)
    per_key = tagged.groupBy(*keys).agg(
        F.sum("__l").alias("nl"), F.sum("__r").alias("nr"), F.max(any_null).alias("has_null")
    )
    return per_key.agg(
        F.coalesce(F.sum("nl"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("nr"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.when(F.col("has_null") | (F.col("nr") == 0), F.col("nl"))), F.lit(0))
        .cast("bigint")
        .alias("left_only"),
        F.coalesce(F.sum(F.when(F.col("has_null") | (F.col("nl") == 0), F.col("nr"))), F.lit(0))
        .cast("bigint")
        .alias("right_only"),
    )


def _distinct_with_days(df: DataFrame, group: Sequence[str], cols: Sequence[str], date: str, count_col: str):
    """Distinct rows over ``group + cols`` with a day and a multiplicity; NULL group parts dropped."""
    keep = [to_col(c) for c in [*group, *cols]]
    cond = F.lit(True)
    for g in group:
        cond = cond & F.col(quote(g)).isNotNull()
    return (
        df.select(*keep)
        .where(cond)
        .groupBy(*group, *cols)
        .agg(F.count(F.lit(1)).alias(count_col))
        .withColumn(DAY, parse_day(date))
        .where(F.col(DAY).isNotNull())
    )


def pair_attributes(left: DataFrame, right: DataFrame, group: Sequence[str], date: str) -> list[str]:
    """Columns that describe a row in a pair: the date, then the left's other shared non-group columns."""
    right_names = set(right.columns)
    rest = [c for c in left.columns if c not in set(group) and c != date and c in right_names]
    return [date, *rest]


def near_pairs_with_counts(
    left_only: DataFrame,
    right_only: DataFrame,
    group: Sequence[str],
    date: str,
    days: int = 7,
    attrs: Sequence[str] | None = None,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Distinct near-match pairs with how many row pairs each stands for.

    Columns: ``group``, each attribute with the left suffix, each with the
    right suffix, ``date_diff`` (absolute days), ``__n_left``, ``__n_right``
    and the two days (``__day_left``, ``__day_right``).  ``days`` is exclusive.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    group = list(group)
    attrs = list(attrs) if attrs is not None else pair_attributes(left_only, right_only, group, date)
    ls, rs = suffixes
    lrows = _distinct_with_days(left_only, group, attrs, date, LEFT_COUNT)
    rrows = _distinct_with_days(right_only, group, attrs, date, RIGHT_COUNT)
    lrows = lrows.withColumnsRenamed({a: a + ls for a in attrs}).withColumnsRenamed({DAY: DAY + ls})
    rrows = rrows.withColumnsRenamed({a: a + rs for a in attrs}).withColumnsRenamed({DAY: DAY + rs})
    # Bucket width = days: a partner within days-1 lies in the same or a neighbouring bucket.
    lrows = lrows.withColumn(BUCKET, F.floor(F.unix_date(F.col(DAY + ls)) / days))
    rrows = rrows.withColumn(
        BUCKET,
        F.explode(
            F.sequence(
                F.floor(F.unix_date(F.col(DAY + rs)) / days) - 1,
                F.floor(F.unix_date(F.col(DAY + rs)) / days) + 1,
            )
        ),
    )
    diff = F.abs(F.datediff(F.col(DAY + ls), F.col(DAY + rs)))
    joined = lrows.join(rrows, [*group, BUCKET], "inner").where(diff < days).drop(BUCKET)
    return joined.select(
        *[to_col(g) for g in group],
        *[to_col(a + ls) for a in attrs],
        *[to_col(a + rs) for a in attrs],
        diff.cast("int").alias("date_diff"),
        F.col(LEFT_COUNT),
        F.col(RIGHT_COUNT),
        F.col(DAY + ls),
        F.col(DAY + rs),
    )


def near_matches(
    left_only: DataFrame,
    right_only: DataFrame,
    group: Sequence[str],
    date: str,
    days: int = 7,
    attrs: Sequence[str] | None = None,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Distinct pairs of one-sided rows in the same group, strictly under ``days`` apart.

    Many-to-many: two left and two right rows in range give four pairs.
    Identical pairs from repeated rows appear once.
    """
    pairs = near_pairs_with_counts(left_only, right_only, group, date, days, attrs, suffixes)
    return pairs.drop(LEFT_COUNT, RIGHT_COUNT, DAY + suffixes[0], DAY + suffixes[1])


def pairs_in_range(pairs_with_counts: DataFrame) -> Column:
    """Aggregate: the number of row pairs (repeats multiplying) behind distinct pairs."""
    return F.coalesce(F.sum(F.col(LEFT_COUNT) * F.col(RIGHT_COUNT)), F.lit(0)).cast("bigint")


def candidate_pairs(
    left_only: DataFrame,
    right_only: DataFrame,
    group: Sequence[str],
    date: str,
    attrs: Sequence[str] | None = None,
    suffixes: tuple[str, str] = SUFFIXES,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Full outer pairing of one-sided rows on the group, with the absolute day distance.

    Every left row meets every right row of its group (repeats multiply);
    rows without a partner come alone.  The output is quadratic per group by
    definition; it stays lazy.  Pairs are formed between distinct rows with
    :func:`~twinrecon.operators.pairing.pair_within_groups`, which spreads a
    group with many pairs over several tasks, and repeats are restored after
    the join; rows alone come from anti joins against the other side's
    distinct groups.
    """
    group = list(group)
    attrs = list(attrs) if attrs is not None else pair_attributes(left_only, right_only, group, date)
    ls, rs = suffixes
    lsel = left_only.select(*[to_col(c) for c in [*group, *attrs]])
    rsel = right_only.select(*[to_col(c) for c in [*group, *attrs]])
    lsuf = lsel.withColumnsRenamed({a: a + ls for a in attrs})
    rsuf = rsel.withColumnsRenamed({a: a + rs for a in attrs})
    lcols = [a + ls for a in attrs]
    rcols = [a + rs for a in attrs]
    out_cols = [*group, *lcols, *rcols]
    paired = pair_within_groups(
        distinct_with_counts(lsuf, [*group, *lcols], LEFT_N),
        distinct_with_counts(rsuf, [*group, *rcols], RIGHT_N),
        group,
        pairs_per_task,
    )
    both = repeat_by(paired, F.col(LEFT_N) * F.col(RIGHT_N)).select(*out_cols)
    left_alone = lsuf.join(distinct_keys(rsel, group), group, "left_anti")
    right_alone = rsuf.join(distinct_keys(lsel, group), group, "left_anti")
    for a in attrs:
        left_alone = left_alone.withColumn(a + rs, F.lit(None).cast(rsuf.schema[a + rs].dataType))
        right_alone = right_alone.withColumn(a + ls, F.lit(None).cast(lsuf.schema[a + ls].dataType))
    out = both.unionByName(left_alone.select(*out_cols)).unionByName(right_alone.select(*out_cols))
    diff = F.abs(F.datediff(parse_day(date + ls), parse_day(date + rs))).cast("int")
    return out.withColumn("date_diff", diff)


def tolerance_filter(pairs: DataFrame, days: int = 7, col: str = "date_diff") -> DataFrame:
    """Keep pairs strictly under ``days`` apart; a NULL distance is dropped."""
    return pairs.where(F.col(col) < days)


def covered_days(paired_days: DataFrame, group: Sequence[str], day_col: str, days: int) -> DataFrame:
    """Distinct ``(group, day)`` lying under ``days`` from some day of ``paired_days``."""
    group = list(group)
    span = days - 1
    return (
        paired_days.select(*[to_col(g) for g in group], F.col(day_col).alias(DAY))
        .distinct()
        .select(
            *[to_col(g) for g in group],
            F.explode(F.sequence(F.date_sub(F.col(DAY), span), F.date_add(F.col(DAY), span))).alias(DAY),
        )
        .distinct()
    )


def second_round_matches(
    right_only: DataFrame,
    pairs_with_counts: DataFrame,
    group: Sequence[str],
    date: str,
    days: int = 7,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Right one-sided rows under ``days`` from a right date already paired, in the same group.

    One row per distinct ``(group, date, paired_date)`` with the absolute
    ``date_diff``; a paired right row meets itself at distance 0.
    """
    group = list(group)
    rs = suffixes[1]
    paired = (
        pairs_with_counts.select(*[to_col(g) for g in group], F.col(date + rs).alias("paired_date"), F.col(DAY + rs).alias("__pday"))
        .distinct()
        .withColumn(BUCKET, F.explode(F.sequence(F.floor(F.unix_date("__pday") / days) - 1, F.floor(F.unix_date("__pday") / days) + 1)))
    )
    rows = (
        right_only.select(*[to_col(g) for g in group], to_col(date))
        .distinct()
        .withColumn(DAY, parse_day(date))
        .where(F.col(DAY).isNotNull())
        .withColumn(BUCKET, F.floor(F.unix_date(F.col(DAY)) / days))
    )
    diff = F.abs(F.datediff(F.col(DAY), F.col("__pday")))
    return (
        rows.join(paired, [*group, BUCKET], "inner")
        .where(diff < days)
        .select(*[to_col(g) for g in group], to_col(date), F.col("paired_date"), diff.cast("int").alias("date_diff"))
    )


def left_residual(
    left_only: DataFrame, pairs: DataFrame, group: Sequence[str], date: str, suffixes: tuple[str, str] = SUFFIXES
) -> DataFrame:
    """Left one-sided rows whose group and date equal the left side of no pair."""
    group = list(group)
    ls = suffixes[0]
    paired = pairs.select(*[to_col(g) for g in group], F.col(quote(date + ls)).alias(date)).distinct()
    return keep_order(left_only.join(paired, [*group, date], "left_anti"), left_only)


def right_residual(
    right_only: DataFrame,
    pairs_with_counts: DataFrame,
    group: Sequence[str],
    date: str,
    days: int = 7,
    rounds: int = 2,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Right one-sided rows not explained by a near match.

    ``rounds=2``: rows with no day, or with no pair in their group whose right
    day lies under ``days`` from theirs (a paired row explains itself).
    ``rounds=1``: rows whose group and date equal the right side of no pair.
    """
    group = list(group)
    rs = suffixes[1]
    if rounds == 1:
        paired = pairs_with_counts.select(*[to_col(g) for g in group], F.col(quote(date + rs)).alias(date)).distinct()
        return keep_order(right_only.join(paired, [*group, date], "left_anti"), right_only)
    if rounds != 2:
        raise ValueError("rounds must be 1 or 2")
    covered = covered_days(pairs_with_counts, group, DAY + rs, days)
    return keep_order(right_only.withColumn(DAY, parse_day(date)).join(covered, [*group, DAY], "left_anti"), right_only)


def _tag_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumns({"__l": F.lit(1), "__r": F.lit(0)}).unionByName(
        right.withColumns({"__l": F.lit(0), "__r": F.lit(1)})
    )


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(quote(c)).isNull()
    return cond
