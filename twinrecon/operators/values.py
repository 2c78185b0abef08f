"""Value reconciliation: align events both sides hold and compare chosen measures.

Both extracts are cut to the columns they share, date texts are cut to the
day, and rows are aligned on the key.  Each measure gets a verdict (exact text
equality) and, when asked, a percentage difference against the right side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._compat import quote, to_col
from ..functions import match_verdict, percent_difference
from .columns import cut_to_day, drop_index_column, shared_column_names

SUFFIXES = ("_left", "_right")
# A key with more pairs of rows than this has its values counted before they are joined.
PAIRS_PER_KEY = 16


def prepare_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    truncate: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Drop the export index, keep shared columns (keys first, then left order), cut dates.

    Every name in ``truncate`` present on both sides is cut to its first ten
    characters on both sides, so a right date carrying ``00:00:00`` meets the
    plain left date.
    """
    left = drop_index_column(left)
    right = drop_index_column(right)
    names = shared_column_names(left, right, keys)
    cols = [to_col(c) for c in names]
    return cut_to_day(left.select(*cols), truncate), cut_to_day(right.select(*cols), truncate)


def align(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "key",
    date: str | None = None,
    suffixes: tuple[str, str] = SUFFIXES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Both sides' values on one row per key match: keys, all ``<c>_left``, all ``<c>_right``.

    ``how='key'``: every left row with every right row of equal key (repeats
    multiply; NULL keys never align).  ``how='date'``: first keep the rows
    whose ``date`` occurs anywhere on the other side, for any entity, then
    join on the key keeping every kept left row (right values NULL when it
    has no partner).  ``columns`` narrows the non-key columns carried.
    """
    keys = list(keys)
    others = [c for c in left.columns if c not in set(keys)]
    if columns is not None:
        others = [c for c in others if c in set(columns)]
    ls, rs = suffixes
    lsel = left.select(*[to_col(k) for k in keys], *[to_col(c).alias(c + ls) for c in others])
    rsel = right.select(*[to_col(k) for k in keys], *[to_col(c).alias(c + rs) for c in others])
    if how == "key":
        joined = lsel.join(rsel, keys, "inner")
    elif how == "date":
        if date is None:
            raise ValueError("align='date' needs the date column")
        lsel = shared_date_filter(lsel, right, date)
        rsel = shared_date_filter(rsel, left, date)
        joined = lsel.join(rsel, keys, "left")
    else:
        raise ValueError(f"unknown alignment {how!r}; use 'key' or 'date'")
    return joined.select(
        *[to_col(k) for k in keys], *[to_col(c + ls) for c in others], *[to_col(c + rs) for c in others]
    )


def meet(left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str] = SUFFIXES) -> DataFrame:
    """All rows of both sides: one row per key match, and every row without a partner alone.

    Columns as :func:`align` gives them, then ``in_left`` and ``in_right``, true or NULL.  One-sided and aligned
    rows can both be taken from it, so whole rows are shuffled once for all reports.
    """
    keys = list(keys)
    whole = reduce(Column.__and__, [to_col(k).isNotNull() for k in keys])

    def tagged(df: DataFrame, suffix: str, flag: str) -> DataFrame:
        others = [c for c in df.columns if c not in set(keys)]
        # A key with a NULL part meets nothing; its rows are spread, or one task would get them all.
        spread = F.when(whole, F.lit(0).cast("long")).otherwise(F.xxhash64(*[to_col(c) for c in df.columns]))
        return df.select(*[to_col(k) for k in keys], *[to_col(c).alias(c + suffix) for c in others], F.lit(True).alias(flag), spread.alias("__spread"))

    sides = tagged(left, suffixes[0], "in_left"), tagged(right, suffixes[1], "in_right")
    names = [*keys, *[c for df in sides for c in df.columns if c not in {*keys, "in_left", "in_right", "__spread"}]]
    return sides[0].join(sides[1].hint("merge"), [*keys, "__spread"], "full").select(*[to_col(c) for c in names], "in_left", "in_right")


def one_sided_of(met: DataFrame, like: DataFrame, keys: Sequence[str], side: int, suffixes: tuple[str, str] = SUFFIXES) -> DataFrame:
    """The rows of :func:`meet` that only the left (``side`` 0) or right (1) extract ``like`` has, with its columns."""
    alone = met.where(F.col(("in_right", "in_left")[side]).isNull())
    return alone.select(*[to_col(c) if c in set(keys) else to_col(c + suffixes[side]).alias(c) for c in like.columns])


def aligned_of(met: DataFrame, right: DataFrame, how: str = "key", date: str | None = None) -> DataFrame:
    """The rows of :func:`meet` that :func:`align` gives; ``how='date'`` needs ``date`` to be part of the key."""
    pairs = met.where("in_left and in_right")
    if how == "date":
        # Rows of equal key share their date, so only those without a partner have to be looked up.
        pairs = pairs.unionByName(shared_date_filter(met.where("in_right is null"), right, date))
    return pairs.drop("in_left", "in_right")


def shared_date_filter(df: DataFrame, other: DataFrame, date: str) -> DataFrame:
    """Rows of ``df`` whose ``date`` equals the ``date`` of some row of ``other``, any entity.

    A semi join against the other side's distinct dates; the distinct date set
    grows with the time span, not the data, and adaptive execution broadcasts
    it when its measured size is small.  A NULL date never qualifies.
    """
    dates = other.select(to_col(date)).where(to_col(date).isNotNull()).distinct()
    return df.join(dates, date, "left_semi").select(*[to_col(c) for c in df.columns])


def compare_columns(
    aligned: DataFrame,
    measures: Sequence[str],
    diff_measures: Sequence[str] = (),
    keys: Sequence[str] | None = None,
    suffixes: tuple[str, str] = SUFFIXES,
    keep_all: bool = True,
) -> DataFrame:
    """Add ``<m>_comparison`` for each measure and ``<m>_difference`` for those in ``diff_measures``.

    With ``keep_all`` the aligned columns stay and the new ones follow them;
    otherwise the result holds ``keys`` then, per measure, ``<m>_left``,
    ``<m>_right``, ``<m>_comparison`` and (if asked) ``<m>_difference``.
    One projection, no actions.
    """
    ls, rs = suffixes
    diff = set(diff_measures)
    new_cols = []
    per_measure = []
    for m in measures:
        lc, rc = F.col(quote(m + ls)), F.col(quote(m + rs))
        verdict = match_verdict(lc, rc).alias(m + "_comparison")
        new_cols.append(verdict)
        block = [lc, rc, verdict]
        if m in diff:
            d = percent_difference(lc, rc).alias(m + "_difference")
            new_cols.append(d)
            block.append(d)
        per_measure.extend(block)
    if keep_all:
        return aligned.select("*", *new_cols)
    if keys is None:
        raise ValueError("keys are needed when keep_all is False")
    return aligned.select(*[to_col(k) for k in keys], *per_measure)


def measure_reports(
    aligned: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    diff_measures: Sequence[str] = (),
    only_mismatches: bool = False,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """One long table: per measure and aligned row, ``measure``, keys, both values, verdict, difference.

    Values are cast to text so measures of any type fit one column; measures
    outside ``diff_measures`` get a NULL difference.  With ``only_mismatches``
    only ``Not Matched`` rows are kept.  Built with one ``inline`` over an
    array of structs, so the aligned rows are read once for all measures.
    """
    ls, rs = suffixes
    diff = set(diff_measures)
    entries = []
    for m in measures:
        lc, rc = F.col(quote(m + ls)), F.col(quote(m + rs))
        d = percent_difference(lc, rc) if m in diff else F.lit(None).cast("double")
        entries.append(
            F.struct(
                F.lit(m).alias("measure"),
                lc.cast("string").alias("value_left"),
                rc.cast("string").alias("value_right"),
                match_verdict(lc, rc).alias("verdict"),
                d.alias("difference"),
            )
        )
    long = aligned.select(*[to_col(k) for k in keys], F.inline(F.array(*entries)))
    out = long.select("measure", *[to_col(k) for k in keys], "value_left", "value_right", "verdict", "difference")
    if only_mismatches:
        out = out.where(F.col("verdict") == "Not Matched")
    return out


def verdict_filter(compared: DataFrame, measure: str, verdict: str = "Matched") -> DataFrame:
    """Keep the rows whose ``<measure>_comparison`` equals ``verdict``."""
    return compared.where(F.col(quote(measure + "_comparison")) == verdict)


def verdict_counts(aligned: DataFrame, measures: Sequence[str], suffixes: tuple[str, str] = SUFFIXES) -> DataFrame:
    """One row per measure: ``measure``, ``not_matched``, ``matched`` over the aligned rows.

    All measures are counted in a single aggregation pass; the one-row result
    is then turned into one row per measure, so an empty input still gives
    every measure with zero counts.
    """
    ls, rs = suffixes
    aggs = []
    for i, m in enumerate(measures):
        eq = F.col(quote(m + ls)) == F.col(quote(m + rs))
        aggs.append(F.count_if(eq).alias(f"__m{i}"))
        aggs.append(F.count_if(~F.coalesce(eq, F.lit(False))).alias(f"__n{i}"))
    one = aligned.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"__n{i}").cast("bigint").alias("not_matched"),
                F.col(f"__m{i}").cast("bigint").alias("matched"),
                F.lit(i).alias("__pos"),
            )
            for i, m in enumerate(measures)
        ]
    )
    return one.select(F.inline(rows)).select("measure", "not_matched", "matched")


def mismatch_kind(left, right):
    """Why two values are ``Not Matched``; NULL when they match.

    The first that fits of: ``both_null``, ``left_null``, ``right_null``,
    ``not_numeric`` (a present value that is not a plain number),
    ``same_number`` (equal as numbers, different text) and ``different_number``.
    """
    from ..functions import to_number

    lc, rc = to_col(left), to_col(right)
    ln, rn = to_number(lc), to_number(rc)
    return (
        F.when(lc == rc, F.lit(None).cast("string"))
        .when(lc.isNull() & rc.isNull(), "both_null")
        .when(lc.isNull(), "left_null")
        .when(rc.isNull(), "right_null")
        .when(ln.isNull() | rn.isNull(), "not_numeric")
        .when(ln == rn, "same_number")
        .otherwise("different_number")
    )


MISMATCH_KINDS = ("both_null", "left_null", "right_null", "not_numeric", "same_number", "different_number")


def verdict_counts_from_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    by: str | None = None,
) -> DataFrame:
    """Matched and Not Matched counts over key-aligned rows, computed without forming them.

    Aligned rows pair every left row with every right row of equal key, so
    per key they number ``nL * nR``, and the rows whose measure matches number
    ``sum over values v of nL(v) * nR(v)``.  Both sides are counted per key
    (and per value) before anything is joined, so a key repeated on many rows
    costs one row per distinct value instead of its square.  Measures are
    compared as text.  With ``by`` (a left-side column) the counts are split
    by that column.  Returns ``[by,] measure, aligned_rows, not_matched, matched``.
    """
    keys = list(keys)
    by_cols = [by] if by else []
    extra = [c for c in by_cols if c not in keys]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(quote(k)).isNotNull()
    lk = left.where(present).groupBy(*keys, *extra).agg(F.count(F.lit(1)).alias("__nl"))
    rk = right.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("__nr")).hint("merge")
    aligned = lk.join(rk, keys, "inner").groupBy(*by_cols).agg(F.sum(F.col("__nl") * F.col("__nr")).alias("aligned_rows"))

    # Measures travel as small integer ids through the shuffles and get their names back at the end.
    names = F.create_map(*[x for i, m in enumerate(measures) for x in (F.lit(i), F.lit(m))])

    def long(df: DataFrame, extra: list[str]) -> DataFrame:
        entries = F.array(
            *[F.struct(F.lit(i).alias("measure"), F.col(quote(m)).cast("string").alias("value")) for i, m in enumerate(measures)]
        )
        return (
            df.where(present)
            .select(*[to_col(k) for k in keys], *[to_col(c) for c in extra], F.inline(entries))
            .where(F.col("value").isNotNull())
        )

    # Rows of a key with few pairs meet whole, which shuffles each key once rather than once for every measure.
    pairs = left.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("__nl")).join(rk, keys, "inner")
    hot = pairs.where(F.col("__nl") * F.col("__nr") > PAIRS_PER_KEY).select(*keys)
    values = [F.col(quote(m)).cast("string").alias(f"__v{i}") for i, m in enumerate(measures)]
    others = [F.col(quote(m)).cast("string").alias(f"__w{i}") for i, m in enumerate(measures)]
    lw = left.where(present).select(*[to_col(c) for c in [*keys, *extra]], *values).join(hot, keys, "left_anti")
    rw = right.where(present).select(*[to_col(k) for k in keys], *others)
    equal = lw.join(rw.hint("merge"), keys, "inner").groupBy(*by_cols).agg(
        *[F.count_if(F.col(f"__v{i}") == F.col(f"__w{i}")).alias(f"__m{i}") for i in range(len(measures))]
    )
    few = equal.select(
        *[to_col(c) for c in by_cols],
        F.inline(F.array(*[F.struct(F.lit(i).alias("measure"), F.col(f"__m{i}").alias("matched")) for i in range(len(measures))])),
    )
    left, right = left.join(hot, keys, "left_semi"), right.join(hot, keys, "left_semi")

    lv = long(left, extra).groupBy(*keys, *extra, "measure", "value").agg(F.count(F.lit(1)).alias("__nl"))
    rv = long(right, []).groupBy(*keys, "measure", "value").agg(F.count(F.lit(1)).alias("__nr"))
    matched = (
        lv.join(rv, [*keys, "measure", "value"], "inner")
        .groupBy(*by_cols, "measure")
        .agg(F.sum(F.col("__nl") * F.col("__nr")).alias("matched"))
    )
    matched = matched.unionByName(few).groupBy(*by_cols, "measure").agg(F.sum("matched").alias("matched"))
    per_measure = aligned.select(
        *[to_col(c) for c in by_cols],
        F.coalesce(F.col("aligned_rows"), F.lit(0)).alias("aligned_rows"),
        F.explode(F.array(*[F.lit(i) for i in range(len(measures))])).alias("measure"),
    )
    if by_cols:
        # The split column may be NULL (one group of its own): join null-safely.
        mm = matched.withColumnsRenamed({by: "__by", "measure": "__measure"})
        joined = per_measure.join(
            mm, per_measure[by].eqNullSafe(mm["__by"]) & (per_measure["measure"] == mm["__measure"]), "left"
        ).drop("__by", "__measure")
    else:
        joined = per_measure.join(matched, "measure", "left")
    m = F.coalesce(F.col("matched"), F.lit(0))
    return joined.select(
        *[to_col(c) for c in by_cols],
        names[F.col("measure")].alias("measure"),
        F.col("aligned_rows").cast("bigint").alias("aligned_rows"),
        (F.col("aligned_rows") - m).cast("bigint").alias("not_matched"),
        m.cast("bigint").alias("matched"),
    )
