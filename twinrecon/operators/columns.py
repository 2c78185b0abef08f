"""Projections over one or two extracts: index drop, shared columns, suffixes, cuts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._compat import quote, to_col
from ..functions import truncate_to_day

INDEX_COLUMN = "_c0"


def drop_index_column(df: DataFrame, name: str = INDEX_COLUMN) -> DataFrame:
    """Drop the export row-number column (``_c0``) when present; otherwise a no-op."""
    return df.drop(name) if name in df.columns else df


def shared_column_names(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = (), exclude: Iterable[str] = (INDEX_COLUMN,)
) -> list[str]:
    """Names both sides have (case-sensitive): ``keys`` first, then the left order."""
    right_names = set(right.columns)
    skip = set(exclude)
    shared = [c for c in left.columns if c in right_names and c not in skip]
    missing = [k for k in keys if k not in shared]
    if missing:
        raise ValueError(f"key columns missing on one side: {missing}")
    return list(keys) + [c for c in shared if c not in set(keys)]


def common_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Project both sides to the columns they share, keys first, then left order."""
    names = shared_column_names(left, right, keys)
    cols = [to_col(c) for c in names]
    return left.select(*cols), right.select(*cols)


def suffix_columns(df: DataFrame, suffix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column not in ``keep`` to ``<name><suffix>``, in one projection."""
    kept = set(keep)
    renamed = {c: c + suffix for c in df.columns if c not in kept}
    clash = set(renamed.values()) & (set(df.columns) - set(renamed))
    if clash:
        raise ValueError(f"suffix {suffix!r} collides with existing columns: {sorted(clash)}")
    return df.withColumnsRenamed(renamed)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Narrow to ``cols``, in the given order."""
    return df.select(*[to_col(c) for c in cols])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns with the given expressions, in one projection."""
    return df.withColumns(dict(exprs))


def cut_to_day(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cut the named text columns to their first ten characters; absent names are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: truncate_to_day(c) for c in present}) if present else df


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order rows by ``keys`` ascending, as text, NULL first.

    Meant to run once, just before a sink: a range-partitioned sort, so output
    files come out in key order without funnelling rows through one task.
    """
    return df.orderBy(*[F.col(quote(k)).cast("string").asc_nulls_first() for k in keys])


def require_columns(df: DataFrame, names: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming the first of ``names`` that ``df`` lacks."""
    have = set(df.columns)
    for n in names:
        if n not in have:
            raise ValueError(f"{what} lacks column {n!r}")


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, as a header CSV reader would give it; text columns untouched."""
    return df.select(*[to_col(c) if t == "string" else to_col(c).cast("string").alias(c) for c, t in df.dtypes])
