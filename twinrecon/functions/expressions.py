"""Column expressions shared by every reconciliation job.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none needs a Python UDF.  They are written to
give the same answer with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._compat import ColumnOrName, to_col

MATCHED = "Matched"
NOT_MATCHED = "Not Matched"

# Text that reads as a plain decimal number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  Spaces around it
# are allowed.  Anything else (NaN, Infinity, hex, a trailing type letter,
# the text NULL) is not a number.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A day written yyyy-MM-dd: four-digit year, two-digit month and day.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def truncate_to_day(c: ColumnOrName, length: int = 10) -> Column:
    """First ``length`` characters of a text (the whole text when shorter).

    ``2020-03-04 00:00:00`` and ``2020-03-04T11:22:33`` both become
    ``2020-03-04``.  Nothing is parsed, so junk stays junk; NULL stays NULL.
    """
    return F.substring(to_col(c), 1, length)


def normalize_prefix(c: ColumnOrName, sep: str = "-") -> Column:
    """Trimmed text before the first ``sep``: `` TX40-7B `` becomes ``TX40``.

    A value without the separator is trimmed whole; case is kept.
    """
    return F.trim(F.substring_index(to_col(c), sep, 1))


def parse_day(c: ColumnOrName) -> Column:
    """The day of a date text: its first ten characters as a valid yyyy-MM-dd date.

    Returns NULL, never an error, for NULL, other layouts (``2019/07/03``,
    ``20190703``), impossible dates (``0000-00-00``, ``2019-02-30``) and junk.
    """
    head = truncate_to_day(c)
    return F.when(head.rlike(DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def to_number(c: ColumnOrName) -> Column:
    """A text as a double when it is a plain decimal number, else NULL."""
    text = to_col(c).cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def day_difference(a: ColumnOrName, b: ColumnOrName, signed: bool = True) -> Column:
    """Whole days from day ``b`` to day ``a`` (``a - b``); absolute unless ``signed``."""
    diff = F.datediff(to_col(a), to_col(b))
    return diff if signed else F.abs(diff)


def match_verdict(left: ColumnOrName, right: ColumnOrName) -> Column:
    """``Matched`` when both values are present and equal, else ``Not Matched``.

    NULL against NULL is ``Not Matched``; text is compared exactly, so ``1.0``
    against ``1`` and ``ww`` against ``WW`` are ``Not Matched``.
    """
    return F.when(to_col(left) == to_col(right), F.lit(MATCHED)).otherwise(F.lit(NOT_MATCHED))


def percent_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Difference of two values in percent of the right value, as a double.

    * both NULL: NULL;
    * one NULL: the other value as a number;
    * both present: ``abs(l - r) / r * 100`` (divided before multiplying, so a
      negative ``r`` gives a negative result).

    The branch follows the raw values' nullness: the text ``NULL`` is present
    but not a number.  A zero ``r`` or a value that is not a number gives NULL.
    """
    lc, rc = to_col(left), to_col(right)
    ln, rn = to_number(lc), to_number(rc)
    return (
        F.when(lc.isNull() & rc.isNull(), F.lit(None).cast("double"))
        .when(lc.isNull(), rn)
        .when(rc.isNull(), ln)
        .otherwise(F.try_divide(F.abs(ln - rn), F.when(rn != 0, rn)) * F.lit(100.0))
    )


def mismatched_label(name: str) -> str:
    """Summary label for a column's mismatched count."""
    return f"Number of mismatched events in column ({name.upper()}):"


def matched_label(name: str) -> str:
    """Summary label for a column's matched count."""
    return f"Number of matched events in column ({name.upper()}):"


def mismatched_label_col(c: ColumnOrName) -> Column:
    """:func:`mismatched_label` as a column expression over a column of names."""
    return F.format_string("Number of mismatched events in column (%s):", F.upper(to_col(c)))


def matched_label_col(c: ColumnOrName) -> Column:
    """:func:`matched_label` as a column expression over a column of names."""
    return F.format_string("Number of matched events in column (%s):", F.upper(to_col(c)))
