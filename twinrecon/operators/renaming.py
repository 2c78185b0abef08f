"""Columns that hold the same values under different names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._compat import to_col

# A key with more aligned rows than this has its values counted before they meet.
PAIRS_PER_KEY = 1_000


def _texts(names: Sequence[str]) -> list[Column]:
    """The values of a row's columns as text, numbered from 1; number 0 stands for the row itself."""
    return [F.lit("row"), *[to_col(c).cast("string") for c in names]]


def _cells(df: DataFrame, keys: Sequence[str], names: Sequence[str], side: str) -> DataFrame:
    """How often each value stands in each column for each key."""
    cells = [
        F.struct(F.lit(i).alias(side), F.coalesce(t, F.lit("")).alias("value"), t.isNull().alias("is_null")) for i, t in enumerate(_texts(names))
    ]
    rows = df.select(*[to_col(k) for k in keys], F.inline(F.array(*cells)))
    return rows.groupBy(*keys, "value", "is_null", side).agg(F.count("*").alias(f"{side}_rows"))


def _equal_columns(left: DataFrame, right: DataFrame, keys: Sequence[str], names: dict[str, list[str]]) -> DataFrame:
    """``left``, ``right``, ``is_null``, ``rows``: in how many aligned rows two columns hold equal text, or both none.

    Whole rows meet, so each is shuffled once.  Keys with many aligned rows are few enough to send to every task.
    """
    left, right = left.dropna(subset=list(keys)), right.dropna(subset=list(keys))
    sizes = [df.groupBy(*keys).agg(F.count("*").alias(n)) for df, n in ((left, "left_rows"), (right, "right_rows"))]
    rows = F.col("left_rows") * F.col("right_rows")
    large = F.broadcast(sizes[0].join(sizes[1].hint("merge"), list(keys)).where(rows > PAIRS_PER_KEY).select(*keys))

    whole = [
        df.join(large, list(keys), "left_anti").select(*[to_col(k) for k in keys], F.array(*_texts(names[s])).alias(s))
        for s, df in (("left", left), ("right", right))
    ]
    others = F.transform("right", lambda t, i: F.struct(i.alias("right"), t.alias("text")))
    equal = F.transform("left", lambda t, i: F.transform(
        F.filter("others", lambda o: o["text"].eqNullSafe(t)), lambda o: F.struct(i.alias("left"), o["right"].alias("right"), t.isNull().alias("is_null"))
    ))
    met = whole[0].join(whole[1].hint("merge"), list(keys)).select("left", others.alias("others")).select(F.inline(F.flatten(equal)))

    cells = [_cells(df.join(large, list(keys), "left_semi"), keys, names[s], s) for s, df in (("left", left), ("right", right))]
    counted = cells[0].join(cells[1], [*keys, "value", "is_null"]).select("left", "right", "is_null", rows.alias("rows"))
    return met.groupBy("left", "right", "is_null").agg(F.count("*").alias("rows")).unionByName(counted)


def counterpart_columns(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``side``, ``column_name``, ``counterpart``, ``agreement``: for each column, the other side's column most like it.

    Rows align on ``keys``; repeats multiply, and NULL keys align with nothing.  The agreement of two columns is the number of aligned
    rows where both hold equal text, divided by those where either holds any.  Of equally good columns, that of the
    same name comes first, then the first in its table.  Columns that agree with none have no counterpart and agreement 0.

    A key with many aligned rows costs as much as its distinct values.
    """
    names = {s: [c for c in df.columns if c not in keys] for s, df in (("left", left), ("right", right))}
    pairs = _equal_columns(left, right, keys, names).groupBy("left", "right").agg(
        F.sum(F.when(~F.col("is_null"), F.col("rows"))).alias("equal"), F.coalesce(F.sum(F.when(F.col("is_null"), F.col("rows"))), F.lit(0)).alias("neither")
    )
    # One line per pair of columns is left from here on.
    aligned = F.max(F.when((F.col("left") == 0) & (F.col("right") == 0), F.col("equal"))).over(Window.partitionBy(F.lit(0)))
    pairs = pairs.select("left", "right", "equal", (aligned - F.col("neither")).alias("filled")).where("left > 0 and right > 0 and equal > 0")
    pairs = pairs.withColumn("agreement", F.col("equal") / F.col("filled"))
    for side in ("left", "right"):
        pairs = pairs.withColumn(f"{side}_name", F.element_at(F.array(*[F.lit(c) for c in names[side]] or [F.lit("")]), F.col(side)))

    def best(side: str, other: str) -> DataFrame:
        same_name = F.col("left_name") == F.col("right_name")
        order = Window.partitionBy(side).orderBy(F.desc("agreement"), F.desc(same_name), other)
        found = pairs.withColumn("place", F.row_number().over(order)).where("place = 1")
        return found.select(F.lit(side).alias("side"), F.col(f"{side}_name").alias("column_name"), F.col(f"{other}_name").alias("counterpart"), "agreement")

    columns = left.sparkSession.createDataFrame([(s, c) for s in names for c in names[s]], "side string, column_name string")
    found = columns.join(best("left", "right").unionByName(best("right", "left")), ["side", "column_name"], "left")
    return found.withColumn("agreement", F.coalesce("agreement", F.lit(0.0)))
