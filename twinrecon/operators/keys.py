"""The key of two extracts that come without one: the smallest column sets that tell rows apart on both sides.

The search goes up level by level: all single columns, then all pairs, and so on, until some sets are keys.
Sets of columns with too few values between them are passed over.  All others of a level are counted in one job, for
a share of their values first: a value is counted with all its rows or not at all, so the share tells how
many rows have a value to themselves.  Sets that clearly fall short leave, and the rest are counted over a larger
share, at last over all values.  So what is shuffled stays small until few sets are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice
from math import prod, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._compat import to_col
from ..sources.storage import fresh_dir
from .columns import shared_column_names

# Values of a set that are counted first, about.
FIRST_VALUES = 2_500
# How much larger each share is than the one before.
GROWTH = 16
# Standard deviations by which an estimate may fall short of what a key needs.
DEVIATIONS = 6
# Relative error allowed for in the number of values of a column.
VALUES_ERROR = 0.1
# Column sets that one job counts.
SETS_PER_JOB = 4_000

ColumnSet = tuple[int, ...]


def _each_set(sets: list[ColumnSet]) -> Column:
    """Generates ``set``, the number of a column set, with the places of its ``columns``."""
    arrays = ", ".join(f"array({', '.join(map(str, s))})" for s in sets)
    return F.posexplode(F.expr(f"array({arrays})" if sets else "cast(array() as array<array<int>>)")).alias("set", "columns")


def _rows_alone(rows: DataFrame, sets: list[ColumnSet], one_in: int) -> dict[ColumnSet, tuple[int, int]]:
    """Per set, the left and the right rows whose values no other row of their side has, among one in ``one_in`` values."""
    places = [F.col("hashes")[F.col("columns")[i]] for i in range(len(sets[0]))]
    value = reduce(lambda a, b: a.bitwiseXOR(b), places)
    is_left = F.col("is_left")
    counts = (
        rows.select("is_left", "hashes", _each_set(sets)).select("set", "is_left", value.alias("value"))
        .where(F.pmod(F.xxhash64("value"), F.lit(one_in)) == 0)
        .groupBy("set", "value").agg(F.count_if(is_left).alias("left"), F.count_if(~is_left).alias("right"))
        .groupBy("set").agg(F.count_if(F.col("left") == 1), F.count_if(F.col("right") == 1))
    )
    return {sets[i]: (left, right) for i, left, right in counts.collect()}


def _keys_among(rows: DataFrame, sets: list[ColumnSet], totals: tuple[int, int], share: float) -> list[ColumnSet]:
    """Those of the equally large ``sets`` under which the share of rows that are alone is reached on both sides."""
    one_in = max(1, max(totals) // FIRST_VALUES)
    while sets:
        alone = _rows_alone(rows, sets, one_in)
        least = [share * n - DEVIATIONS * sqrt(n * (one_in - 1)) - 1e-6 for n in totals]
        sets = [s for s in sets if all(n * one_in >= m for n, m in zip(alone.get(s, (0, 0)), least))]
        if one_in == 1:
            break
        one_in = max(1, one_in // GROWTH)
    return sets


def _batches(sets: Iterator[ColumnSet]) -> Iterator[list[ColumnSet]]:
    while batch := list(islice(sets, SETS_PER_JOB)):
        yield batch


def find_keys(left: DataFrame, right: DataFrame, share: float = 0.99) -> DataFrame:
    """``key_columns``, ``size``, ``left_alone``, ``right_alone``, ``matched``: every key of the smallest size there is.

    A row is alone under a set of columns if no other row of its side agrees with it on all of them, as text and with
    NULLs alike.  A set is a key if at least ``share`` of the distinct rows of each side are alone under it.
    ``matched`` counts left rows that equal some right row on the key, where NULL equals nothing.  Only columns
    that both sides share are looked at.  Empty tables have every single column as a key.

    Runs jobs that store the distinct rows and count them; the driver holds one line per column set of a level.
    """
    names = shared_column_names(left, right)
    values = [to_col(c).cast("string") for c in names]
    spark = left.sparkSession
    sides = [
        df.select(*[v.alias(c) for c, v in zip(names, values)]).distinct().select(F.lit(is_left).alias("is_left"), F.array(*values).alias("values"))
        for is_left, df in ((True, left), (False, right))
    ]
    path = fresh_dir(spark, "distinct_rows")
    sides[0].unionByName(sides[1]).write.parquet(path)
    stored = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if len(stored.inputFiles()) < cores:
        # Every row is counted under many sets: few rows are already work for all cores.
        path = fresh_dir(spark, "distinct_rows")
        stored.repartition(max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))).write.parquet(path)
        stored = spark.read.parquet(path)
    # Hashes hardly compress, so they are taken anew for every count rather than moved and stored with the rows.
    each = [F.col("values")[i] for i in range(len(names))]
    rows = stored.withColumn("hashes", F.array(*[F.xxhash64(F.lit(i), v, v.isNull()) for i, v in enumerate(each)]))

    distinct = [F.approx_count_distinct(F.col("hashes")[i], 0.02) for i in range(len(names))]
    sizes = {r.is_left: r for r in rows.groupBy("is_left").agg(F.count("*").alias("n"), F.array(*distinct).alias("distinct")).collect()}
    totals = tuple(sizes[s].n if s in sizes else 0 for s in (True, False))

    def has_enough_values(columns: ColumnSet) -> bool:
        return all(prod(r.distinct[c] * (1 + VALUES_ERROR) for c in columns) >= share * r.n for r in sizes.values())

    keys: list[ColumnSet] = []
    for size in range(1, len(names) + 1):
        for batch in _batches(filter(has_enough_values, combinations(range(len(names)), size))):
            keys += _keys_among(rows, batch, totals, share)
        if keys:
            break
    return _described(rows, keys, names)


def _described(rows: DataFrame, keys: list[ColumnSet], names: list[str]) -> DataFrame:
    """The keys by name, with counts over the values themselves."""
    is_left, value = F.col("is_left"), F.transform("columns", lambda c: F.col("values")[c])
    counts = (
        rows.select("is_left", "values", _each_set(keys)).groupBy("set", value.alias("value"))
        .agg(F.count_if(is_left).alias("left"), F.count_if(~is_left).alias("right"))
    )
    matches = (F.col("right") > 0) & ~F.exists("value", lambda v: v.isNull())
    counts = counts.groupBy("set").agg(
        F.count_if(F.col("left") == 1).alias("left_alone"), F.count_if(F.col("right") == 1).alias("right_alone"),
        F.sum(F.when(matches, F.col("left")).otherwise(0)).alias("matched"),
    )
    named = [(i, ",".join(names[c] for c in key), len(key)) for i, key in enumerate(keys)]
    found = rows.sparkSession.createDataFrame(named, "set int, key_columns string, size int").join(counts, "set", "left")
    return found.select("key_columns", "size", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("left_alone", "right_alone", "matched")])
