"""Tables that jobs keep between steps, and running totals over any number of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import fresh_dir

# Slices that a group's rows are spread over for running totals.
SLICES = 4096
# Bits that mark which keys are wanted: 8 MB for every task, however many keys there are.
FILTER_BITS = 1 << 26


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again.

    What follows no longer depends on the executors that computed it, and several
    uses compute it once.  Meant for narrow tables.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _marks(wanted: DataFrame, key: str) -> tuple[DataFrame, Column, Column]:
    """A bitmap of the keys in ``wanted``, the condition that joins it to rows, and whether their key is marked."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marked = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.broadcast(marked), bucket == F.col("_bucket"), F.getbit(byte, (bit % 8).cast("int")) == 1


def probably_wanted(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in ``wanted``, and few others: put before a join, it keeps wide rows out of the shuffle.

    Keys are marked in a bitmap of fixed size, sent to every task.  Others are let
    through where they hash to a marked bit, so with far more keys than bits nearly all rows pass.
    """
    marked, same, found = _marks(wanted, key)
    return rows.join(marked, same).where(found).select(*rows.columns)


def without_keys(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` does not occur in ``unwanted``, NULL keys among them.

    Only rows that :func:`probably_wanted` would let through are shuffled to find out.
    """
    marked, same, found = _marks(unwanted, key)
    flagged = rows.join(marked, same, "left").withColumn("_found", F.coalesce(found, F.lit(False)))
    doubtful = flagged.where("_found").select(*rows.columns).join(unwanted.select(key), key, "left_anti")
    return flagged.where("not _found").select(*rows.columns).unionByName(doubtful.select(*rows.columns))


def slice_of(key: Column, slices: int = SLICES) -> Column:
    """The slice of a 64-bit hash: its leading bits, so slices follow the order of hashes."""
    return F.shiftright(key, 64 - (slices.bit_length() - 1)).cast("int")


def running_total(
    df: DataFrame, value: str, group: list[str], within: str, order: list[str], out: str, peers: bool = False,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and with each row, in order of ``within``, then ``order``.

    ``within`` numbers slices of a group.  Slices are summed first, so a task
    orders the rows of one slice only, even where one group holds most rows.
    With ``peers``, rows equal in ``order`` share the total that includes them all.
    ``facts`` holds one row per group, named like ``group``; its other columns are
    added by way of the slices, which are even where groups are not.
    ``df`` is read twice: pass a stored table.
    """
    keys = [*group, within]
    before = Window.partitionBy(*group or [F.lit(0)]).orderBy(within).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*[F.col(k).alias(f"_{k}") for k in keys], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    )
    if facts is not None:
        match = reduce(lambda a, b: a & b, [F.col(f"_{k}").eqNullSafe(F.col(k)) for k in group])
        totals = totals.join(facts, match, "left").drop(*group)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    inside = Window.partitionBy(*keys).orderBy(*order)
    if not peers:
        inside = inside.rowsBetween(Window.unboundedPreceding, 0)
    joined = df.join(totals, same, "left")
    return joined.withColumn(out, F.col("_before") + F.sum(value).over(inside)).drop("_before", *[f"_{k}" for k in keys])
