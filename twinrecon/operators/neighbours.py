"""What an engine's other events tell about an event: rows that name or repeat their neighbours' values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._compat import to_col
from ..functions import to_number
from .pairing import LEFT_N, RIGHT_N, distinct_with_counts, pair_within_groups, repeat_by
from .presence import flag_one_sided


def lost_events(left: DataFrame, right: DataFrame, entity: str, date: str, named: Sequence[str]) -> DataFrame:
    """Days that rows name in the columns ``named`` as an event of their entity, though neither side holds it.

    Returns ``entity``, ``date``, ``left_mentions`` and ``right_mentions``.  A row that names
    a day twice counts once.  Events and mentions meet in one aggregation, which hot entities enter pre-summed.
    """

    def mentions(df: DataFrame, side: str) -> DataFrame:
        own = F.struct(to_col(date).alias(date), F.lit(True).alias("held"))
        others = F.transform(F.array_distinct(F.array(*[to_col(c) for c in named])), lambda d: F.struct(d.alias(date), F.lit(False).alias("held")))
        return df.select(to_col(entity), F.lit(side).alias("side"), F.inline(F.concat(F.array(own), others)))

    both = mentions(left, "left").unionByName(mentions(right, "right")).dropna(subset=[entity, date])
    counts = [F.count_if(~F.col("held") & (F.col("side") == s)).alias(f"{s}_mentions") for s in ("left", "right")]
    return both.groupBy(entity, date).agg(F.max("held").alias("held"), *counts).where("not held").drop("held")


def repeated_events(own: DataFrame, other: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """One-sided events of ``own`` that repeat all values of an event which ``other`` confirms.

    Returns distinct ``keys`` with those of the original, prefixed ``original_``.  Values are
    all columns but the keys and ``ignore``, NULLs alike; a digest stands for them, so that wide rows do not move.
    """
    values = [to_col(c) for c in own.columns if c not in {*keys, *ignore}]
    digest = F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)
    flagged = flag_one_sided(own.select(*[to_col(k) for k in keys], digest.alias("digest")), other, keys)
    originals = flagged.where("not one_sided").select("digest", *[to_col(k).alias(f"original_{k}") for k in keys])
    pairs = pair_within_groups(
        distinct_with_counts(flagged.where("one_sided"), ["digest", *keys], LEFT_N),
        distinct_with_counts(originals, originals.columns, RIGHT_N),
        ["digest"],
    )
    return pairs.select(*keys, *[f"original_{k}" for k in keys]).distinct()


def adjudicate(
    left: DataFrame, right: DataFrame, keys: Sequence[str], witnesses: Mapping[str, tuple[str, str]], tolerance: float = 0.0001
) -> DataFrame:
    """For each value that aligned rows disagree on, the side that neighbouring events back.

    ``witnesses`` names, per measure, the column in which neighbours repeat it and the one
    that holds the day of the event they mean; ``keys`` are the entity and the day.  A value is backed if some
    witness of either side differs by less than ``tolerance``.  Returns ``measure``, ``keys``,
    ``value_left``, ``value_right`` and ``backed``, repeated rows multiplying.
    """
    entity, date = keys
    match = ["measure", entity, date]

    def unpivoted(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
        rows = [F.struct(F.lit(m).alias("measure"), to_col(d).alias(date), to_col(v).alias("value")) for m, (v, d) in columns.items()]
        return df.select(to_col(entity), F.inline(F.array(*rows))).dropna(subset=[entity, date])

    # Numbers closer than the tolerance lie in the same or a neighbouring cell of ten times its width.
    number, cell = to_number("value"), F.floor(F.col("number") / (10 * tolerance)).cast("double")
    said = unpivoted(left, witnesses).unionByName(unpivoted(right, witnesses)).withColumn("number", number).where("number is not null")
    said = said.select(*match, F.col("number").alias("witness"), cell.alias("cell")).distinct()
    own = {m: (m, date) for m in witnesses}
    lefts, rights = (distinct_with_counts(unpivoted(df, own), [*match, "value"], n) for df, n in ((left, LEFT_N), (right, RIGHT_N)))
    values = lefts.drop(LEFT_N).unionByName(rights.drop(RIGHT_N)).distinct().withColumn("number", number).where("number is not null")
    backed = (
        values.withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1))).join(said, [*match, "cell"])
        .where(F.abs(F.col("number") - F.col("witness")) < tolerance).select(*match, "value").distinct()
    )

    def judged(side: DataFrame, name: str) -> DataFrame:
        known = side.join(backed.withColumn("hit", F.lit(True)), [*match, "value"], "left")
        return known.withColumn(f"backs_{name}", F.col("hit").isNotNull()).drop("hit").withColumnRenamed("value", f"value_{name}")

    agreed = F.coalesce(F.col("value_left") == F.col("value_right"), F.lit(False))
    verdict = (
        F.when(F.col("backs_left") & F.col("backs_right"), "both").when(F.col("backs_left"), "left")
        .when(F.col("backs_right"), "right").otherwise("neither")
    )
    disputes = judged(lefts, "left").join(judged(rights, "right"), match).where(~agreed)
    return repeat_by(disputes, F.col(LEFT_N) * F.col(RIGHT_N)).select(*match, "value_left", "value_right", verdict.alias("backed"))
