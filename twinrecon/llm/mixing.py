"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, as often as it may repeat
them.  A document in the queue has a virtual finish time: the words its source
has given up to and with it, divided by the source's target.  Taking documents
of all sources by finish time until the budget is spent serves every source in
proportion to its target.

The queue never moves whole texts.  It is worked out on identifiers and sizes,
and its outcome is one line per source: how often all its documents are taken,
and up to which place of the shuffled order once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._compat import quote
from .tables import running_total, slice_of, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Slices per unit of virtual time in which finish times are summed before the last one is ordered.
TIME_SLICES = 4096
# A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code-point order, NULL last, take the weights in turn and share the
    sum of all sizes by them.  No target exceeds ``max_repeats`` times its source's
    size; what is cut off goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    named = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sources.withColumn("weight", cycle[(F.row_number().over(named) - 1) % len(weights)]).withColumn(
        "most", (max_repeats * F.col("source_size")).cast("double")
    )
    # Sources reach their limit in order of limit to weight.  With the first ones at their
    # limit, the others share the rest; the share per weight is largest where the split is right.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    return (
        weighted.withColumn("share", rest / F.sum("weight").over(later))
        .withColumn("target", F.least("most", F.col("weight") * F.max("share").over(whole)))
        .select("source", "source_size", "target")
    )


def _place(id_col: str, text_col: str, seed: int) -> Column:
    """The shuffled order: rows equal in id and text share a place and a fate."""
    return F.xxhash64(F.lit(seed), F.col(quote(id_col)), F.col(quote(text_col)))


def plan_mix(queue: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source, source_size, target, rounds, last_place``.

    ``queue`` is a stored table ``(source, size, place)``.  All documents of a source
    are taken ``rounds`` times, those up to ``last_place`` once more.  Sources that get
    nothing have 0 rounds and no last place.
    """
    targets = stored(source_targets(queue, weights, max_repeats), "mix-targets")
    sliced = queue.withColumn("slice", slice_of(F.col("place")))
    served = running_total(sliced, "size", ["source"], "slice", ["place"], "upto", peers=True, facts=targets)
    times = stored(
        served.where("target > 0")
        .select("source", "size", "place", "upto", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("round"))
        .withColumn("finish", (F.col("round") * F.col("source_size") + F.col("upto")) / F.col("target"))
        .select("source", "size", "place", "round", "finish", F.floor(F.col("finish") * TIME_SLICES).alias("slice")),
        "mix-times",
    )
    # The slice of time in which the budget runs out; only its documents need to be ordered.
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    spent = times.groupBy("slice").agg(F.sum("size").alias("words")).withColumn("spent", F.sum("words").over(Window.orderBy("slice")))
    last, before = spent.agg(
        F.min(F.when(F.col("spent") > budget, F.col("slice"))), F.max(F.when(F.col("spent") <= budget, F.col("spent")))
    ).first()
    taken = times.where(F.col("slice") < last) if last is not None else times
    if last is not None:
        queueing = Window.orderBy("finish", F.col("source").asc_nulls_last(), "place")
        within = times.where(F.col("slice") == last).withColumn("spent", F.sum("size").over(queueing) + (before or 0))
        taken = taken.unionByName(within.where(F.col("spent") <= budget).drop("spent"))
    ends = taken.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("round", "place")).alias("end"))
    plan = targets.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", F.coalesce("end.round", F.lit(0)).alias("rounds"), F.col("end.place").alias("last_place")
    )
    # Once stored, its size is known, and documents meet it where they are.
    return stored(plan, "mix-plan")


def _repeats(place: str, plan: str = "") -> Column:
    """How often a document is taken, by its place and its source's line of the plan."""
    return F.col(f"{plan}rounds") + F.coalesce((F.col(place) <= F.col(f"{plan}last_place")).cast("int"), F.lit(0))


def mix_report(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``(id, size, source_size, target, taken)``: the words each document gives to the mix, repeats counted.

    A NULL text has size 0; documents without source form a source of their own.  Rows
    equal in id and text are taken equally often.  An empty table gives an empty report.
    """
    queue = stored(
        docs.select(
            F.col(quote(id_col)).alias("id"), F.col(quote(source_col)).alias("source"),
            word_count(F.col(quote(text_col))).alias("size"), _place(id_col, text_col, seed).alias("place"),
        ),
        "mix-queue",
    )
    plan = plan_mix(queue, weights, max_repeats).withColumnRenamed("source", "_source")
    return queue.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * _repeats("place")).alias("taken")
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mix itself: the rows of ``docs`` that it takes, each as often as it takes them.

    Columns stay as they are.  Texts are not shuffled: each row is held against its source's line of the plan.
    """
    queue = stored(
        docs.select(F.col(quote(source_col)).alias("source"), word_count(F.col(quote(text_col))).alias("size"), _place(id_col, text_col, seed).alias("place")),
        "mix-queue",
    )
    plan = plan_mix(queue, weights, max_repeats).select(F.struct("source", "rounds", "last_place").alias("_plan"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(quote(source_col)).alias("_source"), _place(id_col, text_col, seed).alias("_place"))
    return (
        rows.join(plan, F.col("_source").eqNullSafe(F.col("_plan.source")))
        .select("_row", F.explode(F.array_repeat(F.lit(0), _repeats("_place", "_plan."))))
        .select("_row.*")
    )
