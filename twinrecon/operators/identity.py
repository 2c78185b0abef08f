"""Entities (engines) that the two sides know under different serials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._compat import to_col
from .presence import distinct_keys, one_sided


def _shortened(text: Column) -> Column:
    """The text itself and all texts it becomes by leaving out one character."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    return F.array_distinct(F.concat(
        F.array(text), F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    ))


def mistyped_entities(left: DataFrame, right: DataFrame, keys: Sequence[str], entity: str, same: Sequence[str]) -> DataFrame:
    """Distinct ``<entity>_left``, ``<entity>_right`` and ``same`` of one-sided events whose entities are one edit apart.

    An event is one-sided if the other side lacks its ``keys``.  Paired events agree in the columns
    ``same``; events with a NULL in any of these are left out.  One edit inserts, removes or replaces one character.

    Texts one edit apart become equal once a character is left out of one or both.  So an equality join
    on these shortened texts finds all pairs, and the edit distance is worked out for few others.
    """
    same = list(same)

    def events(df: DataFrame, name: str) -> DataFrame:
        rows = distinct_keys(df, [entity, *same]).withColumnRenamed(entity, name)
        return rows.withColumn("_shortened", F.explode(_shortened(to_col(name))))

    left_only, right_only = one_sided(left, right, keys)
    a, b = f"{entity}_left", f"{entity}_right"
    met = events(left_only, a).join(events(right_only, b), [*same, "_shortened"])
    return met.where(F.levenshtein(to_col(a), to_col(b)) == 1).select(a, b, *[to_col(c) for c in same]).distinct()


def _histories(rows: DataFrame, entity: str, event: Sequence[str], side: str) -> DataFrame:
    """Each entity's number of distinct events and their codes, in an order that all histories follow."""
    ordered = F.sort_array(F.collect_list(F.struct(F.xxhash64(*event).alias("code"), *event)))
    found = rows.groupBy(entity).agg(ordered.getField("code").alias(f"events_{side}"))
    return found.withColumn(f"size_{side}", F.size(f"events_{side}"))


def _met(lefts: DataFrame, rights: DataFrame, a: str, b: str, least_overlap: float) -> DataFrame:
    """Pairs of entities ``a`` and ``b`` that may overlap enough: those with a triple of nearby events in common."""
    reach = int(2 / least_overlap + 1e-9)
    places = [(i, j) for i in range(1, reach) for j in range(i + 1, reach + 1)]

    def triples(histories: DataFrame, entity: str, side: str) -> DataFrame:
        events, size = F.col(f"events_{side}"), F.col(f"size_{side}")

        def at(place: Column) -> Column:
            return F.get(events, place % size)

        of_event = F.transform(events, lambda e, i: F.array(*[F.xxhash64(e, at(i + j), at(i + k)) for j, k in places]))
        return histories.select(entity, f"size_{side}", F.explode(F.array_distinct(F.flatten(of_event))).alias("triple"))

    small, large = F.least("size_left", "size_right"), F.greatest("size_left", "size_right")
    met = triples(lefts, a, "left").join(triples(rights, b, "right").hint("merge"), "triple")
    return met.where(small >= large * least_overlap).select(a, b).distinct()


def renumbered_entities(left: DataFrame, right: DataFrame, entity: str, event: Sequence[str], least_overlap: float = 0.5) -> DataFrame:
    """``<entity>_left``, ``<entity>_right``, ``shared``, ``overlap``: unknown entities with much the same history.

    An entity is unknown if the other side lacks it.  Its history is the set of its distinct ``event``
    values without NULLs.  The overlap of two histories is the number of events in both, divided by those in either.

    Put the events of two histories in one order and read them round and round.  If a share t of them is in both histories,
    some three successive shared events lie at most 2 / t places apart, in each history too.  So an equality join on such triples
    finds all pairs, while other histories, even of events that many entities have in common, seldom meet.
    """
    event = list(event)
    a, b = f"{entity}_left", f"{entity}_right"
    left_only, right_only = one_sided(left, right, [entity])
    left_rows, right_rows = (distinct_keys(df, [entity, *event]) for df in (left_only, right_only))
    lefts = _histories(left_rows.withColumnRenamed(entity, a), a, event, "left")
    rights = _histories(right_rows.withColumnRenamed(entity, b), b, event, "right")
    met = _met(lefts, rights, a, b, least_overlap)

    def overlap(shared: Column) -> Column:
        return shared / (F.col("size_left") + F.col("size_right") - shared)

    # Codes sort out nearly all pairs; the events themselves decide.
    alike = met.join(lefts.hint("merge"), a).join(rights.hint("merge"), b)
    alike = alike.where(overlap(F.size(F.array_intersect("events_left", "events_right"))) >= least_overlap).select(a, b, "size_left", "size_right")
    shared = (
        alike.join(left_rows.withColumnRenamed(entity, a), a).join(right_rows.withColumnRenamed(entity, b), [b, *event])
        .groupBy(a, b, "size_left", "size_right").agg(F.count("*").alias("shared"))
    )
    return shared.select(a, b, "shared", overlap(F.col("shared")).alias("overlap")).where(F.col("overlap") >= least_overlap)
