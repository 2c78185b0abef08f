"""Assigning documents to shards by balanced label propagation.

Documents start in shards by hash.  In each round, joins count how a document's
linked documents are spread, and documents move to the shard where most of these
are, as far as that shard's quota of rows allows.  Groups that are still split then
leave their places together and are dealt out anew, one after the other, so that full
shards don't keep them apart.  Unlinked documents fill what is left, so that shards
differ by one row at most.

Linked documents are those of equal text.  Members of a group that start together
move together, so a group is a few hundred counted units however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._compat import quote
from .tables import running_total, slice_of, stored

# Places a group's members start from; a unit of a group holding all rows is still small next to a quota.
HOMES_PER_SHARD = 32
# A shard with less than this share of its quota free counts as full, so that groups turn to the next one.
LEAST_ROOM = 1 / 32
# Slices for split groups of similar size.
SIZE_SLICES = 1024


def _by_shard(values: list[int], shard: str) -> Column:
    """The value of a shard, from one number per shard."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col(shard) + 1)


def _propagate(units: DataFrame, quotas: list[int]) -> tuple[DataFrame, int]:
    """One round: move units towards their group's fullest shard within the quotas.

    Returns the units as they then stand, and how many moved.
    """
    loads = {r.shard: r.rows for r in units.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
    room = [q - loads.get(s, 0) for s, q in enumerate(quotas)]
    votes = units.groupBy("group", "shard").agg(F.sum("rows").alias("votes"))
    best = (
        votes.where(_by_shard(room, "shard") > LEAST_ROOM * max(quotas)).groupBy("group")
        .agg(F.max(F.struct("votes", (-F.col("shard")).alias("order"))).alias("best"))
        .select("group", F.col("best.votes").alias("best_votes"), (-F.col("best.order")).alias("to"))
    )
    gains = (F.col("best_votes") > F.col("votes")) | ((F.col("best_votes") == F.col("votes")) & (F.col("to") < F.col("shard")))
    # Smaller groups go first, as quotas split a very large one in any case; units of
    # equal standing take turns by the place they started from.
    turn = F.floor(F.log2("best_votes")) * len(quotas) * HOMES_PER_SHARD + F.col("home")
    wishes = units.join(votes, ["group", "shard"]).join(best, "group", "left").withColumn(
        "turn", F.when(gains, turn)
    )
    granted = (
        wishes.where(F.col("turn").isNotNull()).groupBy("to", "turn").agg(F.sum("rows").alias("rows"))
        .withColumn("claimed", F.sum("rows").over(Window.partitionBy("to").orderBy("turn")))
        .where(F.col("claimed") <= _by_shard(room, "to")).select("to", "turn", F.lit(True).alias("granted"))
    )
    moved = stored(
        wishes.join(granted, ["to", "turn"], "left").select(
            "group", "home", "rows", F.when(F.col("granted"), F.col("to")).otherwise(F.col("shard")).alias("shard"),
            F.coalesce("granted", F.lit(False)).alias("moved"),
        ),
        "shard-units",
    )
    return moved.drop("moved"), moved.where("moved").count()


def _gather(units: DataFrame, quotas: list[int]) -> tuple[DataFrame, int]:
    """Deal split groups out anew over all places that whole groups don't take.

    Large groups go first, and to the shards with most room.  A unit that would lie
    across the end of a shard gets none.  Returns the units and how many groups were split.
    """
    groups = units.groupBy("group").agg(
        F.sum("rows").alias("members"), ((F.min("shard") < F.max("shard")) | (F.count("shard") < F.count("*"))).alias("split")
    )
    size_class = 63 - F.floor(F.log2("members"))
    marked = stored(
        units.join(groups, "group").withColumn("slice", (size_class * SIZE_SLICES + F.pmod(F.xxhash64("group"), F.lit(SIZE_SLICES))).cast("int")),
        "shard-groups",
    )
    split = marked.where("split")
    count = split.select("group").distinct().count()
    if not count:
        return units, 0
    loads = {r.shard: r.rows for r in marked.where(~F.col("split")).groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
    room = {s: max(0, q - loads.get(s, 0)) for s, q in enumerate(quotas)}
    shard, start = F.lit(None).cast("int"), 0
    for s in sorted(room, key=lambda s: (-room[s], s)):
        inside = (F.col("upto") - F.col("rows") >= start) & (F.col("upto") <= start + room[s])
        shard, start = F.when(inside, F.lit(s)).otherwise(shard), start + room[s]
    dealt = running_total(split, "rows", [], "slice", ["group", "home"], "upto").withColumn("shard", shard)
    columns = ["group", "home", "rows", "shard"]
    return stored(marked.where(~F.col("split")).select(columns).unionByName(dealt.select(columns)), "shard-units"), count


def assign_shards(
    docs: DataFrame, shards: int = 8, max_rounds: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)``: a shard and a gapless place in it for every row.

    Shards differ by one row at most.  Documents of equal text share a shard as far as
    these quotas allow; a larger group fills whole shards.  ``size`` is the text's bytes
    in UTF-8 and one more; a NULL text counts as empty and is equal to empty ones.
    Repeated rows get places of their own.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(quote(text_col)), F.lit(""))
    rows = stored(
        docs.select(
            F.col(quote(id_col)).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("group"),
            F.xxhash64(F.col(quote(id_col)), text).alias("place"),
        ).withColumn("home", F.pmod("place", F.lit(shards * HOMES_PER_SHARD)).cast("int")),
        "shard-rows",
    )
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    units = (
        rows.groupBy("group", "home").agg(F.count("*").alias("rows"))
        .withColumn("members", F.sum("rows").over(Window.partitionBy("group"))).where("members > 1")
        .select("group", "home", "rows", F.pmod("home", F.lit(shards)).alias("shard"))
    )
    units = stored(units, "shard-units")
    for _ in range(max_rounds):
        units, moves = _propagate(units, quotas)
        if not moves:
            break
    before = None
    for _ in range(max_rounds):
        units, split = _gather(units, quotas)
        if not split or split == before:
            break
        before = split
    return _fill(rows, units, quotas).withColumnRenamed("id", id_col)


def _fill(rows: DataFrame, units: DataFrame, quotas: list[int]) -> DataFrame:
    """Give linked rows places in their shard up to its quota, and all other rows the places left."""
    linked = stored(
        rows.join(units.select("group", "home", "shard"), ["group", "home"], "left")
        .select("id", "size", "text_crc32", "place", "shard", slice_of(F.col("place")).alias("slice"), F.lit(1).alias("one")),
        "shard-linked",
    )
    in_shard = running_total(linked.where(F.col("shard").isNotNull()), "one", ["shard"], "slice", ["place"], "upto")
    fits = F.col("upto") <= _by_shard(quotas, "shard")
    result = ["id", "size", "text_crc32", "shard", (F.col("upto") - 1).alias("slot")]
    counts = {r.shard: r["count"] for r in linked.groupBy("shard").count().collect()}
    kept = [min(q, counts.get(s, 0)) for s, q in enumerate(quotas)]
    loose = linked.where(F.col("shard").isNull())
    if any(counts.get(s, 0) > q for s, q in enumerate(quotas)):
        loose = stored(loose.unionByName(in_shard.where(~fits).drop("upto")), "shard-loose")
    numbered = running_total(loose, "one", [], "slice", ["place"], "upto")
    # Free places are numbered shard by shard; each loose row takes the one of its number.
    shard, slot, taken = F.lit(None), F.lit(None), sum(q - k for q, k in zip(quotas, kept))
    for s in reversed(range(len(quotas))):
        start = taken - (quotas[s] - kept[s])
        here = F.col("upto") > start
        shard = F.when(here & (F.col("upto") <= taken), F.lit(s)).otherwise(shard)
        slot = F.when(here & (F.col("upto") <= taken), F.col("upto") - 1 - start + kept[s]).otherwise(slot)
        taken = start
    filled = numbered.select("id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
    return in_shard.where(fits).select(*result).unionByName(filled)
