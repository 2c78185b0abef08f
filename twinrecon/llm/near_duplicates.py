"""Documents that share most of their word sequences, found by the minimum hashes they have in common.

A text is the set of its five-word sequences.  Each of several trees labels a set
with a row of minimum hashes, and the more similar two sets are, the longer a prefix of it
they share.  One prefix length serves the whole table: the longest at which two sets at the
similarity asked for meet in some tree with the target probability.  Sets that meet are then compared exactly.

Equal sets are counted once and stand for all their documents.  A group of similar
sets is compared in blocks inside tasks: what leaves a task is one line per set,
never one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._compat import quote
from .arrow import map_texts
from .tables import probably_wanted, stored, without_keys

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 20
# Longest label; labels this long tell apart all but nearly equal sets.
DEPTH = 8
# Sets that one task compares with as many others.
BLOCK_SETS = 1024

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
IS_WORD_BYTE = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest label prefix at which sets this similar meet in a tree with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Hashes texts to sets of word sequences, and sets to forest labels."""

    def __init__(self, words: int = WORDS, trees: int = TREES, length: int = DEPTH, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.words, self.trees, self.length = words, trees, length
        self.multipliers = rng.integers(0, 1 << 63, trees * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.places = rng.integers(0, 1 << 63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def shingles(self, text: str) -> np.ndarray:
        """The sorted distinct hashes of all runs of five words.

        Words are runs of letters, digits and characters beyond ASCII, in lower case.  A
        text of fewer words is one sequence by itself; a text without words has none.
        """
        data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], IS_WORD_BYTE[data], [False]))))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint64)
        if len(self.powers) <= len(data):
            size = 2 * len(data) + 1024
            self.powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, FACTOR))))
            self.inverses = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, INVERSE))))
        # A word's hash is a polynomial in its bytes: the difference of two running sums, shifted to the word's start.
        sums = np.concatenate(([np.uint64(0)], np.cumsum((data + np.uint64(1)) * self.powers[: len(data)])))
        words = _mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        runs = max(1, len(words) - self.words + 1)
        joined = np.zeros(runs, np.uint64)
        for place, factor in enumerate(self.places[: len(words)]):
            joined += words[place : place + runs] * factor
        return np.unique(_mixed(joined))

    def labels(self, shingles: np.ndarray) -> list[int]:
        """One number per tree for the prefix of the set's label; none for an empty set."""
        if not len(shingles):
            return []
        least = np.full(len(self.multipliers), np.iinfo(np.uint64).max)
        for at in range(0, len(shingles), 4096):
            np.minimum(least, (shingles[None, at : at + 4096] * self.multipliers[:, None]).min(1), out=least)
        label = np.zeros(self.trees, np.uint64)
        for values in least.reshape(self.trees, self.length).T:
            label = _mixed(label * FACTOR + values)
        return label.view(np.int64).tolist()


def set_key(shingles: np.ndarray) -> bytes:
    """A short name for a set; equal sets have equal names."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketches(docs: DataFrame, shingler: Shingler, id_col: str, text_col: str) -> DataFrame:
    def rows_of(texts: list[str]):
        for text in texts:
            shingles = shingler.shingles(text)
            yield set_key(shingles), shingler.labels(shingles)

    return map_texts(docs, id_col, text_col, "key binary, labels array<long>", lambda: rows_of).withColumnRenamed(id_col, "id")


def compare_sets(sets: list[np.ndarray], split: int | None, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later ones with at least this Jaccard similarity.

    With ``split``, only sets before it are compared, and only with those from it on.
    """
    sizes = np.array(list(map(len, sets)))
    elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(elements), bool)
    for i in range(len(sets) - 1 if split is None else split):
        later = i + 1 if split is None else split
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes[starts[later] :]], starts[later:] - starts[later], dtype=np.int64)
        marked[own] = False
        alike = shared >= similarity * (sizes[i] + sizes[later:] - shared)
        yield i, later + np.flatnonzero(alike)


def _compared(similarity: float):
    """Compares one block of a group: per set, the documents it is linked to, and a linked set before it."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        hub, first, second = (k.as_py() for k in key)
        rows = {r["key"]: r for r in table.to_pylist()}
        members = sorted(rows.values(), key=lambda r: (r["block"] != first, r["key"]))
        split = sum(r["block"] == first for r in members) if first != second else None
        links, roots = np.zeros(len(members), np.int64), list(range(len(members)))

        def root(i: int) -> int:
            while roots[i] != i:
                roots[i] = i = roots[roots[i]]
            return i

        if len(members) > 1 and split != len(members) and split != 0:
            copies = np.array([r["copies"] for r in members])
            # Two sets that also share a smaller group are counted there.
            groups = sorted({h for r in members for h in r["hubs"] if h < hub})
            place = {h: i for i, h in enumerate(groups)}
            shares = np.zeros((len(members), len(groups)), bool)
            for i, r in enumerate(members):
                shares[i, [place[h] for h in r["hubs"] if h < hub]] = True
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in members]
            for i, near in compare_sets(sets, split, similarity):
                if len(groups) and len(near):
                    near = near[~shares[near][:, shares[i]].any(1)]
                links[i] += copies[near].sum()
                links[near] += copies[i]
                for j in near.tolist():
                    roots[root(j)] = root(i)
        keys = [r["key"] for r in members]
        return pa.table({"key": pa.array(keys, pa.binary()), "links": links, "other": pa.array([keys[root(i)] for i in range(len(keys))], pa.binary())})

    return compare


def connected(edges: DataFrame) -> DataFrame:
    """``(key, root)`` for each key of the edges ``(key, other)``: the least key it is connected to.

    Alternates between linking all larger neighbours and all smaller neighbours of a
    key to the least one, until every key points at its root.  Edges are stored after each round.
    """
    ordered = F.greatest("key", "other").alias("key"), F.least("key", "other").alias("other")
    edges = stored(edges.where("key != other").select(*ordered).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("key"), F.col("key").alias("other")))
        least = both.groupBy("key").agg(F.min("other").alias("least"))
        target = F.least("key", "least")
        larger = both.join(least, "key").where("other > key").select(F.col("other").alias("key"), target.alias("other")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("key").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "key").where("other != least").select(F.col("other").alias("key"), F.col("least").alias("other"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "other")).distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("key", "other").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select("key", F.col("other").alias("root"))
        before = state


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, words: int = WORDS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id, class_id, n_links)``, one row per document.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    sequences is ``similarity`` or more.  ``n_links`` counts the other documents linked
    to this one, and ``class_id`` is the least id among all documents connected by links.

    Texts without words, NULL ones among them, are equal to each other and to nothing
    else.  Texts of fewer than five words are linked if they are equal.  Repeated rows
    count as documents.  Rows without id belong to the class of their exact copies,
    and to classes of similar texts through copies that have an id.
    """
    shingler = Shingler(words, length=prefix_length(similarity, recall))
    sketches = stored(_sketches(docs, shingler, id_col, text_col), "sketches")
    sets = stored(
        sketches.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("labels").alias("labels")), "sets"
    )
    linked = stored(_links(docs, sets, shingler, similarity, id_col, text_col), "linked-sets")
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected(linked.select("key", "other"))
    classes = (
        sets.select("key", "id", "copies").join(links, "key", "left").join(roots, "key", "left")
        .select("key", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "key").alias("root"))
    )
    classes = stored(classes, "classes")
    # Most classes are one set; only the others need to look for their least id.
    shared = classes.where("root != key").select("root").distinct()
    least = classes.join(shared, "root").groupBy("root").agg(F.min("id").alias("least"))
    named = classes.join(least, "root", "left").select("key", F.coalesce("least", "id").alias("class_id"), "n_links")
    return sketches.select("id", "key").join(named, "key").select(F.col("id").alias(id_col), "class_id", "n_links")


def _links(docs: DataFrame, sets: DataFrame, shingler: Shingler, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """``(key, links, other)``: per set and compared block, linked documents and a linked set."""
    labelled = sets.where("id is not null").select("key", F.posexplode("labels").alias("tree", "label"))
    # All sets under one prefix join the group of the least of them.
    prefixes = labelled.groupBy("tree", "label").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    joined = labelled.join(prefixes, ["tree", "label"]).select("key", "hub").distinct()
    joined = stored(joined, "forest-groups")
    sizes = joined.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    groups = (
        joined.join(sizes, "hub").groupBy("key").agg(F.collect_list(F.struct("hub", "blocks")).alias("groups"))
        .join(sets.select("key", "id", "copies"), "key")
    )
    groups = stored(groups, "grouped-sets")
    # Most texts share no prefix with another and need not move.
    texts = docs.select(F.col(quote(id_col)).alias("id"), F.col(quote(text_col)).alias("text"))

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.binary()), ("copies", pa.int64()), ("groups", groups_type), ("shingles", pa.binary())])
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                rows = []
                for row in batch.slice(i, 200).to_pylist():
                    shingles = shingler.shingles(row["text"] or "")
                    # Ids may repeat with other texts.
                    if set_key(shingles) == row["key"]:
                        rows.append({"key": row["key"], "copies": row["copies"], "groups": row["groups"], "shingles": shingles.tobytes()})
                yield pa.RecordBatch.from_pylist(rows, schema)

    groups_type = pa.list_(pa.struct([("hub", pa.binary()), ("blocks", pa.int32())]))
    members = probably_wanted(texts, groups, "id").join(groups, "id").select("key", "copies", "groups", "text").mapInArrow(
        with_shingles, "key binary, copies long, groups array<struct<hub: binary, blocks: int>>, shingles binary"
    )
    # In a group of several blocks, a set goes to every pair of blocks that its own belongs to.
    own = F.pmod(F.xxhash64("key"), F.col("group.blocks")).cast("int")
    dealt = (
        members.withColumn("hubs", F.col("groups.hub")).withColumn("group", F.explode("groups")).withColumn("block", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("group.blocks") - 1)))
        .select(
            F.col("group.hub").alias("hub"), F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"),
            "block", "key", "copies", "hubs", "shingles",
        )
    )
    return dealt.groupBy("hub", "first", "second").applyInArrow(_compared(similarity), "key binary, links long, other binary")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the document of least id stays.

    Rows without id are kept once per text.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    key = F.col(quote(id_col))
    least = F.count_if(key == F.col("class_id"))
    ids = stored(found.where(key.isNotNull()).groupBy(key.alias(id_col)).agg(least.alias("_kept")), "kept")
    # Few documents go, so most need not move to be kept.
    unique = without_keys(docs.where(key.isNotNull()), ids.where("_kept = 0"), id_col)
    if ids.where("_kept > 1").take(1):
        unique = unique.dropDuplicates([id_col])
    if docs.where(key.isNull()).take(1):
        unique = unique.unionByName(docs.where(key.isNull()).dropDuplicates([text_col]))
    return unique
