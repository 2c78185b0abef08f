"""Locality-sensitive fingerprints: how often each kind of byte triplet occurs, in quartiles.

Every three successive bytes of a text are hashed to one of 256 buckets.  The
digest keeps, for each bucket, in which quarter of all buckets its count lies,
and the text's length on a logarithmic scale.  Editing part of a text moves few
buckets to another quarter, so digests of related texts differ little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._compat import quote
from .arrow import prepare_workers

BUCKETS = 256
# Mean difference of two independent quartiles (0 to 3), the score of unrelated digests per bucket.
CHANCE = 1.25
# A step of the length scale counts as much as so many buckets moved by one quarter.
LENGTH_WEIGHT = 2
# Length steps beyond this add nothing more.
LENGTH_REACH = 16


def fingerprint(text: str) -> str:
    """The digest as 130 hexadecimal digits: length (two), then four buckets to a byte.

    Depends on the text alone.  A text of fewer than three bytes has only zero quartiles.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(0, len(data) - 2), 1 << 20):
        part = data[at : at + (1 << 20) + 2].astype(np.uint32)
        triplets = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(triplets >> 24, minlength=BUCKETS)
    ranked = np.sort(counts)
    cuts = ranked[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartiles = (counts[:, None] > cuts).sum(1).astype(np.uint8).reshape(-1, 4)
    length = min(255, round(8 * math.log2(len(data) + 1)))
    return f"{length:02x}" + (quartiles @ np.array([64, 16, 4, 1], np.uint8)).astype(np.uint8).tobytes().hex()


def difference(a: str, b: str) -> int:
    """Difference score of two digests: 0 for equal ones, at most 800."""
    raw = [np.frombuffer(bytes.fromhex(x), np.uint8) for x in (a, b)]
    quartiles = [(r[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(np.int64) for r in raw]
    steps = min(abs(int(raw[0][0]) - int(raw[1][0])), LENGTH_REACH)
    return int(np.abs(quartiles[0] - quartiles[1]).sum()) + LENGTH_WEIGHT * steps


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 for a difference that unrelated ones have by chance."""
    return max(0.0, 1.0 - difference(a, b) / (CHANCE * BUCKETS))


def compare_with_next(
    docs: DataFrame,
    edit,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranges_per_partition: int = 8,
) -> DataFrame:
    """Fingerprint every text, an edited form of it, and compare both with the next document.

    Documents stand in a ring by ascending id: after the last comes the first.
    ``edit(text, next_text)`` gives the edited text.  Returns per document ``id,
    n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next``;
    ``near_*`` are likenesses of the text's fingerprint, from 0 to 1.

    A NULL text counts as empty.  Rows of equal id follow each other by text.  A row
    without id stands outside the ring: its edited text and likenesses are NULL.  A
    single document is followed by itself.

    Texts are shuffled once, to ranges of ids; the first document of each range also
    goes to the range before it, so no range needs to see another.
    """
    prepare_workers(docs.sparkSession)
    ids, text = F.col(quote(id_col)), F.coalesce(F.col(quote(text_col)), F.lit(""))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = partitions * ranges_per_partition
    # Bounds are ids that occur: one number for each range, whatever the number of documents.
    cuts = F.percentile_approx(ids, [i / n_ranges for i in range(n_ranges)], F.lit(10 * n_ranges))
    low, cuts = docs.agg(F.min(ids), cuts).first()
    bounds = np.array(sorted({low, *cuts}) if low is not None else [], np.int64)

    @F.pandas_udf("array<int>")
    def ranges(values: pd.Series) -> pd.Series:
        """The range of an id, and the range before it where the id is the first of its own."""
        at = np.searchsorted(bounds, values.to_numpy(np.int64), side="right") - 1
        first = bounds[at] == values.to_numpy(np.int64)
        return pd.Series([[a, (a - 1) % len(bounds)] if f else [a] for a, f in zip(at.tolist(), first.tolist())])

    # The copy for the range before carries its range with a later place in the order.
    known = docs.where(ids.isNotNull()).select(ids.alias("id"), text.alias("text"), F.posexplode(ranges(ids)).alias("ahead", "range"))
    unknown = docs.where(ids.isNull()).select(
        ids.alias("id"), text.alias("text"), F.lit(-1).alias("ahead"), (-1 - F.pmod(F.xxhash64(text), F.lit(n_ranges))).cast("int").alias("range")
    )
    ordered = known.unionByName(unknown).repartition(partitions, "range").sortWithinPartitions("range", "ahead", "id", "text")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"id {id_type}, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "ahead", "range"))):
                key, text, ahead, where = row
                if ahead < 0:
                    rows.append((key, len(text), None, fingerprint(text), None, None, None))
                    continue
                digest = fingerprint(text)
                if held and held[3] == where:
                    before, old, own, _ = held
                    new = edit(old, text)
                    changed = fingerprint(new)
                    rows.append((before, len(old), new, own, changed, likeness(own, changed), likeness(own, digest)))
                held = None if ahead else (key, text, digest, where)
                if len(rows) >= 500:
                    yield _batch(rows, batch)
                    rows = []
            if rows:
                yield _batch(rows, batch)

    def _batch(rows, batch):
        names = ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        types = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return ordered.mapInArrow(compared, schema).withColumnRenamed("id", id_col)


def second_half_from_next(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]
