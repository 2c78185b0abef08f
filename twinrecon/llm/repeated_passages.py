"""Passages that occur earlier in the corpus, found from fixed blocks and removed.

A window of 20 consecutive words repeats if the same words also start earlier.  Any
such window holds one of the non-overlapping blocks of ten words that its document
is divided into.  So these blocks are the index, and every run of ten words of every
document is looked up in it.  Around each hit, the windows that contain it are
compared in full, and neighbouring repeated windows join into maximal repeats.

The lookup moves a few bytes per word: tasks pack what they send to each part of the
index, and send a run of words once however often it occurs among their documents.
Where a window occurs first is a minimum per window, summed up before it moves, so no
passage is too common.  Texts that equal an earlier one are only told so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._compat import quote
from .arrow import chunks, prepare_workers
from .hashing import SequenceHasher, spread
from .tables import probably_wanted, stored

WINDOW = 20
# Words whose lookups a task packs together, and bytes of text whose lookups one part of the index answers.
PACKED_WORDS = 1_000_000
PART_BYTES = 12_000_000
PROBE, ANCHOR, KNOWN = 0, 1, 2
# Words are separated by blanks, tabs and line ends, as bytes.split does.
IS_WORD_BYTE = np.array([b not in b" \t\n\r\v\f" for b in range(256)])


class WindowHasher:
    """Names the blocks and windows of a text by hashes."""

    def __init__(self, window: int = WINDOW):
        self.window, self.block = window, (window + 1) // 2
        self.hasher = SequenceHasher(self.block, IS_WORD_BYTE)

    def blocks(self, text: str) -> np.ndarray:
        """A hash for every run of half a window's words."""
        return self.hasher.sequences(text.encode())

    def windows(self, text: str, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the windows that contain a block named in ``codes``, with the hashes of their two halves."""
        blocks = self.blocks(text)
        hits = np.flatnonzero(np.isin(blocks.astype(np.uint32), codes))
        around = np.zeros(len(blocks) + 1, np.int64)
        np.add.at(around, np.maximum(hits - (self.window - self.block), 0), 1)
        np.add.at(around, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(around[:-1])[: max(0, len(blocks) + self.block - self.window)])
        return starts, blocks[starts], spread(blocks[starts + self.window - self.block] + np.uint64(1))


def pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers as bytes that compress well: differences, equal bytes of all numbers side by side."""
    return np.diff(numbers, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel())


def lookups(found: list[tuple[int, np.ndarray]], block: int, parts: int) -> dict[str, list]:
    """What a task sends to each part of the index for some documents' runs of words.

    A run goes to the part that its hash names, once, with its first document.  One that occurs
    several times here is known to repeat: its documents only pass through, dealt out evenly.
    """
    lengths = np.array([len(blocks) for _, blocks in found])
    ids = np.repeat(np.array([i for i, _ in found], np.int64), lengths)
    hashes = np.concatenate([blocks for _, blocks in found])
    anchored = (np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)) % block == 0
    order = np.argsort(hashes, kind="stable")
    hashes, ids, anchored = hashes[order], ids[order], anchored[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    count = np.diff(np.append(first, len(hashes)))
    repeated = np.repeat(count > 1, count)
    repeated[1:] &= (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
    kinds = np.concatenate((np.logical_or.reduceat(anchored, first).astype(np.uint8), np.full(repeated.sum(), KNOWN, np.uint8)))
    to = np.concatenate((hashes[first] >> np.uint64(32), spread(ids[repeated].astype(np.uint64)))) % np.uint64(parts)
    ids, codes = np.concatenate((ids[first], ids[repeated])), np.concatenate((hashes[first], hashes[repeated])).astype("<u4")
    order = np.lexsort((ids, to))
    to, ids, codes, kinds = to[order], ids[order], codes[order], kinds[order]
    edges = [*np.flatnonzero(np.diff(to, prepend=-1)).tolist(), len(to)] if len(to) else []
    spans = list(zip(edges, edges[1:]))
    return {
        "part": [int(to[a]) for a, _ in spans], "ids": [pack(ids[a:b]) for a, b in spans],
        "codes": [codes[a:b].tobytes() for a, b in spans], "kinds": [kinds[a:b].tobytes() for a, b in spans],
    }


def answer(rows: pa.Table) -> pa.Table:
    """``(id, code)`` of the runs of words in one part of the index that occur again and stand in it as a block."""
    ids = np.concatenate([unpack(x) for x in rows["ids"].to_pylist()])
    codes, kinds = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("codes", "<u4"), ("kinds", np.uint8)))
    known = kinds == KNOWN
    asked = np.flatnonzero(~known)
    asked = asked[np.argsort(codes[asked], kind="stable")]
    hits = known
    if len(asked):
        sorted_codes = codes[asked]
        first = np.flatnonzero(np.concatenate(([True], sorted_codes[1:] != sorted_codes[:-1])))
        count = np.diff(np.append(first, len(asked)))
        found = (count > 1) & (np.maximum.reduceat(kinds[asked], first) == ANCHOR)
        hits = known.copy()
        hits[asked[np.repeat(found, count)]] = True
    return pa.table({"id": ids[hits], "code": codes[hits].view("<i4")})


def _shared_blocks(docs: DataFrame, hasher: WindowHasher, parts: int) -> DataFrame:
    """``(id, code)``: runs of words that occur elsewhere, one of these times as a block of the index."""
    schema = pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("codes", pa.binary()), ("kinds", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                blocks = hasher.blocks(text)
                if len(blocks):
                    held.append((i, blocks))
                    size += len(blocks)
                if size >= PACKED_WORDS:
                    yield pa.RecordBatch.from_pydict(lookups(held, hasher.block, parts), schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict(lookups(held, hasher.block, parts), schema)

    asked = docs.where("id is not null and text is not null").mapInArrow(ask, "part int, ids binary, codes binary, kinds binary")
    return asked.groupBy("part").applyInArrow(answer, "id long, code int")


def _first_windows(suspects: DataFrame, hasher: WindowHasher) -> DataFrame:
    """``(id, firsts)``: names of the windows that occur in no document of smaller id."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("id", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, codes in zip(*(batch[c].to_pylist() for c in ("id", "text", "codes"))):
                starts, a, b = hasher.windows(text, np.array(codes, "<i4").view("<u4"))
                if len(starts):
                    halves = np.unique(np.stack((a, b)).view(np.int64), axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(halves[0]), pa.array(halves[1]), pa.array(np.full(halves.shape[1], i))], schema=schema)

    windows = suspects.select("id", "text", "codes").mapInArrow(compare, "a long, b long, id long")
    first = windows.groupBy("a", "b").agg(F.min("id").alias("id"))
    return first.groupBy("id").agg(F.collect_list(F.col("a").bitwiseXOR(F.col("b"))).alias("firsts"))


def kept_words(text: str, codes: list[int], firsts: list[int], hasher: WindowHasher) -> tuple[int, int, bytes]:
    """Number of words, number of removed words, and the kept words of one text."""
    words = text.encode().split()
    starts, a, b = hasher.windows(text, np.array(codes, "<i4").view("<u4"))
    names = (a ^ b).view(np.int64)
    again = np.ones(len(names), bool)
    again[np.unique(names, return_index=True)[1]] = False
    repeats = starts[again | ~np.isin(names, np.array(firsts, np.int64))]
    # Windows that overlap or touch make up one repeat.
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, repeats, 1)
    np.add.at(cover, repeats + hasher.window, -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept.tolist()])


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept)``, one row per document.

    A word goes if it lies in a window of ``window`` consecutive words that also start
    earlier: in a document of smaller id, or earlier in the same one.  ``kept`` holds the
    other words, joined by blanks.  Words are the runs between blanks, tabs and line ends, compared
    as they are.  Windows are judged on the texts as given, not on what is left of them.

    Ids are whole numbers.  A NULL or empty text has no words.  Rows without an id have no
    place in the order: they keep all words and take none from others.  Rows that share an id do not
    take words from each other.
    """
    prepare_workers(docs.sparkSession)
    hasher = WindowHasher(window)
    texts = docs.select(F.col(quote(id_col)).cast("long").alias("id"), F.col(quote(text_col)).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Of equal texts, the one of least id answers for all.
    originals = texts.where("id is not null").groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("id").alias("id")).select("id").distinct()
    originals = stored(originals.withColumn("original", F.lit(True)), "first-texts")
    shared = _shared_blocks(texts, hasher, 1 + size // PART_BYTES).join(originals.select("id"), "id", "left_semi")
    shared = stored(shared.groupBy("id").agg(F.collect_set("code").alias("codes")), "shared-blocks")
    suspects = probably_wanted(texts, shared, "id").join(shared, "id")
    firsts = stored(_first_windows(suspects, hasher), "first-windows")
    found = originals.join(shared, "id", "left").join(firsts, "id", "left")
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("id", "original", "codes", "firsts"))))
            for keys, parts in chunks(rows, [t or "" for t in batch["text"].to_pylist()]):
                results = []
                for (i, original, codes, firsts), text in zip(keys, parts):
                    if codes:
                        n, removed, kept = kept_words(text, codes, firsts or [], hasher)
                    else:
                        words = text.encode().split()
                        copy = i is not None and not original and len(words) >= window
                        n, removed, kept = len(words), len(words) if copy else 0, b"" if copy else b" ".join(words)
                    results.append((i, n, removed, kept.decode()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*results), schema)], schema=schema)

    cleaned = texts.join(found, "id", "left").select("id", "text", "original", "codes", "firsts").mapInArrow(
        clean, "id long, n_words long, n_removed long, kept string"
    )
    return cleaned.withColumnRenamed("id", id_col)
