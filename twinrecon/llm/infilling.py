"""Fill-in-the-middle texts: a document is cut at two unit boundaries and its middle moved to the end.

Where units end depends on classes of characters: a line ends with a line break, a
word with a blank or a line break.  A wavelet matrix over the classes answers how
many characters of a class precede a place.  Summed over the classes that end a
unit, these ranks count boundaries, and bisecting that count finds the place where
any given unit ends.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import map_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OTHER, BLANK, BREAK = 0, 1, 2
CLASS_BITS = 2
# Classes of the ASCII characters; all characters beyond them are OTHER.
ASCII_CLASSES = np.array([BREAK if chr(c) == "\n" else BLANK if chr(c) in " \t\v\f\r" else OTHER for c in range(128)] + [OTHER], np.uint8)
# The classes that end a unit.
UNITS = {"line": (BREAK,), "word": (BLANK, BREAK)}


class Bits:
    """A row of bits that counts the ones before any place."""

    BLOCK = 64

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        ones = np.bitwise_count(np.append(packed, np.zeros(-len(packed) % self.BLOCK, np.uint8)))
        self.before = [0, *np.cumsum(ones.reshape(-1, self.BLOCK).sum(1, dtype=np.int64)).tolist()]
        self.packed, self.zeros = packed.tobytes(), len(bits) - self.before[-1]

    def ones(self, end: int) -> int:
        """How many of the first ``end`` bits are set."""
        block = end // (8 * self.BLOCK)
        start = block * self.BLOCK
        rest = int.from_bytes(self.packed[start : end // 8 + 1], "little") & ((1 << (end - 8 * start)) - 1)
        return self.before[block] + rest.bit_count()


class WaveletMatrix:
    """Counts each code of a row before any place, in a few bits per element."""

    def __init__(self, codes: np.ndarray, bits: int = CLASS_BITS):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (codes >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones)))
            codes = np.concatenate((codes[~ones], codes[ones]))

    def rank(self, code: int, end: int) -> int:
        """How many of the first ``end`` elements equal ``code``."""
        start = 0
        for bit, level in self.levels:
            first, last = level.ones(start), level.ones(end)
            if code >> bit & 1:
                start, end = level.zeros + first, level.zeros + last
            else:
                start, end = start - first, end - last
        return end - start


class UnitCutter:
    """Counts the units of one text and finds where they end."""

    def __init__(self, text: str, unit: str = "line"):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        self.matrix = WaveletMatrix(ASCII_CLASSES[np.minimum(points, 128)])
        self.length, self.classes = len(points), UNITS[unit]
        closed = self.ended(self.length)
        # A last unit needs nothing to end it.
        self.units = closed + (self.length > 0 and self.ended(self.length - 1) == closed)

    def ended(self, place: int) -> int:
        """How many units end in the first ``place`` characters."""
        return sum(self.matrix.rank(c, place) for c in self.classes)

    def end_of(self, count: int) -> int:
        """How many characters the first ``count`` units have."""
        if count == self.units:
            return self.length
        return bisect_left(range(self.length + 1), count, key=self.ended)


def transform(text: str, doc_id, seed: int, unit: str, rate: int, spm_rate: int) -> tuple[int, str, int | None, int | None, str]:
    """``(units, form, prefix_chars, middle_chars, output)`` of one text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    cutter = UnitCutter(text, unit)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= rate:
        return cutter.units, "plain", None, None, text
    start, end = (cutter.end_of(k) for k in sorted((first % (cutter.units + 1), second % (cutter.units + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < spm_rate:
        return cutter.units, "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return cutter.units, "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(
    docs: DataFrame, seed: int = 7, unit: str = "line", rate: int = 100, spm_rate: int = 50,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id, units, form, prefix_chars, middle_chars, output)``, one row per document.

    ``rate`` percent of the texts are cut behind two units drawn from the seed and the id:
    ``<P>`` precedes the prefix, ``<S>`` the suffix and ``<M>`` the middle.  In form ``psm``
    the prefix comes first; ``spm_rate`` percent of the cut texts have form ``spm``, with
    the suffix first.  Other texts keep their form, ``plain``: empty and NULL ones (as
    empty texts) and those that hold one of the marks already.  Lengths are in
    characters, NULL for plain texts.

    Texts are read whole.  Repeated rows, and rows that share an id and a text, get equal results;
    rows without an id share their draws.
    """

    def prepare():
        return lambda texts, ids: (transform(t, i, seed, unit, rate, spm_rate) for t, i in zip(texts, ids))

    schema = "units long, form string, prefix_chars long, middle_chars long, output string"
    return map_texts(docs, id_col, text_col, schema, prepare, with_ids=True)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, rebuilt from a transformed one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    at = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    whole = {name: F.concat(*[F.get(parts, F.lit(i)) for i in places]) for name, places in at.items()}
    return F.when(F.col(form) == "psm", whole["psm"]).when(F.col(form) == "spm", whole["spm"]).otherwise(F.col(output))
