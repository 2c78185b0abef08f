"""Spelling variants: words one edit apart, found by way of numbered trie nodes.

Every word is a path through a trie, and its reversal a path through another.  A node
of either gets a number that follows from the path to it, so all tasks number alike.
Cut anywhere, a word is a pair of numbers: the node that its beginning leads to and the
node that its end leads to.  Skipping a letter at the cut gives another pair.  Two words
differ in one replaced letter if their pairs with a skipped letter are equal, and in one inserted
letter if the whole pair of one equals a skipping pair of the other.

Pairs are integers, and the words that share one differ in a single letter, so there are
no more of them than letters.  Words are numbered from the most frequent on, so the best
neighbour is the least number.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._compat import quote
from .arrow import prepare_workers
from .hashing import Powers, spread
from .tables import stored

# Letters of ASCII and Latin-1, with the two signs among the latter.
LETTERS = "([A-Za-zÀ-ÿ]+)"
WHOLE, SKIP, SKIP_REPEATED = 0, 1, 2


def word_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, word)``: every run of letters of every text, in order of the text, with A to Z in lower case.

    NULL and empty texts have none.
    """
    runs = docs.select(F.col(quote(id_col)), F.explode(F.regexp_extract_all(F.col(quote(text_col)), F.lit(LETTERS), F.lit(1))).alias("run"))
    # Few words have capitals, and changing letters one by one is slow.
    lowered = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.select(id_col, F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(lowered).alias("word"))


def _pairs(words: pa.Table | pa.RecordBatch, powers: Powers) -> pa.RecordBatch:
    """The pairs of trie nodes of some words, whole at every cut and with every letter skipped."""
    texts = words["word"].to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    lengths = np.array(list(map(len, texts)))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    factors = powers.first(int(lengths.max()) + 1)
    ahead = np.concatenate(([np.uint64(0)], np.cumsum(letters * factors[place])))
    behind = np.concatenate(([np.uint64(0)], np.cumsum(letters * factors[np.repeat(lengths, lengths) - 1 - place])))
    numbers = words["number"].to_numpy(zero_copy_only=False)

    def nodes(owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The node reached by the letters before ``begin``, and that reached backwards by those from ``end`` on."""
        first, last = starts[owner], starts[owner] + lengths[owner]
        depth = (begin - first).astype(np.uint64), (last - end).astype(np.uint64)
        return spread(ahead[begin] - ahead[first] + depth[0]), spread(behind[last] - behind[end] + depth[1])

    owner = np.repeat(np.arange(len(texts)), lengths)
    cut_owner = np.repeat(np.arange(len(texts)), lengths + 1)
    cuts = np.arange(len(cut_owner)) - cut_owner
    here = np.arange(len(letters))
    # Skipping any of several equal letters in a row leaves the same word; the first one counts.
    again = (place > 0) & (letters == np.roll(letters, 1))
    whole, skipping = nodes(cut_owner, cuts, cuts), nodes(owner, here, here + 1)
    columns = [
        *[np.concatenate(pair).view(np.int64) for pair in zip(whole, skipping)],
        np.concatenate((numbers[cut_owner], numbers[owner])),
        np.concatenate((np.full(len(cut_owner), WHOLE), np.where(again, SKIP_REPEATED, SKIP))).astype(np.int8),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["ahead", "behind", "number", "kind"])


def _neighbours(words: DataFrame) -> DataFrame:
    """``(number, n_near, best)`` for every word with neighbours: how many, and the least number among those below its own."""
    powers = Powers()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _pairs(batch, powers)

    pairs = words.select("number", "word").mapInArrow(run, "ahead long, behind long, number long, kind byte")
    # Words that share a pair differ in one letter: a window never holds more rows than there are letters.
    same = Window.partitionBy("ahead", "behind")
    whole, skips, inserts = F.col("kind") == WHOLE, F.col("kind") != WHOLE, F.col("kind") == SKIP

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1)).over(same)

    def least(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("number"))).over(same)

    met = pairs.select(
        "number", "kind", count(whole).alias("wholes"), count(skips).alias("skips"), count(inserts).alias("inserts"),
        least(whole).alias("whole"), least(skips).alias("skip"), least(inserts).alias("insert"),
    ).where("wholes + skips > 1")
    near = F.when(whole, F.col("inserts")).otherwise(F.col("skips") - 1 + F.when(inserts, F.col("wholes")).otherwise(0))
    best = F.when(whole, F.col("insert")).otherwise(F.least("skip", F.when(inserts, F.col("whole"))))
    found = met.select("number", near.alias("n"), F.when(best < F.col("number"), best).alias("best")).where("n > 0")
    return found.groupBy("number").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(number, root)`` for words with a form: where following forms ends.

    Each round doubles the distance that every word has covered.
    """
    roots = stored(forms.select("number", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("number").alias("root"), F.col("root").alias("further"))
        jumped = roots.join(ahead, "root", "left")
        moved = stored(jumped.select("number", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("number", "root")
        if not moved.where("moved").take(1):
            return roots


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3, dominance: float = 2.0) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``, one row per distinct word.

    Words of fewer than ``min_length`` characters or ``min_count`` rows, and NULL ones, are left
    out.  ``n`` is a word's number of rows and ``n_near`` the number of words that differ from it by
    exactly one inserted, removed or replaced character.  Its ``form`` is the most frequent of
    these (ties: the first in code point order) if that is ``dominance`` times as frequent, or else
    NULL; ``dominance`` is more than 1.  ``root`` is where following forms ends, the word itself if it has no form.
    """
    if dominance <= 1:
        raise ValueError("dominance must be more than 1")
    prepare_workers(words.sparkSession)
    counted = words.groupBy(F.col(quote(word_col)).alias("word")).agg(F.count("*").alias("n"))
    known = counted.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count))
    # Numbers rise over the sorted partitions, so they follow the order of frequency.
    known = stored(known.orderBy(F.desc("n"), "word").withColumn("number", F.monotonically_increasing_id()), "spelling-words")
    near = known.join(_neighbours(known), "number", "left")
    other = known.select(F.col("number").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    dominated = F.col("form_n") >= F.col("n") * dominance
    joined = near.join(other, "best", "left").select(
        "number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(dominated, F.col(c)).alias(c) for c in ("form", "form_n", "best")],
    )
    joined = stored(joined, "spelling-forms")
    roots = _roots(joined.where("best is not null").select("number", F.col("best").alias("form")))
    ends = known.select(F.col("number").alias("root"), F.col("word").alias("root_word"))
    return joined.join(roots, "number", "left").join(ends, "root", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
