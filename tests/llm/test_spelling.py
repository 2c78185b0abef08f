"""Spelling variants against comparing all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from twinrecon.llm.spelling import spelling_variants, word_rows


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(counts: dict[str, int]) -> set[tuple]:
    words = [w for w, n in counts.items() if len(w) >= 5 and n >= 3]
    near = {w: sorted((x for x in words if one_edit(w, x)), key=lambda x: (-counts[x], x)) for w in words}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in words}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words}


def test_equals_comparing_all_words(spark):
    rng = random.Random(9)
    counts: Counter = Counter()
    for _ in range(1500):
        # Few letters and long runs of one make many neighbours.
        counts["".join(rng.choices("aabé", k=rng.randint(4, 8)))] += int(2 ** rng.uniform(0, 9))
    counts |= {"a" * 300: 9, "a" * 301: 90, "a" * 150 + "b" + "a" * 150: 3}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    found = {tuple(r) for r in spelling_variants(rows.repartition(6)).collect()}
    assert found == by_hand(counts)
    assert any(r[2] not in (r[0], r[1]) for r in found)


def test_words_of_odd_documents(spark, odd_docs, no_docs):
    found = Counter((r.doc_id, r.word) for r in word_rows(odd_docs).where("doc_id is null or doc_id != 4").collect())
    expected: Counter = Counter()
    for r in odd_docs.where("doc_id is null or doc_id != 4").collect():
        words = re.findall("[A-Za-zÀ-ÿ]+", r.text or "")
        expected.update((r.doc_id, "".join(c.lower() if c.isascii() else c for c in w)) for w in words)
    assert found == expected
    assert {r.word for r in spelling_variants(word_rows(odd_docs)).collect()} == {"lorem", "ipsum", "dolor"}
    assert spelling_variants(word_rows(no_docs)).count() == 0
