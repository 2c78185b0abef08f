"""Removal of repeated passages, against comparing all windows."""

from __future__ import annotations

import random
import re

from twinrecon.llm import repeated_passages
from twinrecon.llm.repeated_passages import remove_repeats


def by_hand(rows: list[tuple[int, str | None]], window: int) -> dict:
    """Removed words of every document, from a table of all windows in order."""
    seen, found = set(), {}
    for i, text in sorted(rows):
        words = re.findall(r"[^ \t-\r]+", text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        found[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return found


def passages(seed: int) -> list[tuple[int, str | None]]:
    """Documents of invented words that share passages at any offset, in whole, in part and within themselves."""
    rng = random.Random(seed)
    shared = [[f"s{k}w{i}" for i in range(rng.randint(15, 70))] for k in range(8)]
    texts: list[str | None] = []
    for _ in range(60):
        words = [f"u{rng.random()}" for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(shared)
            start = rng.randint(0, 8)
            at = rng.randint(0, len(words))
            words[at:at] = part[start : rng.randint(start, len(part))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += [texts[3], texts[3], "a b " * 60, "b a " * 30, None, "", "é ß " * 25]
    return list(enumerate(rng.sample(texts, len(texts)), start=-5))


def test_equals_comparing_all_windows(spark, monkeypatch):
    for seed, window, packed in ((1, 20, 1_000_000), (2, 20, 60), (3, 7, 200)):
        monkeypatch.setattr(repeated_passages, "PACKED_WORDS", packed)
        monkeypatch.setattr(repeated_passages, "PART_BYTES", 5000)
        rows = passages(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, window).collect()}
        assert found == by_hand(rows, window)


def test_odd_documents(spark, odd_docs, no_docs):
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeats(odd_docs).collect())
    assert found == [(0, 9, 0), (1, 11, 0), (1, 11, 0), (2, 0, 0), (3, 0, 0), (4, 100_000, 99_995), (5, 5, 0), (6, 0, 0)]
    assert remove_repeats(no_docs).count() == 0
    long = " ".join(f"w{i}" for i in range(50))
    # One id with the same text twice and another text that shares a part.
    rows = [(1, long), (1, long), (1, f"x {long}"), (2, f"y {long}"), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (1, 0), (2, 50)]
