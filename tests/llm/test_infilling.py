"""Cutting texts for fill-in-the-middle, against plain string handling."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from twinrecon.llm.infilling import UnitCutter, WaveletMatrix, fill_in_middle, restored, transform


def test_ranks_equal_counting():
    codes = np.random.default_rng(3).integers(0, 4, 3000).astype(np.uint8)
    for size in (0, 1, 511, 512, 513, 3000):
        matrix = WaveletMatrix(codes[:size])
        for end in {0, 1, 8, 511, 512, 513, 1024, size} & set(range(size + 1)):
            assert [matrix.rank(c, end) for c in range(4)] == [int((codes[:end] == c).sum()) for c in range(4)]


def test_cuts_fall_behind_whole_units():
    rng = random.Random(4)
    for _ in range(200):
        text = "".join(rng.choices("ab é🙂\n\n ", k=rng.randint(0, 700)))
        for unit, pattern in (("line", r"[^\n]*\n|[^\n]+"), ("word", r"[^ \n]*[ \n]|[^ \n]+")):
            units = re.findall(pattern, text)
            cutter = UnitCutter(text, unit)
            assert cutter.units == len(units)
            for k in {0, 1, len(units) // 2, len(units)} & set(range(len(units) + 1)):
                assert cutter.end_of(k) == len("".join(units[:k]))


def test_texts_come_back(spark, odd_docs, no_docs):
    texts = ["one\ntwo\nthree", "\n\n\n", "no break", "has <M> inside", "", None, "ends\n", "x\r\ny\n" * 300]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 5)], "doc_id long, text string")
    for source in (docs, odd_docs):
        found = fill_in_middle(source).withColumn("back", restored())
        want = sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in source.select("doc_id", "text").collect())
        assert sorted((r.doc_id is None, r.doc_id or 0, r.back) for r in found.collect()) == want
    forms = {r.form: r.n for r in fill_in_middle(docs).groupBy("form").agg(F.count("*").alias("n")).collect()}
    assert forms["plain"] == 15 and forms["psm"] and forms["spm"]
    assert fill_in_middle(docs, rate=0).where("form != 'plain' or prefix_chars is not null").count() == 0
    assert fill_in_middle(no_docs).count() == 0


def test_marks_name_their_parts():
    outputs = {transform("a\nb\nc\n", i, 7, "line", 100, 50)[4] for i in range(200)}
    assert "<P>a\n<S>c\n<M>b\n" in outputs and "<S>c\n<P>a\n<M>b\n" in outputs
