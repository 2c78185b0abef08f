"""Licence notices and licence texts in documents, found by likeness to templates.

Lines, sentences, paragraphs and the whole of a text are normalised and compared with
licence statements by the Dice coefficient over pairs of successive words.  Only lines
end at a line break, so wrapped statements are found as well.  Two sets can only be
alike if their sizes are, and if most of a passage's pairs occur in templates at all;
passages without this are passed over before any are compared.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .._compat import quote

MIN_DICE = 0.8
# Everything but letters, digits, line breaks and the marks that end sentences.
BETWEEN_WORDS = r"[^\p{L}\p{N}\n.!?]+|[.!?]+(?!\s)"
BLANK_LINE = r"\n *\n"
# Paragraphs and sentences of licence texts with fewer words, such as headings, say too little to tell a licence.
LEAST_WORDS = 12
# Licences share passages, so these tell a licence only where they make up this share of its text.
LEAST_SHARE = 0.5
# Bits that mark the word pairs of all templates, in numbers of 64 bits.
MARKS = 1 << 14
# Words of licence statements that most other texts hold as well.
FREQUENT = set("above and any appear by following in including is it may of or person provided that the this to under with without".split())

# Licences by identifier, with the names that notices use for them.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
}
# How notices refer to a licence by name.
NOTICES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}",
]
# How source files refer to versions of the GNU licences.
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License"
)
# Sentences by which licences are known, in their texts or in the notices that these ask for.
SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v2.0",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "https://www.boost.org/LICENSE_1_0.txt)",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide.",
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related "
        "or neighboring rights to this work.",
    ],
}
# Whole licences, one file each.
TEXTS = Path(__file__).with_name("license_texts")


def _passages(plain: str) -> Column:
    """The lines, sentences and paragraphs of a text and all of it: four arrays, NULL where they repeat another one."""
    text = F.col(plain)
    return F.array(
        F.split(text, r"[.!?\n]"),
        F.when(F.contains(text, F.lit("\n")), F.split(text, rf"[.!?]|{BLANK_LINE}")),
        F.when(text.rlike(BLANK_LINE), F.split(text, BLANK_LINE)),
        F.array(text),
    )


def _plain(text: Column) -> Column:
    """A text in lower case, of words, blanks, line breaks and sentence ends only."""
    return F.regexp_replace(F.lower(text), BETWEEN_WORDS, " ")


def _words(passage: str) -> Column:
    return F.array_remove(F.split(F.translate(F.col(passage), ".!?\n", "    "), " "), "")


def _pairs(words: str) -> Column:
    """The distinct pairs of successive words of an array column with two words at least, as hashes."""
    return F.expr(f"array_distinct(zip_with(slice({words}, 1, size({words}) - 1), slice({words}, 2, size({words}) - 1), (a, b) -> xxhash64(a, b)))")


def templates(spark: SparkSession) -> DataFrame:
    """``(template, licence, share, words, pairs)``: the words and word pairs of every known licence statement.

    ``share`` is 1 for notices and whole texts; for a part of a text it is the part's share of the words.
    """
    texts = [(licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in NOTICES]
    texts += [(licence, sentence) for licence, sentences in SENTENCES.items() for sentence in sentences]
    parts = []
    texts += [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
    for licence, names in NAMES.items():
        name, _, version = names[0].partition(", version ")
        if name.startswith("GNU "):
            notice = GNU_NOTICE.format(name, version)
            texts += [(licence, notice), (licence, f"{notice}, or (at your option) any later version.")]
        whole = (TEXTS / f"{licence}.txt").read_text(encoding="utf-8")
        paragraphs = whole.split("\n\n")
        sentences = [s for p in paragraphs for s in re.split(r"[.!?]\s+", p)]
        parts += [(licence, p, len(p.split()) / len(whole.split())) for p in dict.fromkeys(paragraphs + sentences) if len(p.split()) >= LEAST_WORDS]
        texts.append((licence, whole))
    rows = [(i, *row) for i, row in enumerate([(licence, text, 1.0) for licence, text in texts] + parts)]
    return (
        spark.createDataFrame(rows, "template int, licence string, text string, share double")
        .withColumn("plain", _plain(F.col("text"))).withColumn("words", _words("plain"))
        .select("template", "licence", "share", "words", _pairs("words").alias("pairs"))
    )


def _share_known(pairs: str, known: set[int]) -> Column:
    """The share of an array's hashes that occur in ``known``, or slightly more."""
    marks = [0] * MARKS
    for pair in known:
        marks[(pair >> 6) % MARKS] |= 1 << (pair & 63)
    signed = F.from_json(F.lit(json.dumps([m - (m >> 63 << 64) for m in marks])), "array<bigint>")
    hits = F.filter(pairs, lambda p: F.getbit(
        F.element_at(signed, F.shiftright(p, 6).bitwiseAND(F.lit(MARKS - 1)).cast("int") + 1), p.bitwiseAND(F.lit(63)).cast("int")
    ) == 1)
    return F.size(hits) / F.size(pairs)


def telling_words(templates: list[list[str]], ratio: float) -> list[str]:
    """Words of which a passage must hold one to share ``ratio`` of the pairs of any template.

    Of every template, words are taken until the pairs without them are too few.
    """
    telling: set[str] = set()
    for pairs in templates:
        words = {w for pair in pairs for w in pair.split(" ")}
        for word in sorted(words, key=lambda w: (w not in telling, w in FREQUENT, -len(w), w)):
            if sum(telling.isdisjoint(pair.split(" ")) for pair in pairs) < ratio * len(pairs):
                break
            telling.add(word)
    return sorted(telling)


def find_licenses(docs: DataFrame, min_dice: float = MIN_DICE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, licence, dice, passages)``: the licences that each document's passages state.

    ``passages`` counts the passages for which this licence's template is the most like
    one, and ``dice`` is the largest likeness.  As lines, sentences and paragraphs
    overlap, only the kind with most of them counts.  A passage that several licences
    share goes to the one of which the document holds most, then to the first template.
    Parts of a licence's text count where together they make up half of it.
    Documents without a notice, empty and NULL texts among them, have no row.  Repeated
    ids are answered together.
    """
    known = templates(docs.sparkSession).withColumn("template_size", F.size("pairs"))
    # Likeness 2s/(n+m) with s at most the smaller size bounds the ratio of the sizes.
    ratio = min_dice / (2 - min_dice)
    statements = known.select("words", "pairs").collect()
    least, most = min(len(r.pairs) for r in statements), max(len(r.pairs) for r in statements)
    telling = telling_words([list({f"{a} {b}" for a, b in zip(r.words, r.words[1:])}) for r in statements], ratio)
    by_pair = F.broadcast(known.select("template", "licence", "share", "template_size", F.explode("pairs").alias("pair")))
    passages = (
        # Generated columns: conditions on them stay behind the ones above and don't work them out again.
        docs.select(F.col(quote(id_col)).alias("id"), F.monotonically_increasing_id().alias("row"), F.explode(F.array(_plain(F.col(quote(text_col))))).alias("plain"))
        .select("id", "row", F.posexplode(_passages("plain")).alias("kind", "parts"))
        .select("id", "row", "kind", F.posexplode("parts").alias("at", "passage"))
        .select("id", "row", "kind", "at", F.explode(F.array(_words("passage"))).alias("words"))
        .where((F.size("words") > least * ratio) & F.exists("words", lambda w: w.isin(telling)))
        .select("id", "row", "kind", "at", F.explode(F.array(_pairs("words"))).alias("pairs"))
        .withColumn("size", F.size("pairs"))
        .where(F.col("size").between(least * ratio, most / ratio))
        .where(_share_known("pairs", {p for r in statements for p in r.pairs}) >= ratio)
    )
    fits = (F.col("size") >= F.col("template_size") * ratio) & (F.col("size") * ratio <= F.col("template_size"))
    passage = ["id", "row", "kind", "at"]
    alike = (
        passages.select(*passage, "size", F.explode("pairs").alias("pair"))
        .join(by_pair, "pair").where(fits)
        .groupBy(*passage, "size", "template", "licence", "share", "template_size").agg(F.count("*").alias("shared"))
        .withColumn("dice", 2 * F.col("shared") / (F.col("size") + F.col("template_size")))
        .where(F.col("dice") >= min_dice)
    )
    best = (
        alike.withColumn("most", F.max("dice").over(Window.partitionBy("row", "kind", "at")))
        .withColumn("share", F.max("share").over(Window.partitionBy("row", "kind", "at", "licence"))).where("dice = most")
        .groupBy(*passage, "dice", "licence", "share").agg((-F.min("template")).alias("order"))
        .withColumn("held", F.count("*").over(Window.partitionBy("row", "licence")))
        .groupBy(*passage).agg(F.max(F.struct("held", "order", "licence", "dice", "share")).alias("best"))
    )
    return (
        best.groupBy("id", "row", "kind", "best.licence", "best.order")
        .agg(F.max("best.dice").alias("dice"), F.count("*").alias("passages"), F.max("best.share").alias("share"))
        .groupBy("id", "row", "kind", "licence")
        .agg(F.max("dice").alias("dice"), F.sum("passages").alias("passages"), F.sum("share").alias("share"))
        .where(F.col("share") >= LEAST_SHARE)
        .groupBy("id", "row", "licence").agg(F.max("dice").alias("dice"), F.max("passages").alias("passages"))
        .groupBy(F.col("id").alias(id_col), "licence").agg(F.max("dice").alias("dice"), F.sum("passages").alias("passages"))
    )
