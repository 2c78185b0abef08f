"""Operators that read each text by itself, against the library or plain expressions they must agree with."""

from __future__ import annotations

import os
import random
import re
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer

from twinrecon.llm import bpe, licenses, personal_data, secret_scan

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def scrambled(pieces, count, longest, seed):
    """Random texts made of awkward pieces."""
    rng = random.Random(seed)
    return ["".join(rng.choices(pieces, k=rng.randint(0, longest))) for _ in range(count)]


def test_encoding_equals_the_library():
    encoder, library = bpe.WordEncoder(open(VOCABULARY, encoding="utf-8").read()), Tokenizer.from_file(VOCABULARY)
    pieces = [*"abcdefgh ABCÉéßΣς's1²!?\n\t中é🙂", "ing", "tion", "the ", "<|endoftext|>", "'ll", "\u0085", "　"]
    texts = scrambled(pieces, 4000, 50, 1) + ["", "x" * 5000, "international " * 50]
    for text, ids, expected in zip(texts, encoder.encode_batch(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, text
        assert encoder.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_long_and_short_words_merge_alike():
    encoder = bpe.WordEncoder(open(VOCABULARY, encoding="utf-8").read())
    for word in scrambled("aeinrst", 500, 40, 2):
        ids = [encoder.vocab[c] for c in word]
        assert encoder._merge_short(list(ids)) == encoder._merge_long(list(ids))


def test_encode_odd_documents(odd_docs, no_docs):
    rows = bpe.encode_texts(odd_docs, VOCABULARY).collect()
    assert len(rows) == odd_docs.count()
    assert {r.n_tokens for r in rows if r.doc_id in (2, 3, 6)} == {0}
    assert bpe.encode_texts(no_docs, VOCABULARY).count() == 0


# Made-up fragments of personal data and credentials, for this test only.
FRAGMENTS = [
    "a@b.c_d@e.f", "+1 (2", "12", "3.4", ".", "255", "1", " ", "-", "+", "@", "x.y", "é", "4111111111111111", "token", "=", "'",
    ": ", "abcdef0123456789abcdef01", "AKIA", "ABCDEFGHIJKLMNOP", "api_key", "secret", "f", "0", "(743) 555-3824", "٣", "Key",
]


def plain_matches(text, rules):
    found = []
    for order, (kind, pattern, keep) in enumerate(rules):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if keep(m)]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def digits(m):
    return re.sub(r"\D", "", m[0])


def test_personal_data_equals_plain_expressions():
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    for text in scrambled(FRAGMENTS, 20_000, 20, 3):
        assert [s for s in personal_data.find_spans(text) if s[2] not in ("iban", "login")] == plain_matches(text, rules), text


def test_personal_data_beyond_patterns():
    # An account number from public documentation, and an invented login.
    text = "IBAN: GB82 WEST 1234 5698 7654 32, see https://me:pw@host.example/x"
    spans = personal_data.find_spans(text)
    assert [k for _, _, k in spans if k in ("iban", "login")] == ["iban", "login"]
    assert personal_data.mask_spans(text, spans) == "IBAN: [iban], see [login]/x"


def test_very_long_numbers():
    zeros = "0" * 100_000
    assert personal_data.find_spans(f"1.2.3.{zeros}7") == [(0, 100_007, "ip")]
    assert personal_data.find_spans(f"1.2.3.7{zeros}") == []


def test_mask_keeps_rows_and_columns(odd_docs, no_docs):
    masked = personal_data.mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns
    assert sorted(map(str, masked.collect())) == sorted(map(str, odd_docs.collect()))
    assert personal_data.mask_personal_data(no_docs).count() == 0
    assert {len(r.found) for r in personal_data.find_personal_data(odd_docs).collect()} == {0}


def test_secrets_equal_plain_expressions():
    rules = [
        ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    texts = scrambled(FRAGMENTS, 20_000, 20, 4)
    for text, found in zip(texts, secret_scan.SecretFinder().find(texts)):
        assert [s for s in found if s[2] in ("assign", "access", "hex")] == plain_matches(text, rules), text


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("abcd", ("and", ["abc", "bcd"])),
        ("abc|abd", ("or", ["abc", "abd"])),
        ("ab[0-9]+", None),
        ("xABCx?[0-9]*def", ("and", [("or", [("and", ["xab", "abc"]), ("and", ["xab", "abc", "bcx"])]), "def"])),
        ("(abc)?", None),
    ],
)
def test_trigram_queries(pattern, query):
    assert secret_scan.trigram_query(pattern) == query


def test_secrets_of_odd_documents(odd_docs, no_docs):
    assert secret_scan.find_secrets(odd_docs).count() == odd_docs.count()
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_licenses(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(
        [
            (1, "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose follows here."),
            (2, "RELEASED under the  MIT license! This work is licensed under the GNU General Public License, version 3."),
            (3, "The driver held a license to operate heavy machinery under the old rules."),
        ],
        "doc_id long, text string",
    )
    assert {(r.doc_id, r.licence, r.dice) for r in licenses.find_licenses(docs).collect()} == {
        (1, "Apache-2.0", 1.0), (2, "MIT", 1.0), (2, "GPL-3.0", 1.0),
    }
    assert licenses.find_licenses(odd_docs).count() == licenses.find_licenses(no_docs).count() == 0


def test_wrapped_licenses(spark):
    permission = textwrap.wrap(licenses.SENTENCES["MIT"][0], 72)
    docs = spark.createDataFrame(
        [
            (1, "\n".join(["MIT License", "", "Copyright (c) 2020 A. Author", "", *permission, "", "And so on."])),
            (2, "\n".join(["/*", *[f" * {line}" for line in permission], " */", "int main() { return 0; }"])),
            (3, "Some prose. Licensed under the Apache\nLicense, Version 2.0. More prose\nfollows here."),
            (3, "Some prose. Licensed under the Apache\nLicense, Version 2.0. More prose\nfollows here."),
        ],
        "doc_id long, text string",
    )
    assert {tuple(r) for r in licenses.find_licenses(docs).collect()} == {(1, "MIT", 1.0, 1), (2, "MIT", 1.0, 1), (3, "Apache-2.0", 1.0, 2)}


def test_whole_licenses(spark):
    rows = []
    for licence in licenses.NAMES:
        text = (licenses.TEXTS / f"{licence}.txt").read_text(encoding="utf-8")
        comment = "\n".join(f" * {line}" for line in text.split("\n"))
        rows += [(licence, f"Copyright (c) 2020 A. Author\n\n{text}"), (licence, f"/*\n{comment}\n */\n" + "call(a, b);\n" * 2000)]
        rows += [(licence, " ".join(text.split()))]
    docs = spark.createDataFrame([(f"{i} {licence}", text) for i, (licence, text) in enumerate(rows)], "doc_id string, text string")
    found = sorted((r.doc_id, r.licence, r.dice) for r in licenses.find_licenses(docs).collect())
    assert found == sorted((f"{i} {licence}", licence, 1.0) for i, (licence, _) in enumerate(rows))


GNU = """
# This {0} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {1} as published by
# the Free Software Foundation; either version {2} of the License, or
# (at your option) any later version.
#
# This {0} is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {1} for more details.
#
# You should have received a copy of the GNU {1}
# along with this {0}.  If not, see <https://www.gnu.org/licenses/>.
"""


def test_standard_notices(spark):
    notices = {
        "GPL-2.0": GNU.format("program", "General Public License", "2"),
        "GPL-3.0": GNU.format("program", "General Public License", "3"),
        "LGPL-2.1": GNU.format("library", "Lesser General Public License", "2.1"),
        "LGPL-3.0": GNU.format("library", "Lesser General Public License", "3"),
        "AGPL-3.0": GNU.format("program", "Affero General Public License", "3"),
        "Apache-2.0": '// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this file except in compliance with the License.',
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at http://mozilla.org/MPL/2.0/. */",
        "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt or copy at\n// http://www.boost.org/LICENSE_1_0.txt)",
        "CC-BY-4.0": "This work is licensed under a Creative Commons\nAttribution 4.0 International License.",
        "BSD-2-Clause": "# SPDX-License-Identifier: BSD-2-Clause",
    }
    docs = spark.createDataFrame(list(notices.items()), "doc_id string, text string")
    assert sorted((r.doc_id, r.licence) for r in licenses.find_licenses(docs).collect()) == sorted((k, k) for k in notices)


def test_passages_like_a_template_hold_a_telling_word():
    templates = [["a b", "b c", "c d", "d e"], ["x y"], ["license under", "under the", "the mit"]]
    words = set(licenses.telling_words(templates, 2 / 3))
    for pairs in templates:
        without = [p for p in pairs if words.isdisjoint(p.split())]
        assert len(without) < 2 / 3 * len(pairs)


def test_rules_with_other_letters_equal_plain_expressions():
    # Made-up rules and texts: letters beyond ASCII, and letters that match others when case is ignored.
    patterns = ["contraseña=[0-9]+", "密码[:=][0-9]+", "(?i:token)=[0-9]", "(?i)CLAVÉ[0-9]", "(?ai:kiss)[0-9]", "(?i:x(?a:key))[0-9]", "[éè]té[0-9]"]
    pieces = ["contraseña", "CONTRASEÑA", "密码", "to\u212aen", "TOKEN", "clavé", "Clavé", "CLAVE\u0301", "KISS", "ki\u017fs", "xkey", "X\u212aey", "été", "Été", "=", ":", "1", "23"]
    texts = scrambled(pieces, 3000, 8, 7)
    finder = secret_scan.SecretFinder(tuple(secret_scan.Rule(p, p) for p in patterns))
    expected = [sorted((*m.span(), p) for p in patterns for m in re.finditer(p, text)) for text in texts]
    assert [sorted(found) for found in finder.find(texts)] == expected
    assert {kind for found in expected for _, _, kind in found} == set(patterns)


def test_repeated_token_beginnings_are_read_once():
    assert secret_scan.SecretFinder().find(["eyJ" * 400_000]) == [[]]
