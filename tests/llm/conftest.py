"""A table of documents with the oddities that every operator must answer."""

from __future__ import annotations

import pytest

LONG = "lorem ipsum dolor sit amet " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns named like results."""
    rows = [
        (1, "The cat sat on the mat and looked at the dog.", "en", "a", 7, "x"),
        (1, "The cat sat on the mat and looked at the dog.", "en", "a", 7, "x"),
        (2, "", "en", "a", 7, "x"),
        (3, None, None, None, None, None),
        (None, "Le chat est sur le tapis avec le chien.", "fr", "b", 1, "y"),
        (4, LONG, "fr", "b", 1, "y"),
        (5, "ÀÉÎ ß 中文 \u0000 🙂", None, "c", 1, None),
        (6, " \t\n ", "en", None, 1, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, found string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
