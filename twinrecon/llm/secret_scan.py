"""Secrets in text: a trigram index picks the documents that a rule can match at all.

Every rule is a regular expression.  From its parse tree a Boolean query over
trigrams is derived: whatever the rule matches must hold these trigrams.  Each
Spark task indexes the documents it reads (trigram to the documents that have
it, for the trigrams that some rule asks for), answers each query by intersecting and
uniting these lists, and runs the expression on the candidates only.  A rule
without mandatory trigrams runs on every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import product
from re import _constants as node
from re import _parser as parser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from .arrow import map_texts


class Rule(NamedTuple):
    """A kind of secret: its expression, and what a match must fulfil besides."""

    kind: str
    pattern: str
    keep: Callable[[re.Match], bool] = bool


# In the order in which kinds are listed where spans start together.  Letters stand for
# ASCII letters; runs of hexadecimal digits and of token characters are matched from their start, so that
# long ones are read once.
RULES = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        lambda m: len(m[2]) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+"),
)

# A query is None (anything may match), a trigram, or ("and" | "or", [queries]).
Query = None | str | tuple[str, list]
# More alternatives than this for a stretch of text count as unknown text.
MAX_ALTERNATIVES = 64


def _all_of(parts: list[Query]) -> Query:
    parts = [p for p in parts if p is not None]
    return ("and", parts) if len(parts) > 1 else parts[0] if parts else None


def _any_of(parts: list[Query]) -> Query:
    return None if not parts or None in parts else ("or", parts) if len(parts) > 1 else parts[0]


def _of_texts(texts: set[str]) -> Query:
    """What holds for a match that contains one of these texts.

    Trigrams are three bytes of UTF-8, written as one character each.
    """
    units = [t.encode("utf-8", "surrogatepass").decode("latin-1") for t in sorted(texts)]
    return _any_of([_all_of([t[i : i + 3] for i in range(len(t) - 2)]) for t in units])


def _inner_flags(flags: int, added: int, removed: int) -> int:
    """The flags inside a group that sets some of its own; ASCII and Unicode matching exclude each other."""
    if added & (re.ASCII | re.UNICODE):
        flags &= ~(re.ASCII | re.UNICODE)
    return (flags | added) & ~removed


def _character(code: int, flags: int) -> set[str] | None:
    """The character as the index holds it, with ASCII letters in lower case.

    None where case is ignored beyond ASCII and the letter has forms there: k also matches the Kelvin sign.
    """
    character = chr(code)
    if flags & re.IGNORECASE and not flags & re.ASCII:
        if character.lower() in "iks" or not character.isascii() and character.lower() + character.upper() != 2 * character:
            return None
    return {character.lower() if character.isascii() else character}


def _exact(op, arg, flags: int) -> set[str] | None:
    """All texts a part of an expression can match, as the index holds them, where they are few."""
    if op is node.LITERAL:
        return _character(arg, flags)
    if op is node.IN and all(o is node.LITERAL for o, _ in arg) and len(arg) <= 8:
        found = [_character(a, flags) for _, a in arg]
        return None if None in found else set().union(*found)
    if op is node.SUBPATTERN:
        return _sequence(arg[-1], _inner_flags(flags, arg[1], arg[2]))[0]
    if op is node.BRANCH:
        found = [_sequence(part, flags)[0] for part in arg[1]]
        return None if None in found else set().union(*found)
    if op in (node.MAX_REPEAT, node.MIN_REPEAT, node.POSSESSIVE_REPEAT) and arg[1] == 1:
        found = _sequence(arg[2], flags)[0]
        return found and found | ({""} if arg[0] == 0 else set())
    if op in (node.AT, node.ASSERT, node.ASSERT_NOT):
        return {""}
    return None


def _required(op, arg, flags: int) -> Query:
    """The query of a part whose texts are too many to list."""
    if op is node.SUBPATTERN:
        return _sequence(arg[-1], _inner_flags(flags, arg[1], arg[2]))[1]
    if op is node.BRANCH:
        return _any_of([_sequence(part, flags)[1] for part in arg[1]])
    if op in (node.MAX_REPEAT, node.MIN_REPEAT, node.POSSESSIVE_REPEAT) and arg[0] > 0:
        return _sequence(arg[2], flags)[1]
    return None


def _sequence(items, flags: int) -> tuple[set[str] | None, Query]:
    """For parts in a row: all their texts where these are few, and the query that any match fulfils."""
    stretch, parts, whole = {""}, [], True
    for op, arg in items:
        texts = _exact(op, arg, flags)
        if texts is not None and len(texts) * len(stretch) <= MAX_ALTERNATIVES:
            stretch = {a + b for a, b in product(stretch, texts)}
            continue
        parts += [_of_texts(stretch), _of_texts(texts) if texts else _required(op, arg, flags)]
        stretch, whole = {""}, False
    return (stretch if whole else None), _all_of([*parts, _of_texts(stretch)])


def trigram_query(pattern: str) -> Query:
    """The Boolean trigram query, in lower case, that every text matching ``pattern`` fulfils."""
    parsed = parser.parse(pattern)
    return _sequence(parsed, parsed.state.flags)[1]


def _trigrams(query: Query) -> set[str]:
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(_trigrams, query[1]))


class SecretFinder:
    """Answers all rules for lists of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(r, re.compile(r.pattern), trigram_query(r.pattern)) for r in rules]
        self.order = {r.kind: i for i, r in enumerate(rules)}
        wanted = sorted(set().union(*(_trigrams(q) for _, _, q in self.rules)))
        self.codes = {t: int.from_bytes(t.encode("latin-1"), "big") for t in wanted}
        self.is_wanted = np.zeros(1 << 24, bool)
        self.is_wanted[list(self.codes.values())] = True

    def index(self, texts: list[str]) -> dict[int, np.ndarray]:
        """For each wanted trigram, the numbers of the texts that hold it, ascending."""
        lowered = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        # Two zero bytes keep trigrams from spanning two texts.
        data = np.frombuffer(b"\0\0".join([*lowered, b""]), np.uint8)
        codes = data[:-2].astype(np.int32) << 16
        codes |= data[1:-1].astype(np.int32) << 8
        codes |= data[2:]
        at = np.flatnonzero(self.is_wanted[codes])
        owner = np.searchsorted(np.cumsum([len(t) + 2 for t in lowered]), at, side="right")
        pairs = np.unique(codes[at].astype(np.int64) << 32 | owner)
        found, first = np.unique(pairs >> 32, return_index=True)
        return dict(zip(found.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:])))

    def candidates(self, query: Query, postings: dict[int, np.ndarray]) -> np.ndarray:
        """Numbers of the texts that fulfil the query."""
        if isinstance(query, str):
            return postings.get(self.codes[query], np.empty(0, np.int64))
        lists = [self.candidates(q, postings) for q in query[1]]
        joined = lists[0]
        for other in lists[1:]:
            joined = (np.intersect1d if query[0] == "and" else np.union1d)(joined, other)
        return joined

    def find(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """Per text, its secrets as ``(start, end, kind)`` in code points, by start and then rule."""
        found: list[list] = [[] for _ in texts]
        postings = self.index(texts) if texts else {}
        for rule, expression, query in self.rules:
            chosen = range(len(texts)) if query is None else self.candidates(query, postings).tolist()
            for i in chosen:
                found[i] += [(*m.span(), rule.kind) for m in expression.finditer(texts[i]) if rule.keep(m)]
        for spans in found:
            spans.sort(key=lambda s: (s[0], self.order[s[2]]))
        return found


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``(id, found)``: per document an array of ``(start, end, kind)``, ordered by start, then rule.

    Offsets count code points, with the end exclusive; matches of one rule do not
    overlap.  Texts are read whole, however long; a NULL or empty text has an empty
    array, and repeated rows are answered each.
    """

    def prepare():
        finder = SecretFinder(rules)
        return lambda texts: (([{"start": s, "end": e, "kind": k} for s, e, k in spans],) for spans in finder.find(texts))

    return map_texts(docs, id_col, text_col, "found array<struct<start: int, end: int, kind: string>>", prepare)
