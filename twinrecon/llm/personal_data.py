"""Personal data in text: find anchors with one automaton, then expand each to the bounds of its entity.

An Aho-Corasick automaton reports every at-sign, digit, scheme and account cue of
a text in one pass.  From each anchor a small parser reads as far as the entity's
characters go, and validates what it read: octets of an address, check digits of a
card or account number, the number of digits of a phone number.  Text without
anchors is never looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._compat import quote
from .arrow import map_texts, prepare_workers

# In the order in which kinds are listed where spans start together.
KINDS = ("email", "ip", "card", "phone", "iban", "login")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Everything an IP address, a card or a phone number may hold.
NUMBER_REGION = re.compile(r"[0-9 .()+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]{4}){2,7}(?: ?[A-Za-z0-9]{1,3})?\b")
# Letters and marks between the cue and the account number.
IBAN_GAP = re.compile(r"[\s:#=.-]*")
USER_INFO = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")

Span = tuple[int, int, str]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "number")
    found.add_word("@", "email")
    found.add_word("://", "login")
    for cue in ("IBAN", "Iban", "iban"):
        found.add_word(cue, "iban")
    found.make_automaton()
    return found


ANCHORS = _automaton()


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban_checks(text: str) -> bool:
    """Whether an account number's two check digits fit the rest (remainder 1 by 97)."""
    plain = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    for m in IP.finditer(text, start, end):
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield m.start(), m.end(), "ip"
    for m in CARD.finditer(text, start, end):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield m.start(), m.end(), "card"
    for m in PHONE.finditer(text, start, end):
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            yield m.start(), m.end(), "phone"


def find_spans(text: str) -> list[Span]:
    """All personal data of a text as ``(start, end, kind)`` in code points, by start and then kind."""
    spans: list[Span] = []
    numbers_end = email_end = 0
    for last, anchor in ANCHORS.iter(text):
        if anchor == "number":
            if last >= numbers_end:
                start = last - 1 if last > numbers_end and text[last - 1] == "+" else last
                numbers_end = NUMBER_REGION.match(text, last).end()
                spans += _numbers(text, start, numbers_end)
        elif anchor == "email":
            start = last
            while start > email_end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                email_end = m.end()
                spans.append((start, email_end, "email"))
        elif anchor == "login":
            if m := USER_INFO.match(text, last + 1):
                start = last - 2
                while start and text[start - 1].isascii() and text[start - 1].isalpha():
                    start -= 1
                spans.append((start, m.end(), "login"))
        elif (m := IBAN.match(text, IBAN_GAP.match(text, last + 1).end())) and iban_checks(m.group()):
            spans.append((m.start(), m.end(), "iban"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done, i = [], 0, 0
    while i < len(spans):
        start, end, kind = spans[i]
        i += 1
        while i < len(spans) and spans[i][0] < end:
            end = max(end, spans[i][1])
            i += 1
        parts += [text[done:start], f"[{kind}]"]
        done = end
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, found)``: per document an array of ``(start, end, kind)``, ordered by start, then kind.

    Offsets count code points, with the end exclusive.  Texts are read whole, however
    long; a NULL or empty text has an empty array, and repeated rows are answered each.
    Kinds: email and IP addresses, payment cards, phone numbers, international account
    numbers after their cue, and addresses of the form ``scheme://user:password@host``.
    """
    return map_texts(
        docs,
        id_col,
        text_col,
        "found array<struct<start: int, end: int, kind: string>>",
        lambda: lambda texts: (([{"start": s, "end": e, "kind": k} for s, e, k in find_spans(t)],) for t in texts),
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` replaced by ``[kind]``.

    A NULL text stays NULL and a text without findings stays as it is.
    """

    prepare_workers(docs.sparkSession)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None or not (found := find_spans(t)) else mask_spans(t, found))

    return docs.withColumns({text_col: masked(F.col(quote(text_col)))})
