"""Byte-pair encoding by speculation: guess the tokens of a word, prove the guess, merge only where it fails.

A word's tokens are guessed by taking the longest vocabulary entry from the left.
The guess is the true encoding exactly when every two neighbouring tokens are
compatible, that is, when merging the text of the two alone gives these two
tokens again.  Compatibility depends on the pair only, so it is worked out once
per pair and tested for all words of a chunk in one vector operation.  Words
that fail are encoded by applying the merge rules in order of rank.
"""

from __future__ import annotations

import heapq
import json
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from .arrow import CHUNK_CHARS, map_texts

END = "</w>"
# Entries kept in a task before a cache starts afresh.
MAX_WORDS = 400_000
MAX_PAIRS = 300_000
# Longest word, in symbols, whose merges are searched in a plain list.
SHORT = 60
NO_RULE = (1 << 62, -1)


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for 256 upwards.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes and decodes texts with a lower-casing, byte-level BPE vocabulary that marks word ends."""

    def __init__(self, definition: str, max_words: int = MAX_WORDS):
        self.max_words = max_words
        spec = json.loads(definition)
        model = spec["model"]
        if model.get("type") != "BPE" or model.get("end_of_word_suffix") != END or model.get("byte_fallback"):
            raise ValueError("expected a byte-level BPE vocabulary with word ends")
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.vocab | self.special).items()}
        # Length of the longest entry that starts with these two symbols.
        self.reach: dict[str, int] = {}
        for token in self.vocab:
            length = len(token.removesuffix(END))
            self.reach[token[:2]] = max(length, self.reach.get(token[:2], 1))
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.bytes_to_symbols = {b: s for b, s in byte_symbols().items()}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.compatible: dict[int, bool] = {}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words(t) for t in texts]
        if len(self.words) > self.max_words:
            self.older, self.words = self.words, {}
        wanted = set().union(*split) - self.words.keys()
        # Words still in use outlive the cache they were learnt in.
        self.words |= {w: self.older[w] for w in wanted & self.older.keys()}
        self._learn(wanted - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for: the vocabulary's entries, separated by blanks."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _words(self, text: str) -> list[str]:
        if self.special and "<" in text:
            parts = self.splitter.split(text)
        else:
            parts = [text]
        words: list[str] = []
        for part in parts:
            if part in self.special:
                words.append(part)
            else:
                # Each character is lower-cased by itself, so sigma has one small form.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words += self.word.findall(plain)
        return words

    def _learn(self, words: set[str]) -> None:
        """Add the encodings of new words: guess, test all neighbouring tokens at once, merge the rest."""
        for word in words & self.special.keys():
            self.words[word] = np.array([self.special[word]], "<u4").tobytes()
        fresh = [w for w in words if w not in self.special]
        if not fresh:
            return
        symbols = ["".join(map(self.bytes_to_symbols.__getitem__, w.encode())) for w in fresh]
        guesses = [self._longest_match(s) for s in symbols]
        lengths = np.array(list(map(len, guesses)))
        tokens = np.fromiter((t for g in guesses for t in g), np.int64, lengths.sum())
        first = np.cumsum(lengths) - lengths
        # A token is paired with its successor; the last one of a word with itself, as -1, to test it alone.
        follows = np.append(tokens[1:], -1)
        follows[first + lengths - 1] = -1
        alone = np.zeros(len(tokens), bool)
        alone[first[lengths == 1]] = True
        tested = alone | (follows >= 0)
        good = np.ones(len(tokens), bool)
        good[tested] = self._are_compatible(tokens[tested], follows[tested])
        holds = np.logical_and.reduceat(good, first)
        for word, text, guess, right in zip(fresh, symbols, guesses, holds.tolist()):
            ids = guess if right else self.merge([*text[:-1], text[-1] + END])
            self.words[word] = np.array(ids, "<u4").tobytes()

    def _longest_match(self, text: str) -> list[int]:
        vocab, found, at, end = self.vocab, [], 0, len(text)
        while at < end:
            stop = at + self.reach.get(text[at : at + 2], 1)
            if stop >= end:
                token = vocab.get(text[at:] + END)
                if token is not None:
                    found.append(token)
                    break
                # The last symbol belongs to a token that ends the word.
                stop = end - 1
            while (token := vocab.get(text[at:stop])) is None:
                stop -= 1
            found.append(token)
            at = stop
        return found

    def _are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes, where = np.unique((left << 32) | (right + 1), return_inverse=True)
        if len(self.compatible) > MAX_PAIRS:
            self.compatible.clear()
        known = self.compatible
        for code in codes.tolist():
            if code not in known:
                pair = [code >> 32] + ([(code & 0xFFFFFFFF) - 1] if code & 0xFFFFFFFF else [])
                known[code] = self.merge(self._symbols(pair)) == pair
        return np.fromiter(map(known.__getitem__, codes.tolist()), bool, len(codes))[where]

    def _symbols(self, tokens: list[int]) -> list[str]:
        text = "".join(self.names[t] for t in tokens)
        if text.endswith(END):
            text = text[: -len(END)]
            return [*text[:-1], text[-1] + END]
        return list(text)

    def merge(self, symbols: list[str]) -> list[int]:
        """Apply the merge rules to a word: lowest rank first, leftmost among equals."""
        ids = [self.vocab[s] for s in symbols]
        return self._merge_short(ids) if len(ids) <= SHORT else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        rule = self.merges.get
        rules = [rule(pair, NO_RULE) for pair in zip(ids, ids[1:])]
        while rules and (best := min(rules)) is not NO_RULE:
            i = rules.index(best)
            ids[i : i + 2] = [best[1]]
            del rules[i]
            if i < len(rules):
                rules[i] = rule((ids[i], ids[i + 1]), NO_RULE)
            if i:
                rules[i - 1] = rule((ids[i - 1], ids[i]), NO_RULE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of offers, in time that grows little faster than the word."""
        rules, n = self.merges, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*rule, i) for i in range(n - 1) if (rule := rules.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, merged, i = heapq.heappop(queue)
            j = after[i]
            # Skip offers that an earlier merge has changed.
            if j >= n or rules.get((ids[i], ids[j]), NO_RULE)[0] != rank:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (rule := rules.get((ids[k], ids[after[k]]))):
                    heapq.heappush(queue, (*rule, k))
        return [t for t in ids if t >= 0]


def encode_texts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    max_words: int = MAX_WORDS, chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Encode every text and decode it again: ``(id, n_tokens, ids, decoded)``, one row per document.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers; ``decoded``
    is the text these ids give.  ``tokenizer_file`` is a local or shared path that the
    session can read; its content (some megabytes) travels with the job.  A NULL or
    empty text has no tokens and decodes to an empty text.  Repeated rows are encoded
    each; the names of special tokens inside a text become these tokens.

    A task remembers the tokens of up to twice ``max_words`` words and handles ``chunk_chars``
    characters at a time.  Less of both takes less memory and more time, with the same result.
    """
    definition = _read_text(docs.sparkSession, tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def prepare():
        encoder = WordEncoder(shared.value, max_words)
        return lambda texts: ((len(ids) // 4, ids, encoder.decode(ids)) for ids in encoder.encode_batch(texts))

    return map_texts(docs, id_col, text_col, "n_tokens long, ids binary, decoded string", prepare, chunk_chars=chunk_chars)


def _read_text(spark: SparkSession, path: str) -> str:
    """A small text file, from the machine that starts the job or from any storage Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()
