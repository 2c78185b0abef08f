"""Hashes of words and word sequences, computed for whole texts at a time."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def spread(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Powers:
    """The powers of a factor modulo 2**64, as many as were ever asked for."""

    def __init__(self, factor: np.uint64 = FACTOR):
        self.factor, self.known = factor, np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            self.known = np.cumprod(np.concatenate(([np.uint64(1)], np.full(2 * n, self.factor))))
        return self.known[:n]


class SequenceHasher:
    """Hashes every run of ``words`` consecutive words of a text."""

    def __init__(self, words: int, word_bytes: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.words, self.word_bytes = words, word_bytes
        self.places = rng.integers(0, 1 << 63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers, self.inverses = Powers(), Powers(INVERSE)

    def word_hashes(self, data: bytes) -> np.ndarray:
        """One number per word; words are the longest runs of bytes that ``word_bytes`` marks."""
        codes = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], self.word_bytes[codes], [False]))))
        starts, ends = edges[::2], edges[1::2]
        # A word's hash is a polynomial in its bytes: the difference of two running sums, shifted to the word's start.
        sums = np.concatenate(([np.uint64(0)], np.cumsum((codes + np.uint64(1)) * self.powers.first(len(codes)))))
        return spread((sums[ends] - sums[starts]) * self.inverses.first(len(codes) + 1)[starts])

    def sequences(self, data: bytes) -> np.ndarray:
        """One number per run of words, in order; none for texts with fewer words."""
        words = self.word_hashes(data)
        runs = max(0, len(words) - self.words + 1)
        joined = np.zeros(runs, np.uint64)
        for place, factor in enumerate(self.places):
            joined += words[place : place + runs] * factor
        return spread(joined)
