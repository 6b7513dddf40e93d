"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FACTOR = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd factor, and their inverses, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, f in enumerate((FACTOR, pow(FACTOR, -1, 1 << 64))):
            row = np.full(max(n + 1, 1 << 20), f, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row, dtype=np.uint64)
    return _powers[0], _powers[1]


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
WORD_BYTES = np.where(BLANKS, np.uint64(0), BYTE_VALUES)


def hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts that lie one after another in ``data``: the hash of each word, where
    it starts, and how many words each text has."""
    inside = ~BLANKS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < starts[1:]]
    first[edges] = inside[edges]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, np.uint64), at, np.zeros(len(starts) - 1, np.int64)
    up, down = powers(len(data))
    sums = np.add.reduceat(WORD_BYTES[data] * up[: len(data)], at)
    return mix(sums * down[at]), at, np.diff(np.searchsorted(at, starts))


def windows(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` neighbouring words of a text, and the place of each first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(FACTOR) + words[k : k + len(total)]
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    at = np.flatnonzero(left[: len(total)] >= size)
    return mix(total[at]), at
