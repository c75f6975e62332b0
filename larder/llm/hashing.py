"""Hashes of any span of bytes in constant time, and of words and word runs, in numpy.

A prefix sum of byte values times growing powers of an odd number gives every
span's polynomial hash modulo 2**64; dividing by the power at the span's start
makes it independent of where the span lies.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 18
#: ASCII white space and NUL separate words; NUL also separates texts.
SEPARATES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BYTE_VALUES = np.random.default_rng(5).integers(1, 2 ** 63, 256, dtype=np.uint64)


@functools.cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2**64, for i below ``size``."""
    factors = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        factors.append(np.multiply.accumulate(steps))
    return factors[0], factors[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHashes:
    """Hashes of spans of one array of 64-bit values; bytes are given as ``BYTE_VALUES[data]``."""

    def __init__(self, values: np.ndarray):
        size = 1 << int(max(len(values) + 1, BLOCK_BYTES)).bit_length()
        self.power, self.inverse = powers(size)
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.power[:len(values)], out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` values."""
        n = max(0, len(self.prefix) - length)
        return mix((self.prefix[length:length + n] - self.prefix[:n]) * self.inverse[:n])


def blocks(texts: list[bytes], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together; a longer text is alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in a row, and each text's first word's index plus the total.

    Words are what ASCII white space separates; ``lower`` takes A-Z as a-z.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if lower:
        data = LOWER[data]
    inside = ~SEPARATES[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return SpanHashes(BYTE_VALUES[data]).of(starts, ends), np.searchsorted(starts, bounds)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for place in range(length):
        total = total * np.uint64(BASE) + words[place:place + n]
    return mix(total)
