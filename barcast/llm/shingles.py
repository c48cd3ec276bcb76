"""Hashed word shingles of a text and their circulant MinHash signature (NumPy)."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, np.int8)
_SPACE[[32, 9, 10, 11, 12, 13]] = 1
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Powers of the base and of its inverse modulo 2^64, for texts of up to ``n`` bytes."""
    global _powers, _inverses
    size = max(1 << 16, 1 << int(n).bit_length())
    series = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        series.append(np.multiply.accumulate(steps))
    _powers, _inverses = series


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word: runs of bytes other than space and 0x09-0x0D, A-Z lower-cased."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) >= len(_powers):
        _grow(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers[: len(data)], out=sums[1:])
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(np.diff(space))
    starts, ends = edges[0::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * _inverses[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``words`` words. A shorter text is one
    shingle, a text without words has none."""
    h = word_hashes(text)
    if not len(h):
        return h
    width = min(words, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total + h[i : len(h) - width + 1 + i])
    return np.unique(total)


def circulant_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates from two permutations of the 32-bit integers.

    The first places every shingle on a circle; the second ranks places. Coordinate
    k is the smallest rank after the circle is turned by k places.
    """
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(size, dtype=np.uint32)[:, None]
    signature = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(places), 512):
        ranks = places[None, i : i + 512] + turns
        ranks *= np.uint32(0x85EBCA6B)
        ranks ^= ranks >> np.uint32(15)
        ranks *= np.uint32(0xC2B2AE35)
        np.minimum(signature, ranks.min(axis=1), out=signature)
    return signature
