"""Vectorised 64-bit hashes of words and of sliding windows.

A window's hash is the polynomial ``sum(value[j] * BASE**j)`` modulo 2**64, taken as the
difference of two prefix sums and scrambled at the end, so a window costs the same
whatever its length. Two different windows share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: Windows hashed at a time; bounds the working memory of long inputs.
STEP = 1 << 18
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
#: For a second, independent hash of the same bytes.
OTHER_VALUES = np.random.default_rng(8).integers(0, 2**64, 256, dtype=np.uint64)

_tables: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """``base**0 .. base**(size - 1)``, kept for the next call."""
    known = _tables.get(base)
    if known is None or len(known) < size:
        known = np.ones(1, np.uint64)
        while len(known) < size:
            known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
        _tables[base] = known
    return known[:size]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=sums[1:])
    return sums


def _shift_back(size: int) -> np.ndarray:
    return _powers(pow(BASE, -1, 2**64), size)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive values (64-bit)."""
    out = np.empty(max(0, len(values) - length + 1), np.uint64)
    for low in range(0, len(out), STEP):
        sums = _prefix_sums(values[low : low + STEP + length - 1])
        n = len(sums) - length
        out[low : low + n] = scramble((sums[length:] - sums[:n]) * _shift_back(n))
    return out


def range_sums(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and lengths to hashes of these ranges of ``values``, comparable between arrays."""
    sums, back = _prefix_sums(values), _shift_back(len(values) + 1)
    return lambda starts, lengths: (sums[starts + lengths] - sums[starts]) * back[starts]


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern_bytes, np.uint8)] = True
    return table


def split_words(text: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each maximal run of word bytes in ``text`` (bytes)."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = word_bytes[text]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + STEP, side="right")))
        sums = _prefix_sums(BYTE_VALUES[text[low : ends[j - 1]]])
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = (sums[b] - sums[a]) * _shift_back(int(a[-1]) + 1)[a]
        i = j
    return starts, ends, scramble(hashes)


def in_groups(sizes: list[int], limit: int):
    """Ranges ``(first, last + 1)`` of consecutive items of ``limit`` in total, or one larger item."""
    first = total = 0
    for i, size in enumerate(sizes):
        if i > first and total + size > limit:
            yield first, i
            first, total = i, 0
        total += size
    if len(sizes) > first:
        yield first, len(sizes)


def window_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base up to ``size``, and their inverses."""
    return _powers(BASE, size), _shift_back(size)
