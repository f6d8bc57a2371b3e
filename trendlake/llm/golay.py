"""The binary Golay code of length 23 as a fuzzy hash.

Every 23-bit word lies within 3 bits of exactly one of the 4,096 codewords. Words that are
3 bits away from theirs are also given the five codewords at 4 bits. Any two words that
differ in at most 2 bits then share at least one codeword.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
GENERATOR = 0b101011100011


def remainder(words: np.ndarray) -> np.ndarray:
    """What is left of each word (as a polynomial over two elements) after dividing by the generator."""
    left = words.astype(np.uint32)
    for bit in range(LENGTH - 1, 10, -1):
        left ^= ((left >> np.uint32(bit)) & np.uint32(1)) * np.uint32(GENERATOR << (bit - 11))
    return left


def _patterns(weight: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(LENGTH), weight)] or [0], np.uint32)


def _error_tables() -> np.ndarray:
    """By remainder: the error pattern to the nearest codeword, then up to five patterns of 4 bits (else the first again)."""
    table = np.zeros((2048, 6), np.uint32)
    for weight in range(4):
        errors = _patterns(weight)
        table[remainder(errors)] = errors[:, None]
    errors = _patterns(4)
    left = remainder(errors)
    far = np.bitwise_count(table[left, 0]) == 3
    order = np.argsort(left[far], kind="stable")
    table[left[far][order], np.tile(np.arange(1, 6), far.sum() // 5)] = errors[far][order]
    return table


ERRORS = _error_tables()


def codeword_indexes(words: np.ndarray) -> np.ndarray:
    """Six 12-bit codeword indexes per word; where a word has only one, it is repeated."""
    return (words.astype(np.uint32)[:, None] ^ ERRORS[remainder(words)]) >> np.uint32(11)
