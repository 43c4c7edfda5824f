"""Minimal perfect hashing: a number from 0 to n - 1 for each of n known keys.

Every level hashes the keys that are left into a bit array of one and a half
bits a key. A key alone in its place keeps it; the others go on to the next
level. The number of a key is the count of kept places before its own, so the
numbers have no gaps, and the function takes about five bits a key.

A function is a plain tuple of arrays, which workers can read without this package.
"""

from __future__ import annotations

import numpy as np

from crease.llm.common import mix

_LEVEL = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(_LEVEL * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A function that numbers the distinct 64-bit ``keys``: bits of each level, all bits, and bits set before each word."""
    rest, levels = keys.astype(np.uint64), []
    while len(rest):
        size = -(-(3 * len(rest) // 2 + 1) // 64) * 64
        places = _places(rest, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(alone)
        rest = rest[~alone[places]]
    words = np.packbits(np.concatenate([np.zeros(0, bool), *levels]), bitorder="little").view(np.uint64)
    return [len(x) for x in levels], words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])


def numbers(function: tuple[list[int], np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key; a key that was not known gets any number, or -1."""
    sizes, words, before = function
    found = np.full(len(keys), -1, np.int64)
    rest, keys, start = np.arange(len(keys)), keys.astype(np.uint64), 0
    for level, size in enumerate(sizes):
        places = _places(keys[rest], level, size) + start
        word, bit = words[places >> 6], (places & 63).astype(np.uint64)
        held = (word >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        found[rest[held]] = (before[places >> 6] + below)[held]
        rest, start = rest[~held], start + size
    return found
