"""Simple-8b: a varying count of integers in each 64-bit word.

The top four bits of a word select how many values it holds and how wide they
are; the other 60 bits hold the values, the first lowest. Values are coded in
blocks of ``BLOCK`` that each start a new word, so the word counts of the
blocks give random access, and blocks are coded and decoded side by side. A
value of 2**60 or more takes a word with the escape selector and follows in a
list of its own.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
ESCAPE = 15

#: Values in a word and bits of each, by selector; the last packs nothing and marks an escaped value.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 64])

_PAD = int(COUNTS.max())


def _widest(width: np.ndarray, count: int) -> np.ndarray:
    """The largest width among each value and the ``count - 1`` that follow it."""
    span, run = 1, width
    while span * 2 <= count:
        run = np.maximum(run[:, :-span], run[:, span:])
        span *= 2
    if span < count:
        run = np.maximum(run[:, : run.shape[1] - (count - span)], run[:, count - span :])
    return run[:, :BLOCK]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, the number of words of each block, and the escaped values."""
    values = np.ascontiguousarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK + _PAD), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[: len(values)] = values
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    width = np.searchsorted(np.uint64(1) << np.arange(60, dtype=np.uint64), padded, side="right").astype(np.uint8)
    width[padded >= np.uint64(1 << 60)] = 64
    choice = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    for selector in range(13, -1, -1):
        choice[_widest(width, int(COUNTS[selector])) <= BITS[selector]] = selector
    sizes = np.full(blocks, BLOCK)
    if blocks:
        sizes[-1] = len(values) - (blocks - 1) * BLOCK
    starts = np.zeros((blocks, BLOCK), bool)
    live, at = np.arange(blocks), np.zeros(blocks, np.int64)
    while len(live):
        starts[live, at] = True
        at = at + COUNTS[choice[live, at]]
        go = at < sizes[live]
        live, at = live[go], at[go]
    row, col = np.nonzero(starts)
    selectors = choice[row, col]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors[selectors != ESCAPE]):
        of = np.flatnonzero(selectors == selector)
        for k in range(int(COUNTS[selector])):
            words[of] |= padded[row[of], col[of] + k] << np.uint64(k * BITS[selector])
    return words, starts.sum(axis=1), padded[row, col][selectors == ESCAPE]


def decode(words: np.ndarray, block_words: np.ndarray, escapes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` values that ``encode`` packed."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    ends = np.cumsum(block_words)
    before = np.concatenate([[0], np.cumsum(counts)])
    block = np.repeat(np.arange(len(block_words)), block_words)
    at = before[:-1] - before[ends - block_words][block] + block * BLOCK
    out = np.zeros(len(block_words) * BLOCK + _PAD, np.uint64)
    # A block's last word may hold more slots than values; the next block then writes over them.
    room = np.minimum(counts, (block + 1) * BLOCK - at)
    for selector in np.unique(selectors):
        of = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            out[at[of]] = escapes
            continue
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(int(COUNTS[selector])):
            inside = of[room[of] > k]
            out[at[inside] + k] = (words[inside] >> np.uint64(k * BITS[selector])) & mask
    return out[:size]
