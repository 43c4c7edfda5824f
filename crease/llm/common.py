"""Helpers shared by the text operators: worker state, stored tables, word and shingle hashes.

Words are maximal runs of bytes other than space and ``\\t``-``\\r``. They are
hashed without a loop per word: a running sum of ``byte * BASE**position``
gives the polynomial hash of every word as a difference of two sums.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.runtime import fresh_path

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 21
PIECE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1B54A32D192ED03)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def worker_state(name: str, make: Callable):
    """One object per worker process, kept from task to task."""
    held = sys.modules.setdefault("_crease_worker_state", types.ModuleType("_crease_worker_state"))
    if not hasattr(held, name):
        setattr(held, name, make())
    return getattr(held, name)


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """``df`` written below the shared folder and read back, which cuts its lineage.

    Parquet looks at the size of a page every hundred rows. With ``large_rows``
    it looks after each, as a page is compressed and read in one buffer.
    """
    path = fresh_path(df.sparkSession, name)
    writer = df.write.option("parquet.page.size.row.check.min", 1).option("parquet.page.size.row.check.max", 1) if large_rows else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores at its end until no column in ``taken`` has it."""
    while name.lower() in {other.lower() for other in taken}:
        name += "_"
    return name


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows holding about ``limit`` bytes of text; a longer text comes alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    tables = worker_state("powers", dict)
    if len(tables.get("up", ())) < n:
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            run = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
            run[0] = 1
            tables[key] = np.multiply.accumulate(run)
    return tables["up"], tables["down"]


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts' bytes, A-Z in lower case, in pieces cut between words.

    Yields each piece's place among all bytes, its bytes, and where texts
    start in it, so that work on a text of any length holds one piece at a time.
    """
    offsets, data = text_bytes(texts)
    at = 0
    while at < len(data):
        stop = min(len(data), at + PIECE_BYTES)
        if stop < len(data):
            near = np.flatnonzero(_IS_SPACE[data[at:stop]])
            if len(near):
                stop = at + int(near[-1]) + 1
            else:  # one word, or texts without a space, as long as a piece
                end = int(offsets[np.searchsorted(offsets, stop)])
                gap = np.flatnonzero(_IS_SPACE[data[stop:end]])
                stop = stop + int(gap[0]) if len(gap) else end
        yield at, data[at:stop], offsets[(offsets >= at) & (offsets < stop)] - at
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the texts, and their UTF-8 bytes with A-Z in lower case; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], _LOWER[data]


def word_edges(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the first and of the last byte of each word; ``texts`` are the starts of texts."""
    word = ~_IS_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[texts] = word[texts]
    inner = texts[texts > 0]
    last[inner - 1] = word[inner - 1]
    return first, last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, A-Z in lower case, and the offsets of each text's words."""
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at, data, inside in text_pieces(texts):
        first, last = word_edges(data, inside)
        starts = np.flatnonzero(first)
        hashes.append(span_hashes(data, starts, np.flatnonzero(last) + 1))
        places.append(starts + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), text_bytes(texts)[0])


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words count as one shingle, no words as none."""
    if not len(words):
        return words
    short = len(words) < size
    n = 1 if short else len(words) - size + 1
    h = np.full(n, len(words) if short else 0, np.uint64)
    for k in range(min(size, len(words))):
        h = h * _STEP + words[k : k + n]
    return mix(h)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    words, offsets = word_hashes(texts)
    for a, b in zip(offsets[:-1], offsets[1:]):
        yield np.unique(shingle_hashes(words[a:b], size))
