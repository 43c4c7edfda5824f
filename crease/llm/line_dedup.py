"""Passages that documents have in common, deleted from all but the earliest.

A passage is a run of consecutive lines with enough words. Every line starts
one run that is just long enough and ends another; any longer passage is made
up of such runs. Each run is entered by its hash with the earliest document
that has it, and deleted from all later ones, wherever and however often they
hold it. So it does not matter which documents share the single lines, or
whether these are short or frequent.

There are never more than two runs to a line, whatever the number of documents
that share them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import span_hashes, stored
from crease.llm.lines import without_lines
from crease.sources.tables import read_table_file

BLOCK_WORDS = 50
_DOCUMENTS = 1024


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first place, that ascends in the second as well."""
    tops: list[int] = []
    top_at: list[int] = []
    before = []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(top_at[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(b)
            top_at.append(k)
        else:
            tops[pile], top_at[pile] = b, k
    run, k = [], top_at[-1] if top_at else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def align(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines in both documents, ascending in both, by patience diff."""
    aligned, open_ranges = [], [(0, len(later), 0, len(earlier))]
    while open_ranges:
        a, a_end, b, b_end = open_ranges.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once_a = {line for line, n in Counter(later[a:a_end]).items() if n == 1}
        once = {line for line, n in Counter(earlier[b:b_end]).items() if n == 1 and line in once_a}
        place = {earlier[k]: k for k in range(b, b_end) if earlier[k] in once}
        for x, y in _in_order([(k, place[later[k]]) for k in range(a, a_end) if later[k] in once]):
            # The line found starts the next range, whose common beginning then takes it in.
            open_ranges.append((a, x, b, y))
            a, b = x, y
        if once:
            open_ranges.append((a, a_end, b, b_end))
    return sorted(aligned)


def passage_runs(words: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of lines with ``least`` words that begin or end at each line.

    ``words`` counts the words of the lines of all documents, one after the
    other; ``sizes`` are the documents' numbers of lines. No run leaves its document.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    places = np.arange(len(words))
    last = np.repeat(np.cumsum(sizes), sizes)
    first = last - np.repeat(sizes, sizes)
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, side="right") - 1
    ahead, back = ends <= last, starts >= first
    # One number for each start and end, so that a run found from both sides counts once.
    runs = np.concatenate([places[ahead] * len(total) + ends[ahead], starts[back] * len(total) + places[back] + 1])
    return np.divmod(np.unique(runs), len(total))


def _run_finder(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCUMENTS):
                docs = batch.slice(at, _DOCUMENTS)
                sizes = np.asarray(pc.list_value_length(docs.column("hashes")), np.int64)
                lines = np.asarray(docs.column("hashes").flatten()).view(np.uint64)
                starts, ends = passage_runs(np.asarray(docs.column("words").flatten()), sizes, least)
                of = np.searchsorted(np.cumsum(sizes), starts, side="right")
                before = (np.cumsum(sizes) - sizes)[of]
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.column("doc_id").take(pa.array(of)),
                        docs.column("version").take(pa.array(of)),
                        pa.array(span_hashes(lines, starts, ends).view(np.int64)),
                        pa.array((starts - before).astype(np.int32)),
                        pa.array((ends - before).astype(np.int32)),
                    ],
                    names=["doc_id", "version", "run", "start", "end"],
                )

    return run


def repeated_runs(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, version, start, end)``: runs of lines that an earlier document has, in the text with the hash ``version``."""
    lines = F.split("text", "\n")
    hashed = docs.filter("text is not null and doc_id is not null").select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"[^ \t-\r]+"))).alias("words"),
    )
    runs = hashed.mapInArrow(_run_finder(block_words), "doc_id long, version long, run long, start int, end int")
    runs = stored(runs, "line-runs")
    first = runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last"))
    first = stored(first.filter("earlier != last").drop("last"), "line-run-firsts")
    return runs.join(first, "run").filter("doc_id != earlier").select("doc_id", "version", "start", "end")


def without_repeated_passages(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with common passages deleted, and the number of lines deleted as ``removed_lines``.

    The document with the smaller ``doc_id`` keeps a passage. A document whose
    lines are all deleted has an empty text. Null texts and rows with a null
    ``doc_id`` stay as they are; rows that repeat a ``doc_id`` count as one document.
    All columns are kept; if one is called ``removed_lines``, the new one gets
    underscores at its end.
    """
    return without_lines(docs, repeated_runs(docs, block_words))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the passages that an earlier one has."""
    docs = read_table_file(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs)
