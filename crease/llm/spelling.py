"""Spelling variants: words one inserted, deleted or replaced character apart, grouped under their usual form.

The words form two tries, one from their beginnings and one from their ends.
Every node has a number, so a place in a word is a pair of numbers: the node of
what stands before it and the node of what follows. Leaving one character out
gives the pair around that character; a place between two characters gives the
pair that meets there. Words that differ in one replaced character have the
same pair around it; a word without a character has, between two of its
characters, the pair that the longer word has around it. So neighbours are
found by equal pairs, exactly, and no pair has more words than there are letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import stored, text_bytes, text_slices

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 2

_SLICE_BYTES = 1 << 23
_LETTER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))


def _run_counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs of letters in lower case, and how often each occurs in some texts."""
    for batch in batches:
        for docs in text_slices(batch, limit=_SLICE_BYTES):
            offsets, data = text_bytes(docs.column("text"))
            # Letters from U+00C0 to U+00FF have the first byte C3 and no others have.
            letter = _LETTER[data] | (data == 0xC3)
            letter[1:] |= data[:-1] == 0xC3
            first, last = letter.copy(), letter.copy()
            first[1:] &= ~letter[:-1]
            last[:-1] &= ~letter[1:]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            first[inner] = letter[inner]
            last[inner - 1] = letter[inner - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            # Runs and the gaps between them alternate as the values of one array, which is then cut to the runs.
            edges = np.append(np.column_stack([starts, ends]).ravel(), len(data))
            pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
            counted = pieces.take(pa.array(np.arange(0, 2 * len(starts), 2))).value_counts()
            yield pa.RecordBatch.from_arrays(
                [counted.field("values").cast(pa.string()), counted.field("counts")], names=["word", "n"]
            )


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: runs of the letters A-Z and U+00C0 to U+00FF, A-Z in lower case, that are long and frequent enough."""
    found = docs.select("text").mapInArrow(_run_counter, "word string, n long")
    counts = found.filter(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= least_count)


def numbered_words(words: DataFrame) -> DataFrame:
    """``words`` with the numbers of their nodes in both tries, by depth; the roots have the number -1."""
    depth = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("depth")
    placed = words.select("word", depth)
    ahead = placed.select("word", "depth", F.lit(False).alias("reversed"), F.expr("left(word, depth)").alias("node"))
    back = placed.select("word", "depth", F.lit(True).alias("reversed"), F.expr("right(word, depth)").alias("node"))
    nodes = ahead.union(back)
    numbered = stored(nodes.select("reversed", "node").distinct().withColumn("number", F.monotonically_increasing_id()), "trie-nodes")
    found = nodes.join(numbered, ["reversed", "node"]).groupBy("word").agg(
        F.collect_list(F.struct("reversed", "depth", "number")).alias("nodes")
    )
    numbers = F.transform(F.array_sort("nodes"), lambda x: x["number"])
    root, n = F.array(F.lit(-1).cast("long")), F.length("word")
    return found.withColumn("numbers", numbers).select(
        "word", F.concat(root, F.slice("numbers", F.lit(1), n)).alias("before"), F.concat(root, F.slice("numbers", n + 1, n)).alias("after")
    )


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for words with near ones: their number, and the most frequent as ``(rank, word)``.

    ``rank`` is the negative count, so the smallest of these is the most
    frequent word and, among equals, the first in code-point order.
    """
    tries = words.join(numbered_words(words), "word")
    letters = F.length("word")
    places = F.sequence(F.lit(0), letters)
    # Leaving out any letter of a run such as "ll" gives the same word; only the first of them counts for that.
    first = lambda i: (i == 0) | (F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)))
    around = F.transform(
        F.slice(places, F.lit(1), letters),
        lambda i: F.struct(
            F.get("before", i).alias("p"), F.get("after", letters - i - 1).alias("s"), first(i).alias("first"), F.lit(False).alias("whole")
        ),
    )
    between = F.transform(
        places,
        lambda i: F.struct(
            F.get("before", i).alias("p"), F.get("after", letters - i).alias("s"), F.lit(True).alias("first"), F.lit(True).alias("whole")
        ),
    )
    keys = tries.select((-F.col("n")).alias("rank"), "word", F.inline(F.concat(around, between)))
    lists = keys.groupBy("p", "s").agg(F.collect_list(F.struct("rank", "word", "first", "whole")).alias("found")).filter(F.size("found") > 1)
    pairs = lists.select("found", F.explode("found").alias("own"))
    others = F.filter(
        "found",
        lambda x: (x["word"] != F.col("own.word")) & ((x["whole"] == F.col("own.whole")) | (x["first"] & F.col("own.first"))),
    )
    near = pairs.select(F.col("own.word").alias("word"), F.transform(others, lambda x: F.struct(x["rank"].alias("rank"), x["word"].alias("word"))).alias("others"))
    near = near.filter(F.size("others") > 0)
    return near.groupBy("word").agg(
        F.sum(F.size("others")).cast("long").alias("n_near"), F.min(F.array_min("others")).alias("best")
    )


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for ``words`` with their counts ``n``.

    A word's form is the most frequent of its near words, if that occurs at
    least ``ratio`` (2 or more) times as often. Its root is where a chain of forms
    ends. Rows that repeat a word count together; null words are left out, and
    no words give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = stored(words.filter("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "spelling-words")
    best = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best"))
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), best["word"].alias("form"), (-best["rank"]).alias("form_n")
    )
    found = stored(found, "spelling-forms")
    # Counts double along a chain, so a chain of forms is shorter than the number of bits of the largest count.
    chain = int(words.agg(F.max("n")).first()[0] or 0).bit_length()
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(chain.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
