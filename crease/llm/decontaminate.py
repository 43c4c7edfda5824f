"""Benchmark items found inside documents, however long the documents are.

An item lies in a document when most of its five-word shingles do. Its MinHash
sketch is the ``SKETCH`` smallest of them, and a document that contains three
quarters of the item misses the whole sketch once in four billion times.
Items are partitioned by size: the sketches of large items reach only small
hashes, so few of a document's shingles are looked up for them. Items met this
way are then checked shingle by shingle.

The items go to the tasks in blocks of bounded size, one pass over the
documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import shingle_sets, text_slices
from crease.sources.tables import read_table_file

CONTAINMENT = 75  # per cent
SKETCH = 16
BLOCK_BYTES = 1 << 26

MATCH_SCHEMA = "doc_id long, item_id long, shared_shingles long, item_shingles long"


class ItemIndex:
    """Sketches of one block of items by size."""

    def __init__(self, item_ids: list, shingles: list[np.ndarray]):
        self.item_ids, self.shingles, self.parts = item_ids, shingles, []
        sizes = np.array([len(x) for x in shingles])
        for power in np.unique(np.ceil(np.log2(np.maximum(sizes, 1)))[sizes > 0]):
            inside = np.flatnonzero((sizes > 0) & (np.ceil(np.log2(np.maximum(sizes, 1))) == power))
            sketches = [shingles[k][:SKETCH] for k in inside]
            hashes = np.concatenate(sketches)
            order = np.argsort(hashes, kind="stable")
            self.parts.append((hashes[order], np.repeat(inside, [len(x) for x in sketches])[order]))

    def items_in(self, document: np.ndarray, containment: int) -> Iterator[tuple[int, int]]:
        """Items of which the document's sorted shingles hold enough, and how many they hold."""
        found: set[int] = set()
        for hashes, items in self.parts:
            near = document[: np.searchsorted(document, hashes[-1], side="right")]
            left, right = np.searchsorted(hashes, near), np.searchsorted(hashes, near, side="right")
            for a, b in zip(left[left < right], right[left < right]):
                found.update(items[a:b].tolist())
        for k in sorted(found):
            shared = len(np.intersect1d(self.shingles[k], document, assume_unique=True))
            if 100 * shared >= containment * len(self.shingles[k]):
                yield k, shared


def _searcher(index: ItemIndex, containment: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in text_slices(batch):
                rows = []
                for doc_id, document in zip(docs.column("doc_id").to_pylist(), shingle_sets(docs.column("text"))):
                    for k, shared in index.items_in(document, containment):
                        rows.append((doc_id, index.item_ids[k], shared, len(index.shingles[k])))
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in columns], names=["doc_id", "item_id", "shared_shingles", "item_shingles"]
                )

    return run


def contained_items(docs: DataFrame, items: DataFrame, containment: int = CONTAINMENT) -> DataFrame:
    """One row for each document and item of which it holds ``containment`` per cent of the shingles.

    ``items`` has ``item_id`` and ``text``. Items of fewer than five words are
    found only as whole texts; null and empty texts on either side match nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    # A shingle takes eight bytes, a word with its space at least two.
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * 4 // BLOCK_BYTES
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([x["item_id"] for x in rows], list(shingle_sets(pa.array([x["text"] for x in rows], pa.string()))))
        found.append(docs.mapInArrow(_searcher(index, containment), MATCH_SCHEMA))
    return reduce(DataFrame.unionAll, found)


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item."""
    return docs.join(contained_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which items of ``benchmark`` each of the ``documents`` contains."""
    return contained_items(read_table_file(spark, tables_dir, "documents"), read_table_file(spark, tables_dir, "benchmark"))
