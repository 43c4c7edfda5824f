"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of five-word shingles are similar enough,
and linked documents form classes. Documents with equal sets are one from the
start. Candidates then come from hashed subsets that similar sets share, by
size:

* Small sets list every subset that could be an intersection. Two linked sets
  always meet in such a subset.
* Large sets have too many subsets. They are entered in ``BANDS`` inverted
  lists, each under the four shingles that four random orders put first. Sets
  of similarity 0.75 miss each other in all lists once in 80 million times.

The boundary is the largest size at which listing subsets costs no more than
the inverted lists. A list first links each of its documents with its first one
only, so its work grows with its length, not with the square, and most groups
of copies become one class by that. Lists that are left with several classes are
scanned in full: their documents, in blocks of bounded size, are compared with
all others that any chain of such lists connects them to, by products of the
blocks' shingle matrices. So no link is lost because a group is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.common import mix, shingle_sets, stored, text_slices
from crease.operators.graph import connected_components
from crease.sources.tables import read_table_file

SIMILARITY = 75  # per cent
BANDS = 48
_ROWS = 4
#: Documents and shingles of a block in the full scan, and shingles that are compared at a time.
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1 << 19
_COLUMNS = 4096

SKETCH_SCHEMA = "doc_id long, n_shingles long, low long, high long, keys array<long>"


def _least(size: int, similarity: int) -> int:
    """The fewest shingles that a set of ``size`` shares with a set it links with."""
    return -(-similarity * size // 100)


def light_size(similarity: int = SIMILARITY) -> int:
    """The largest set size whose subsets are no more than the inverted lists of a large set."""
    size = 1
    while sum(comb(size + 1, k) for k in range(_least(size + 1, similarity), size + 2)) <= BANDS:
        size += 1
    return size


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The first shingle of the set in each of ``BANDS * 4`` orders."""
    rng = np.random.default_rng(20)
    salt = rng.integers(0, 1 << 32, (BANDS * _ROWS, 1), dtype=np.uint32)
    factor = rng.integers(0, 1 << 31, (BANDS * _ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    low = shingles.astype(np.uint32)
    least = np.full(BANDS * _ROWS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, ((low[at : at + 2048] ^ salt) * factor).min(axis=1), out=least)
    return least


def candidate_keys(shingles: np.ndarray, least: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Hashes that two linked sets have in common; ``least`` are the set's minima."""
    size, light = len(shingles), light_size(similarity)
    keys = []
    if size:
        for k in range(_least(size, similarity), min(size, light) + 1):
            sums = [sum(subset) % (1 << 64) for subset in combinations(shingles.tolist(), k)]
            keys.append(mix(np.array(sums, np.uint64)))
    if size > light:
        least = least.astype(np.uint64).reshape(BANDS, _ROWS)
        h = np.arange(BANDS, dtype=np.uint64)
        for row in range(_ROWS):
            h = mix(h + np.uint64(1)) + least[:, row]
        keys.append(mix(h))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _sketcher(similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in text_slices(batch):
                sizes, low, high, keys = [], [], [], []
                for shingles in shingle_sets(docs.column("text")):
                    sizes.append(len(shingles))
                    low.append(shingles.sum(dtype=np.uint64))
                    high.append(mix(shingles + np.uint64(1)).sum(dtype=np.uint64))
                    keys.append(candidate_keys(shingles, _minima(shingles), similarity).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(low, np.uint64).view(np.int64)),
                        pa.array(np.array(high, np.uint64).view(np.int64)),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "low", "high", "keys"],
                )

    return run


def _checker(similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in text_slices(batch, "src_text"):
                both = zip(shingle_sets(pairs.column("src_text")), shingle_sets(pairs.column("dst_text")))
                keep = []
                for a, b in both:
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * shared >= similarity * (len(a) + len(b) - shared))
                yield pairs.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return run


def linked_pairs(pairs: DataFrame, docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs ``(src, dst)`` whose whole texts are similar enough."""
    a = docs.select(F.col("doc_id").alias("src"), F.col("text").alias("src_text"))
    b = docs.select(F.col("doc_id").alias("dst"), F.col("text").alias("dst_text"))
    return pairs.join(b, "dst").join(a, "src").select("src", "dst", "src_text", "dst_text").mapInArrow(
        _checker(similarity), "src long, dst long"
    )


def _set_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in text_slices(batch):
            sets = [x.tobytes() for x in shingle_sets(docs.column("text"))]
            kept = docs.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sets, pa.binary())], names=[*kept.schema.names, "shingles"])


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` have in common; the diagonal has no meaning."""
    sizes = np.array([len(x) for x in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, several = np.repeat(np.arange(len(sets)), sizes), held > 1
    number = np.cumsum(several) - 1
    row, column = row[several[column]], number[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(several.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [at, at + _COLUMNS])
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[row[a:b], column[a:b] - at] = 1
        shared += holds @ holds.T
    return shared


def _scanner(similarity: int):
    """For documents that belong together by links within two blocks: each with the first of them."""

    def run(members: pa.Table) -> pa.Table:
        names, classes = (np.asarray(members.column(c)) for c in ("first", "class"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members.column("shingles")]
        sizes, shared = np.array([len(x) for x in sets]), shared_shingles(sets)
        linked = 100 * shared >= similarity * (sizes[:, None] + sizes - shared)
        linked |= classes[:, None] == classes
        label, before = np.arange(len(names)), None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label, len(label)).min(axis=1)
        apart = np.flatnonzero(classes != classes[label])
        return pa.table({"src": pa.array(names[label[apart]]), "dst": pa.array(names[apart])})

    return run


def links_between_classes(entries: DataFrame, docs: DataFrame, classes: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``(src, dst)``: documents to join because of links between classes that meet in a list.

    Classes that a chain of lists connects form a group. The documents of a
    group are dealt to blocks, and every two blocks are compared by one task.
    """
    own = F.coalesce("component", "first").alias("class")
    classed = stored(entries.join(classes, F.col("first") == F.col("node"), "left").select("key", "first", "n_shingles", own), "ngram-classes")
    lists = classed.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("last")).filter("least != last")
    open_lists = stored(classed.join(lists.select("key", "least"), "key"), "ngram-open-lists")
    meeting = open_lists.filter("class != least").select(F.col("class").alias("src"), F.col("least").alias("dst")).distinct()
    groups = connected_components(meeting).select(F.col("node").alias("class"), F.col("component").alias("group"))
    members = stored(open_lists.select("first", "n_shingles", "class").distinct().join(groups, "class"), "ngram-members")
    blocks = members.groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    dealt = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
    dealt = stored(dealt.select("first", "class", "group", "block", "blocks"), "ngram-dealt")
    texts = dealt.join(docs.select(F.col("doc_id").alias("first"), "text"), "first").select("first", "class", "group", "block", "blocks", "text")
    schema = "first long, class long, group long, block long, blocks long, shingles binary"
    sets = stored(texts.mapInArrow(_set_reader, schema), "ngram-member-sets")
    # Two blocks are compared with each other and within, so a block on its own is needed only if it is the only one.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    met = sets.select("first", "class", "shingles", "group", "block", F.explode(others).alias("other"))
    both = met.select("first", "class", "shingles", "group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    return both.groupBy("group", "a", "b").applyInArrow(_scanner(similarity), "src long, dst long")


def similar_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: each document's class, named by its smallest ``doc_id``.

    Documents without words have no shingles and are alone in their class;
    so are those with a null ``doc_id``, whose class is null. Rows that repeat
    a ``doc_id`` are in one class.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(docs.mapInArrow(_sketcher(similarity), SKETCH_SCHEMA), "ngram-sketches")
    sets = (
        sketches.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("low", "high", "n_shingles")
        .agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
    )
    sets = stored(sets, "ngram-sets")
    # One shuffle of all entries: the ends of a list are added to its entries where these already lie together.
    alike = Window.partitionBy("key")
    entries = sets.select(F.explode("keys").alias("key"), "first", "n_shingles")
    entries = entries.select("*", F.min("first").over(alike).alias("src"), F.max("first").over(alike).alias("last"))
    entries = stored(entries.filter("src != last").drop("last"), "ngram-entries")
    # All later steps read only the texts of documents that share a list, so the others are left behind once.
    listed = stored(entries.select(F.col("first").alias("doc_id")).distinct(), "ngram-listed")
    texts = stored(docs.join(listed, "doc_id", "left_semi"), "ngram-texts")
    pairs = entries.filter("src != first").select("src", F.col("first").alias("dst"), "n_shingles").distinct()
    # Sets whose sizes differ too much cannot be similar enough, whatever they share.
    near_size = 100 * F.least("n_shingles", "src_shingles") >= similarity * F.greatest("n_shingles", "src_shingles")
    sizes = sets.select(F.col("first").alias("src"), F.col("n_shingles").alias("src_shingles"))
    pairs = stored(pairs, "ngram-near").join(sizes, "src").filter(near_size).select("src", "dst")
    pairs = stored(pairs, "ngram-pairs")
    links = stored(linked_pairs(pairs, texts, similarity), "ngram-links")
    more = stored(links_between_classes(entries, texts, connected_components(links), similarity), "ngram-links")
    classes = connected_components(links.union(more))
    firsts = sets.join(classes, F.col("first") == F.col("node"), "left").select(
        "low", "high", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
    found = sketches.drop("keys").join(firsts, ["low", "high", "n_shingles"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_class(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` without those that are similar to one with a smaller ``doc_id``, directly or through others."""
    copies = similar_documents(docs, similarity).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each of the ``documents``."""
    return similar_documents(read_table_file(spark, tables_dir, "documents"))
