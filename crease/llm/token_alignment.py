"""Which tokens of two tokenizers stand for the same stretches of text, and how often.

Both tokenizers cut a text into tokens of whole bytes. Where a token of each
ends at the same byte, the tokens since the last such place form a group.
Tokens of both sides whose bytes overlap are linked. A link's count is the
number of documents that have its pair of ids linked.

No token of either side holds white space after another character, so a text
falls apart at its white space and each distinct word of a batch is encoded and
aligned once. The counts of all distinct pairs lie in dense vectors, in which a
minimal perfect hash gives each pair its place: tasks count their documents,
the vectors are summed as a tree, and a further pass over the encoded texts
aligns them again and looks the counts up. The pair stored at each place tells whether
a lookup met the pair that it asked for.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import stored, text_slices, worker_state
from crease.llm.perfect_hash import numbers, perfect_hash
from crease.sources.tables import read_table_file

#: Pairs whose counts workers hold at a time, 20 bytes each; more pairs take further passes over the texts.
HELD_PAIRS = 1 << 23
_SHARD_PAIRS = 1 << 20
_BLOCK = 1 << 16
_FAN_IN = 32
_SLICE_BYTES = 1 << 21
_JOINED_BYTES = 1 << 15

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: The pattern by which the byte-level vocabulary splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RESULT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)

_RESULT = [x.split()[0] for x in RESULT_SCHEMA.split(", ")]


def _byte_level(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a byte-level vocabulary file, and the bytes of each id."""
    import tiktoken
    from tokenizers import Tokenizer

    # The vocabulary writes bytes as printable characters: those that print as themselves, the others from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    file = Tokenizer.from_file(path)
    special = {x.content for x in file.get_added_tokens_decoder().values()}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in file.get_vocab().items() if t not in special}
    coder = tiktoken.Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    return coder.encode_ordinary, table


def _pieces(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a piece vocabulary for text that begins with white space, and the bytes of each id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = [
        bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)
    ]
    # The model puts a space before a text. A line break after it keeps that space apart from what follows.
    return lambda text: model.encode("\n" + text)[2:], table


class Side:
    """One tokenizer: ids of words, checked against their bytes."""

    def __init__(self, encode: Callable[[str], list[int]], table: list[bytes]):
        self.encode, self.table = encode, table
        self.sizes = np.array([len(x) for x in table], np.int64)

    def words(self, data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words of ``data``, which end at ``ends``, and each word's number of ids: 0 where the bytes differ."""
        if not len(ends):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ids = self.encode(data.decode())
        if b"".join(map(self.table.__getitem__, ids)) == data:
            ids = np.array(ids, np.int64)
            token_ends = np.cumsum(self.sizes[ids])
            counts = np.searchsorted(token_ends, ends, side="right")
            if (token_ends[counts - 1] == ends).all():
                return ids, np.diff(counts, prepend=0)
        if len(ends) == 1:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        half = len(ends) // 2
        cut = int(ends[half - 1])
        a, b = self.words(data[:cut], ends[:half]), self.words(data[cut:], ends[half:] - cut)
        return np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])


def _wide_space_ends(data: np.ndarray) -> np.ndarray:
    """Flags of the last bytes of white-space characters beyond ASCII."""
    last = np.zeros(len(data), bool)
    two, three = data[:-1].astype(np.int64) << 8 | data[1:], None
    last[1:] = (two == 0xC285) | (two == 0xC2A0)
    if len(data) > 2:
        three = two[:-1] << 8 | data[2:]
        wide = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
        last[2:] |= np.isin(three, wide)
    return last


def encoded(texts: pa.Array, a: Side, b: Side) -> dict[str, np.ndarray]:
    """The distinct words of some texts with their ids on both sides, and the words of each text."""
    empty, gap = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(empty, pc.fill_null(texts, "").cast(pa.large_string()), gap)
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    space = _SPACE[data]
    starts_word = space.copy()
    starts_word[1:] &= ~space[:-1]
    starts_word[1:] &= ~_wide_space_ends(data)[:-1]
    starts_word[offsets[:-1]] = True
    starts = np.flatnonzero(starts_word)
    edges = pa.py_buffer(np.append(starts, len(data)))
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, edges, pa.py_buffer(data)]).dictionary_encode()
    word, text_words = np.asarray(coded.indices), np.searchsorted(starts, offsets)

    words = coded.dictionary
    ends = np.frombuffer(words.buffers()[1], np.int64)[1 : len(words) + 1]
    joined = words.buffers()[2].to_pybytes()[: int(ends[-1])]
    # A word that ends in white space would run into the next one, so it is encoded alone.
    distinct = np.frombuffer(joined, np.uint8)
    open_end = np.flatnonzero((_SPACE[distinct] | _wide_space_ends(distinct))[ends - 1])
    even = np.searchsorted(ends, np.arange(_JOINED_BYTES, len(joined), _JOINED_BYTES))
    cuts = np.unique(np.concatenate([[0, len(ends)], even, open_end, open_end + 1])).tolist()
    sides = []
    for side in (a, b):
        found = []
        for first, stop in zip(cuts, cuts[1:]):
            at = int(ends[first - 1]) if first else 0
            found.append(side.words(joined[at : int(ends[stop - 1])], ends[first:stop] - at))
        sides += [np.concatenate(x) for x in zip(*found)]
    a_ids, a_counts, b_ids, b_counts = sides
    good = (a_counts > 0) & (b_counts > 0)
    unlike = np.concatenate([[0], np.cumsum(~good[word])])
    return {
        "has_tokens": (np.diff(unlike[text_words]) == 0) & (np.diff(offsets) > 1),
        "text_words": text_words,
        "word": word,
        "a_ids": a_ids[np.repeat(good, a_counts)],
        "a_counts": a_counts * good,
        "b_ids": b_ids[np.repeat(good, b_counts)],
        "b_counts": b_counts * good,
    }


#: How the arrays of ``encoded`` are stored, each compressed: a task reads many rows of them at once.
_STORED = {"has_tokens": "?", "text_words": "<i8", "word": "<i4", "a_ids": "<u4", "a_counts": "<i4", "b_ids": "<u4", "b_counts": "<i4"}


def packed(values: np.ndarray, kind: str) -> bytes:
    """``values`` compressed, after their number."""
    raw = values.astype(kind).tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpacked(data: pa.Buffer, kind: str) -> np.ndarray:
    """The values that ``packed`` was given."""
    size = int.from_bytes(data[:8].to_pybytes(), "little") * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd"), kind)


class Aligned:
    """Links and groups of the words of ``encoded`` texts.

    Between two neighbouring token ends lie bytes of one token of each side,
    and every overlap is one such stretch.
    """

    def __init__(self, texts: dict[str, np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.has_tokens, self.text_words, self.word = texts["has_tokens"], texts["text_words"], texts["word"]
        self.a_ids, self.b_ids = texts["a_ids"].astype(np.int64), texts["b_ids"].astype(np.int64)
        self.a_counts, self.b_counts = texts["a_counts"].astype(np.int64), texts["b_counts"].astype(np.int64)
        self.a_ends, self.b_ends = np.cumsum(a_sizes[self.a_ids]), np.cumsum(b_sizes[self.b_ids])
        ends = np.concatenate([[0], self.a_ends])[np.cumsum(self.a_counts)]
        side = np.zeros(int(ends[-1]) + 1, np.uint8)
        side[self.a_ends] = 1
        side[self.b_ends] += 2
        at = np.flatnonzero(side)
        is_a, is_b = side[at] & 1, side[at] >> 1
        self.link_a = self.a_ids[np.cumsum(is_a, dtype=np.int64) - is_a]
        self.link_b = self.b_ids[np.cumsum(is_b, dtype=np.int64) - is_b]
        self.link_ends = np.searchsorted(at, ends, side="right")
        self.links = np.diff(self.link_ends, prepend=0)
        self.shared = at[(is_a & is_b) > 0]
        self.groups = np.diff(np.searchsorted(self.shared, ends, side="right"), prepend=0)

    def group_texts(self) -> list[bytes]:
        """The groups of each word as ``a1,a2|b1;``."""
        a_of, b_of = (np.searchsorted(self.shared, x).astype(np.int32) for x in (self.a_ends, self.b_ends))
        # Tokens keep their order within a side, so the tokens before one are those before it on its own side
        # and those of the other side's earlier groups (for the second side, the same group's as well).
        a_place = np.arange(len(a_of)) + np.searchsorted(b_of, a_of)
        b_place = np.arange(len(b_of)) + np.searchsorted(a_of, b_of, side="right")
        comma = ord(",")
        digits = np.arange(int(max(self.a_ids.max(initial=0), self.b_ids.max(initial=0))) + 1).astype("S")
        width = digits.itemsize
        shown = np.zeros((len(a_of) + len(b_of), width + 1), np.uint8)
        table = digits.view(np.uint8).reshape(len(digits), width)
        for place, ids, of, last in ((a_place, self.a_ids, a_of, ord("|")), (b_place, self.b_ids, b_of, ord(";"))):
            shown[place, :width] = table[ids]
            ends_group = np.append(of[1:] != of[:-1], True)[: len(of)]
            shown[place, width] = np.where(ends_group, last, comma)
        flat = shown.ravel()
        kept = flat > 0
        text = flat[kept].tobytes()
        before = np.concatenate([[0], np.cumsum(kept.reshape(shown.shape).sum(axis=1))])
        cuts = before[np.concatenate([[0], np.cumsum(self.a_counts + self.b_counts)])].tolist()
        return [text[i:j] for i, j in zip(cuts, cuts[1:])]

    def per_text(self, of_word: np.ndarray) -> np.ndarray:
        """Sums of a figure of the words over each text, 0 for texts without tokens."""
        sums = np.concatenate([[0], np.cumsum(of_word[self.word], dtype=np.int64)])
        return np.diff(sums[self.text_words]) * self.has_tokens

    def per_word(self, of_link: np.ndarray) -> np.ndarray:
        """Sums of a figure of the links over each word."""
        return np.diff(np.concatenate([[0], np.cumsum(of_link, dtype=np.int64)])[self.link_ends], prepend=0)

    def words_in_use(self) -> np.ndarray:
        """Flags of the words of texts with tokens."""
        used = np.zeros(len(self.link_ends), bool)
        used[self.word[np.repeat(self.has_tokens, np.diff(self.text_words))]] = True
        return used


class Aligner:
    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = Side(*_byte_level(byte_level)), Side(*_pieces(pieces))

    def align(self, texts: dict[str, np.ndarray]) -> Aligned:
        return Aligned(texts, self.a.sizes, self.b.sizes)

    def pairs(self, aligned: Aligned) -> np.ndarray:
        """One number for the two ids of each link."""
        return aligned.link_a * len(self.b.table) + aligned.link_b


def _aligner(files: tuple[str, str]) -> Aligner:
    return worker_state(f"aligner {files}", lambda: Aligner(*files))


_ENCODED_SCHEMA = "slice long, doc_ids array<long>, pairs array<long>, " + ", ".join(f"{x} binary" for x in _STORED)


def _encoder(files: tuple[str, str]):
    """Some documents a row: their words encoded, and all distinct pairs of linked ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, at = _aligner(files), TaskContext.get().partitionId() << 32
        for batch in batches:
            for docs in text_slices(batch, limit=_SLICE_BYTES):
                texts = encoded(docs.column("text"), aligner.a, aligner.b)
                aligned = aligner.align(texts)
                pairs = np.unique(aligner.pairs(aligned)[np.repeat(aligned.words_in_use(), aligned.links)])
                row = [pa.array([at]), *(pa.array([x], pa.list_(pa.int64())) for x in (docs.column("doc_id").to_pylist(), pairs))]
                row += [pa.array([packed(texts[x], kind)], pa.binary()) for x, kind in _STORED.items()]
                yield pa.RecordBatch.from_arrays(row, names=["slice", "doc_ids", "pairs", *_STORED])
                at += 1

    return run


def _aligned(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    for batch in batches:
        for k in range(batch.num_rows):
            texts = {x: unpacked(batch.column(x)[k].as_buffer(), kind) for x, kind in _STORED.items()}
            yield batch.slice(k, 1), aligner.align(texts)


def _counter(files: tuple[str, str], hashes):
    """Counts, for each pair of some shards, the documents of a task that have it linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {shard: np.zeros(len(keys), np.int64) for shard, _, keys in hashes.value}
        aligner = _aligner(files)
        for _, aligned in _aligned(batches, aligner):
            held = np.repeat(aligned.has_tokens, np.diff(aligned.text_words))
            text = np.repeat(np.arange(len(aligned.has_tokens)), np.diff(aligned.text_words))[held]
            text, word = np.divmod(np.unique(text * len(aligned.links) + aligned.word[held]), len(aligned.links))
            n = aligned.links[word]
            links = np.repeat(aligned.link_ends[word] - np.cumsum(n), n) + np.arange(n.sum())
            text, pairs = np.repeat(text, n), aligner.pairs(aligned)
            for shard, places, mine in _looked_up(pairs, hashes.value):
                place = np.full(len(pairs), -1, np.int64)
                place[mine] = places
                here = place[links] >= 0
                each = np.unique(text[here] * len(counts[shard]) + place[links][here]) % max(1, len(counts[shard]))
                counts[shard] += np.bincount(each, minlength=len(counts[shard]))
        part = TaskContext.get().partitionId()
        for shard, found in counts.items():
            for at in range(0, len(found), _BLOCK):
                row = [shard, at // _BLOCK, part, found[at : at + _BLOCK].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], schema=_VECTORS)

    return run


_VECTORS = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("branch", pa.int64()), ("counts", pa.binary())])
_VECTOR_SCHEMA = "shard long, block long, branch long, counts binary"


def _looked_up(pairs: np.ndarray, tables) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard: its number, the places of those ``pairs`` that it holds, and which these are."""
    for shard, hashed, keys in tables:
        places = numbers(hashed, pairs)
        mine = np.flatnonzero(places >= 0)
        mine = mine[keys[places[mine]] == pairs[mine]]
        yield shard, places[mine], mine


def _summed(vectors: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in vectors.column("counts"))
    row = [vectors.column(k)[0].as_py() for k in ("shard", "block", "branch")]
    return pa.Table.from_arrays([pa.array([x]) for x in [*row, total.tobytes()]], schema=_VECTORS)


def tree_sum(vectors: DataFrame) -> DataFrame:
    """Sums of the vectors of each shard and block; no task adds up more than a few dozen at a time."""
    vectors = stored(vectors, "count-vectors")
    most = vectors.agg(F.max("branch")).first()[0] or 0
    while True:
        branch = F.floor(F.col("branch") / _FAN_IN).cast("long")
        vectors = vectors.withColumn("branch", branch).groupBy("shard", "block", "branch").applyInArrow(_summed, _VECTOR_SCHEMA)
        most //= _FAN_IN
        if not most:
            return vectors


def _shard_keys(pairs: pa.Table) -> pa.Table:
    """A shard's pairs in the order of their perfect hash, which is made anew from them where it is needed."""
    keys = np.asarray(pairs.column("pair"))
    placed = np.empty(len(keys), np.int64)
    placed[numbers(perfect_hash(keys), keys)] = keys
    return pa.table({"shard": pairs.column("shard")[:1], "keys": pa.array([placed.tobytes()], pa.binary())})


def _reader(files: tuple[str, str], tables):
    """Counts of the links of each document, from some shards of the counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, best = tables.value
        aligner = _aligner(files)
        for docs, aligned in _aligned(batches, aligner):
            pairs = aligner.pairs(aligned)
            counts = np.zeros(len(pairs), np.int64)
            for (_, places, mine), (_, _, _, of_place) in zip(_looked_up(pairs, [x[:3] for x in shards]), shards):
                counts[mine] = of_place[places]
            texts = aligned.group_texts()
            word, cuts = aligned.word.tolist(), aligned.text_words.tolist()
            digests = [
                hashlib.sha256(b"".join([texts[k] for k in word[i:j]])[:-1]).hexdigest() if some else ""
                for i, j, some in zip(cuts, cuts[1:], aligned.has_tokens.tolist())
            ]
            is_best = (counts > 0) & (counts == best[aligned.link_a])
            figures = [
                aligned.a_counts, aligned.b_counts, aligned.groups, aligned.links,
                aligned.per_word(is_best), aligned.per_word(counts),
            ]
            n = len(digests)
            columns = [pa.repeat(docs.column("slice")[0], n), pa.array(np.arange(n)), docs.column("doc_ids").flatten(), *(pa.array(aligned.per_text(x)) for x in figures), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["slice", "place", *_RESULT])

    return run


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """How the tokens of both vocabularies align in each document.

    ``byte_level`` is a tokenizers file of a byte-level vocabulary, ``pieces``
    a sentencepiece model with byte fallback; special tokens in texts are plain
    text. Per document: the tokens of each (``n_a``, ``n_b``), the groups and
    links, the links whose count is the highest of their first id
    (``n_best``), the sum of the links' counts, and a SHA-256 of the groups.

    Texts that are null, empty or not made up of a tokenizer's tokens byte by
    byte have zeros and an empty digest. Rows that repeat a ``doc_id`` are
    documents of their own.
    """
    spark, files = docs.sparkSession, (byte_level, pieces)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    texts = stored(docs.mapInArrow(_encoder(files), _ENCODED_SCHEMA), "encoded-texts", large_rows=True)
    pairs = stored(texts.select(F.explode("pairs").alias("pair")).distinct(), "token-pairs")
    n_shards = max(1, -(-pairs.count() // min(_SHARD_PAIRS, held_pairs)))
    sharded = pairs.withColumn("shard", F.pmod(F.xxhash64("pair"), F.lit(n_shards)))
    sharded = stored(sharded.groupBy("shard").applyInArrow(_shard_keys, "shard long, keys binary"), "token-pair-shards")

    step = max(1, held_pairs // _SHARD_PAIRS)
    groups = [sharded.filter(F.col("shard").between(at, at + step - 1)) for at in range(0, n_shards, step)]
    best, counted = np.zeros(0, np.int64), []
    for group in groups:
        tables = _tables(group)
        hashes = spark.sparkContext.broadcast([(shard, perfect_hash(keys), keys) for shard, keys in tables])
        vectors = texts.drop("doc_ids", "pairs").mapInArrow(_counter(files, hashes), _VECTOR_SCHEMA)
        counted.append(stored(tree_sum(vectors), "token-pair-counts"))
        for _, keys, counts in _with_counts(tables, counted[-1]):
            first = keys // _piece_count(pieces)
            best = np.concatenate([best, np.zeros(max(0, int(first.max(initial=-1)) + 1 - len(best)), np.int64)])
            np.maximum.at(best, first, counts)
        hashes.unpersist()

    found = []
    for group, counts in zip(groups, counted):
        held = [(shard, perfect_hash(keys), keys, n) for shard, keys, n in _with_counts(_tables(group), counts)]
        reader = _reader(files, spark.sparkContext.broadcast((held, best)))
        found.append(texts.drop("pairs").mapInArrow(reader, f"slice long, place long, {RESULT_SCHEMA}"))
    if len(found) == 1:
        return found[0].select(_RESULT)
    summed = [F.sum(c).alias(c) if c in ("n_best", "count_sum") else F.first(c).alias(c) for c in _RESULT]
    return reduce(DataFrame.union, found).groupBy("slice", "place").agg(*summed).select(_RESULT)


def _tables(shards: DataFrame) -> list[tuple[int, np.ndarray]]:
    return [(r["shard"], np.frombuffer(r["keys"], np.int64)) for r in shards.collect()]


def _piece_count(path: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()


def _with_counts(tables: list[tuple[int, np.ndarray]], counts: DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    blocks = {(r["shard"], r["block"]): np.frombuffer(r["counts"], np.int64) for r in counts.collect()}
    for shard, keys in tables:
        own = [blocks[shard, k] for k in range(-(-len(keys) // _BLOCK)) if (shard, k) in blocks]
        yield shard, keys, np.concatenate(own) if own else np.zeros(len(keys), np.int64)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of a byte-level and a piece vocabulary over all ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return aligned_documents(read_table_file(spark, tables_dir, "documents"), *files)
