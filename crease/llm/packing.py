"""Mixture-controlled packing of documents into training sequences.

Each source is a queue of documents. Deficit round robin serves the queues:
in every round a source may send as many tokens as its share of one window
plus what it could not send before, so each window holds the sources in the
target proportions. The round in which a piece leaves follows from the tokens
queued before it, so nothing is scheduled in a loop over rounds.

Documents are tokenised where they are read and stored in chunks. A source's
queue runs through all partitions and chunks: the tokens it has in earlier ones
give each document its place in the queue, and so its round. The tokens of all
earlier rounds then give its place in the sequences, whichever task holds it.
All of this is worked out from counts; the ids are joined to it once, at the
end. Only the last sequence of all can be padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.llm.common import stored, text_slices
from crease.llm.tokens import coder, with_end
from crease.sources.tables import read_table_file

SEQUENCE = 2048
WINDOW = 16 * SEQUENCE
_CHUNK_BYTES = 1 << 22
#: Rounds whose tokens are summed up by one task.
_ROUNDS = 4096
#: The round of what a source without a share sends, after all others.
_LAST_ROUND = 1 << 47

CHUNK_SCHEMA = (
    "part int, before long, names array<string>, name_tokens array<long>, "
    "name_before array<long>, doc_ids array<long>, doc_names array<int>, doc_tokens array<long>, id_bytes int, ids binary"
)
ROUND_SCHEMA = "part int, before long, queue int, name string, round long, first long, tokens long"
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _chunk_writer(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        served: dict[str, int] = {}
        for batch in batches:
            for docs in text_slices(batch, limit=_CHUNK_BYTES):
                ids, sizes = with_end(*coder(tokenizer).encode(docs.column("text")), end_id)
                width = 2 if ids.max(initial=0) < 1 << 16 else 4
                coded = docs.column("source").dictionary_encode()
                names, of = coded.dictionary.to_pylist(), np.asarray(coded.indices)
                tokens = np.bincount(of, weights=sizes, minlength=len(names)).astype(np.int64)
                row = [
                    part, before, names, tokens, [served.get(x, 0) for x in names],
                    docs.column("doc_id").to_pylist(), of, sizes, width, ids.astype(f"<u{width}").tobytes(),
                ]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _CHUNK_TYPES)], names=_CHUNK_NAMES)
                before += len(ids)
                for name, n in zip(names, tokens.tolist()):
                    served[name] = served.get(name, 0) + n

    return run


_CHUNK_NAMES = [x.split()[0] for x in CHUNK_SCHEMA.split(", ")]
_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_CHUNK_TYPES = [
    pa.list_(_ARROW[kind[6:-1]]) if kind.startswith("array") else _ARROW[kind]
    for kind in (x.split()[1] for x in CHUNK_SCHEMA.split(", "))
]


def send_rounds(sizes: np.ndarray, queue: np.ndarray, share: np.ndarray, deficit: np.ndarray, window: int):
    """For pieces of ``sizes`` tokens: the round in which each leaves its ``queue``, and the tokens queued before it.

    ``share`` and ``deficit`` belong to the queues: the target part of each
    window, and the tokens a queue is owed when the schedule starts.
    """
    by_queue = np.argsort(queue, kind="stable")
    of = queue[by_queue]
    ends = np.cumsum(sizes[by_queue])
    queues, first = np.unique(of, return_index=True)
    before = np.zeros(len(share), np.int64)
    before[queues] = ends[first] - sizes[by_queue][first]
    queued = np.empty(len(sizes), np.int64)
    queued[by_queue] = ends - before[of] - sizes[by_queue]
    with np.errstate(divide="ignore"):
        rounds = np.ceil((queued + sizes - deficit[queue]) / (share[queue] * window))
    return np.clip(rounds, 1, _LAST_ROUND).astype(np.int64), queued


def schedule(sizes: np.ndarray, queue: np.ndarray, share: np.ndarray, deficit: np.ndarray, window: int) -> np.ndarray:
    """The order in which deficit round robin sends pieces, given as in ``send_rounds``."""
    rounds, queued = send_rounds(sizes, queue, share, deficit, window)
    return np.lexsort((queued, queue, rounds))


def lay_out(sizes: np.ndarray, places: np.ndarray, segment_doc: np.ndarray, segment_start: np.ndarray, length: int):
    """Cut segments, none above ``length``, that begin at ``places`` of all sequences laid end to end.

    Gives arrays of document, start, length, sequence and offset.
    """
    room = length - places % length
    at = np.repeat(np.arange(len(sizes)), 1 + (sizes > room))
    second = np.zeros(len(at), bool)
    second[1:] = at[1:] == at[:-1]
    skipped = np.where(second, room[at], 0)
    size = np.where(second, sizes[at] - room[at], np.minimum(sizes, room)[at])
    begins, doc, start = places[at] + skipped, segment_doc[at], segment_start[at] + skipped
    # Pieces of one document that meet inside a sequence are one piece.
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != (start + size)[:-1]) | (begins[1:] != (begins + size)[:-1]) | (begins[1:] % length == 0)
    first = np.flatnonzero(new)
    return doc[first], start[first], np.add.reduceat(size, first), begins[first] // length, begins[first] % length


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One chunk at a time; its ids stay where they are, as a buffer."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            yield {name: x.as_buffer() if name == "ids" else x.as_py() for name, x in row.items()}


def _segments(row: dict, length: int):
    """A chunk's documents in segments of up to ``length`` tokens: document, start, size and queue; each queue's share and deficit."""
    sizes, queue = np.array(row["doc_tokens"], np.int64), np.array(row["doc_names"], np.int64)
    parts = -(-sizes // length)
    doc = np.repeat(np.arange(len(sizes)), parts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * length
    share = np.array([x["share"] for x in row["mixture"]])
    served = np.array([x["served"] for x in row["mixture"]], np.int64) + np.array(row["name_before"], np.int64)
    return doc, start, np.minimum(length, sizes[doc] - start), queue[doc], share, -served


def _round_counter(length: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _chunks(batches):
            _, _, size, queue, share, deficit = _segments(row, length)
            rounds, queued = send_rounds(size, queue, share, deficit, window)
            order = np.lexsort((queued, rounds, queue))
            queue, rounds = queue[order], rounds[order]
            first = np.flatnonzero(np.concatenate([[True], (queue[1:] != queue[:-1]) | (rounds[1:] != rounds[:-1])]))
            n = len(first)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * n, pa.int32()),
                    pa.array([row["before"]] * n, pa.int64()),
                    pa.array(queue[first].astype(np.int32)),
                    pa.array(row["names"], pa.string()).take(pa.array(queue[first])),
                    pa.array(rounds[first]),
                    pa.array((queued[order] - deficit[queue])[first]),
                    pa.array(np.add.reduceat(size[order], first)),
                ],
                names=[x.split()[0] for x in ROUND_SCHEMA.split(", ")],
            )

    return run


def _packer(length: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _chunks(batches):
            ids, sizes = np.frombuffer(row["ids"], f"<u{row['id_bytes']}"), np.array(row["doc_tokens"], np.int64)
            doc, start, size, queue, share, deficit = _segments(row, length)
            rounds, queued = send_rounds(size, queue, share, deficit, window)
            shift = {(x["queue"], x["round"]): x["shift"] for x in row["rounds"]}
            shifts = np.array([shift[key] for key in zip(queue.tolist(), rounds.tolist())], np.int64)
            places = queued - deficit[queue] + shifts
            order = np.argsort(places)
            doc, start, size, sequence, offset = lay_out(size[order], places[order], doc[order], start[order], length)
            first = (np.cumsum(sizes) - sizes)[doc] + start
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)),
                    pa.array(start, pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(sizes[doc], pa.int64()),
                    pa.array(sequence, pa.int64()),
                    pa.array(offset, pa.int64()),
                    pa.array([ids[a : a + n].astype("<u4").tobytes() for a, n in zip(first.tolist(), size.tolist())], pa.binary()),
                ],
                names=[x.split()[0] for x in PIECE_SCHEMA.split(", ")],
            )

    return run


def _earlier(sums: DataFrame, last: int) -> DataFrame:
    """``(key, before)``: for each key up to ``last``, the tokens of all smaller keys.

    Keys are summed in blocks, and the blocks again, until one task has few left.
    """
    if last < _ROUNDS:
        order = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
        return sums.select("key", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before"))
    blocked = sums.withColumn("block", F.floor(F.col("key") / _ROUNDS))
    blocks = _earlier(blocked.groupBy(F.col("block").alias("key")).agg(F.sum("tokens").alias("tokens")), last // _ROUNDS)
    order = Window.partitionBy("block").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inside = blocked.withColumn("inside", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    blocks = blocks.select(F.col("key").alias("block"), F.col("before").alias("block_before"))
    return inside.join(blocks, "block").select("key", (F.col("block_before") + F.col("inside")).alias("before"))


def _round_places(rounds: DataFrame) -> DataFrame:
    """``(round, name, shift)``: what to add to a place in a source's queue to get the place in all sequences."""
    totals = stored(rounds.groupBy("round", "name").agg(F.min("first").alias("first"), F.sum("tokens").alias("tokens")), "packing-totals")
    by_round = totals.groupBy(F.col("round").alias("key")).agg(F.sum("tokens").alias("tokens"))
    before = _earlier(by_round, totals.agg(F.max("round")).first()[0] or 0).withColumnRenamed("key", "round")
    order = Window.partitionBy("round").orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("tokens").over(order), F.lit(0))
    return totals.withColumn("inside", inside).join(before, "round").select(
        "round", "name", (F.col("before") + F.col("inside") - F.col("first")).alias("shift")
    )


def _shares(tokens: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """``(name, share)``: each source's target part of a window; together they are 1."""
    natural = tokens.groupBy("name").agg(F.sum("tokens").alias("tokens"))
    given = natural.sparkSession.createDataFrame([(k, float(v)) for k, v in (weights or {}).items()], "name string, weight double")
    found = stored(natural.join(given, "name", "left"), "packing-shares")
    row = found.agg(F.sum("weight").alias("given"), F.sum(F.when(F.col("weight").isNull(), F.col("tokens"))).alias("others")).first()
    wanted, others = row["given"] or 0.0, row["others"] or 0
    scale = 1.0 if others and wanted < 1 else 1 / (wanted or 1.0)
    rest = F.col("tokens") * (max(0.0, 1 - wanted) / (others or 1))
    return found.select("name", F.coalesce(F.col("weight") * scale, rest).alias("share"))


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE, window: int = WINDOW,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Pieces of all ``docs`` laid into sequences of ``length`` tokens, with their ids.

    ``weights`` are the target proportions of some values of ``source``. The
    other sources share the rest of each window by their parts of all tokens;
    weights that add up to more than 1 are scaled, and other sources then come
    last. A source that runs out leaves its room to the others. A null text has
    only ``end_id``; a null source is a queue of its own, shared with the empty
    name. No documents give no pieces.
    """
    given = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("source"), F.lit("")).alias("source"))
    chunks = stored(given.mapInArrow(_chunk_writer(tokenizer, end_id), CHUNK_SCHEMA), "packing-chunks")
    named = chunks.select("part", F.explode(F.arrays_zip("names", "name_tokens")).alias("x"))
    tokens = named.groupBy("part", F.col("x.names").alias("name")).agg(F.sum("x.name_tokens").alias("tokens"))

    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    mixture = (
        tokens.withColumn("served", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .join(_shares(tokens, weights), "name")
        .groupBy("part")
        .agg(F.map_from_entries(F.collect_list(F.struct("name", F.struct("share", "served")))).alias("queues"))
    )
    queues = F.transform("names", lambda name: F.col("queues")[name]).alias("mixture")
    queued = chunks.select("part", "before", "names", "name_before", "doc_names", "doc_tokens").join(mixture, "part")
    counted = queued.select("part", "before", "names", "name_before", queues, "doc_names", "doc_tokens")
    rounds = stored(counted.mapInArrow(_round_counter(length, window), ROUND_SCHEMA), "packing-rounds")
    placed = rounds.join(_round_places(rounds), ["round", "name"]).groupBy("part", "before").agg(
        F.collect_list(F.struct("queue", "round", "shift")).alias("rounds")
    )
    placed = stored(queued.select("part", "before", queues).join(placed, ["part", "before"]), "packing-places")
    # The places are few and small beside the ids, so they are hashed and the ids need no sorting.
    ready = chunks.drop("names", "name_tokens").join(placed.hint("shuffle_hash"), ["part", "before"]).drop("part", "before")
    return ready.mapInArrow(_packer(length, window), PIECE_SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each of the ``documents`` lies in the packed sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digests(pack(read_table_file(spark, tables_dir, "documents"), tokenizer))


def digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
