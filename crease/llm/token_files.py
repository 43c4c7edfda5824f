"""Token-id files: every document's ids in ``doc_id`` order, packed with Simple-8b.

A file is a Parquet file of pages. A page holds the ids of consecutive whole
documents as 64-bit words, the word count of each block of 256 ids, and the
documents' ids and lengths, so one document or a run of them can be decoded
alone. Spark's writer commits the files, so a lost executor leaves no halves.
Documents with a null text have only the end id; those with a null ``doc_id``
come first, and equal ones are ordered by their text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import simple8b
from crease.llm.common import text_slices
from crease.llm.tokens import coder, split_by, with_end
from crease.runtime import fresh_path
from crease.sources.tables import read_table_file

PAGE_SCHEMA = (
    "part int, page int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "block_words array<int>, words binary, escapes binary"
)


def _page_writer(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, page, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for docs in text_slices(batch):
                ids, sizes = with_end(*coder(tokenizer).encode(docs.column("text")), end_id)
                words, block_words, escapes = simple8b.encode(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([page], pa.int32()),
                        pa.array([before], pa.int64()),
                        pa.array([len(ids)], pa.int64()),
                        pa.array([docs.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        pa.array([sizes], pa.list_(pa.int64())),
                        pa.array([block_words.astype(np.int32)], pa.list_(pa.int32())),
                        pa.array([words.astype("<u8").tobytes()], pa.binary()),
                        pa.array([escapes.astype("<u8").tobytes()], pa.binary()),
                    ],
                    names=["part", "page", "before", "n_tokens", "doc_ids", "doc_tokens", "block_words", "words", "escapes"],
                )
                page, before = page + 1, before + len(ids)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``text`` of all ``docs`` and write the ids, ``end_id`` after each document's, to ``path``."""
    order = [F.col("doc_id"), F.xxhash64("text")]
    laid = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    laid.mapInArrow(_page_writer(tokenizer, end_id), PAGE_SCHEMA).write.option("compression", "zstd").parquet(path)


def _page_reader(starts: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                sizes = np.array(page["doc_tokens"], np.int64)
                ids = simple8b.decode(
                    np.frombuffer(page["words"], "<u8"), np.array(page["block_words"]),
                    np.frombuffer(page["escapes"], "<u8"), page["n_tokens"],
                ).astype("<u4")
                first = starts[page["part"]] + page["before"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(page["doc_ids"], pa.int64()),
                        pa.array(first + np.cumsum(sizes) - sizes, pa.int64()),
                        pa.array([x.tobytes() for x in split_by(ids, sizes)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)``: each document's ids as little-endian 32-bit integers, and the number before it."""
    pages = spark.read.parquet(path)
    starts, before = {}, 0
    # One row for each task that wrote pages.
    for row in pages.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        starts[row["part"]] = before
        before += row["n"]
    return pages.mapInArrow(_page_reader(starts), "doc_id long, start long, ids binary")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the token files of ``documents``."""
    path = fresh_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table_file(spark, tables_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
