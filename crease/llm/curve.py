"""Documents laid out along a Hilbert curve over their metadata.

Each dimension is cut into ranges of about equal counts, and documents are
stored in the order in which a Hilbert curve visits the cells. Neighbours on
the curve are near in every dimension, so each file covers a small box and the
minima and maxima in its footer let a filter on any dimension skip most files.
Shards are runs of this order with equal numbers of documents.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import free_name
from crease.runtime import fresh_path
from crease.sources.tables import read_table_file

BITS = 6


def hilbert_index(axes: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of cells given by one integer below ``2**bits`` per dimension."""
    x = [np.array(axis, np.int64) for axis in axes]
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for i in range(len(x)):
            high = (x[i] & step) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
        step >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    step = 1 << (bits - 1)
    while step > 1:
        turn = np.where((x[-1] & step) > 0, turn ^ (step - 1), turn)
        step >>= 1
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | ((axis ^ turn) >> bit & 1)
    return index


def _numbers(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a number in the same order: for text, the six bytes after what all values begin with."""
    texts = [c for c in dimensions if dict(docs.dtypes)[c] == "string"]
    ends = docs.agg(*[F.array(F.hex(F.min(c)), F.hex(F.max(c))).alias(c) for c in texts]).first() if texts else {}
    out = []
    for c in dimensions:
        if c in texts:
            begin = len(os.path.commonprefix([x or "" for x in ends[c]]))
            out.append(F.conv(F.rpad(F.substring(F.hex(c), begin + 1, 12), 12, "0"), 16, 10).cast("double"))
        else:
            out.append(F.col(c).cast("double"))
    return out


def curve_place(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """Each row's place on the curve; null values lie in the first cell of their dimension."""
    numbers = _numbers(docs, dimensions)
    steps = F.lit([k / (1 << bits) for k in range(1, 1 << bits)])
    cuts = docs.agg(*[F.percentile_approx(x, steps, 10_000).alias(f"_{k}") for k, x in enumerate(numbers)]).first()
    cuts = [np.array(x or [], float) for x in cuts]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(cut, x.fillna(-np.inf), side="left") for cut, x in zip(cuts, columns)]
        return pd.Series(hilbert_index(cells, bits))

    return place(*numbers)


def write_curve(docs: DataFrame, path: str, dimensions: list[str], bits: int = BITS) -> None:
    """Store all columns of ``docs`` in curve order, rows of one cell by ``doc_id``.

    A last column is added: the cell, and the row's place among the written partitions.
    """
    own = free_name("curve", docs.columns)
    laid = docs.withColumn(own, curve_place(docs, dimensions, bits)).repartitionByRange(own, "doc_id").sortWithinPartitions(own, "doc_id")
    place = F.struct(F.col(own).alias("cell"), F.monotonically_increasing_id().alias("place"))
    laid.withColumn(own, place).write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str, shards: int) -> DataFrame:
    """Rows stored by ``write_curve`` with their ``shard`` and their ``slot`` in it; sizes differ by one at most.

    If the rows have a column of one of these names, the new one gets underscores at its end.
    """
    rows = spark.read.parquet(path)
    *names, own = rows.columns
    place = rows[own]["place"]
    part = F.shiftright(place, 33)
    starts, total = [], 0
    # One row for each task that wrote.
    for row in rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        starts.append((row["part"], total))
        total += row["n"]
    before = spark.createDataFrame(starts, "part long, rows long")
    at = before["rows"] + place.bitwiseAND((1 << 33) - 1)
    shard = F.floor(at * shards / max(total, 1)).cast("int")
    slot = at - F.ceil(shard * total / F.lit(shards)).cast("long")
    return rows.join(before, part == before["part"]).select(
        *[rows[name] for name in names], shard.alias(free_name("shard", names)), slot.alias(free_name("slot", names))
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each of the ``documents`` in curve order over source, language and length."""
    path = fresh_path(spark, "curve")
    write_curve(read_table_file(spark, tables_dir, "documents"), path, ["source", "lang", "n_chars"])
    return read_shards(spark, path, 16).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
