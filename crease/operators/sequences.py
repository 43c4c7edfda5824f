"""Positions within a key for keys of any size.

``row_number()`` over a window partitioned by the key sends all rows of a
key to one task, which a hot key (one team, one player) cannot afford.
``ordinal_within`` instead range-partitions the rows by key and order, so
a hot key is split across many tasks, checkpoints that layout once, counts
the rows of the key that continues from each earlier partition (one small
row per partition), and then numbers rows partition by partition in a
streaming pandas pass with the right starting offset. This is how
``zipWithIndex`` numbers rows, restricted to runs of equal keys.

Runs of consecutive rows (win streaks, spells with one team) then follow
from the positions with grouped aggregates, and sliding sums from a join
on ``(key, position)``, which spreads a hot key over the join's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.runtime import pickle_by_value, shared_dir

pickle_by_value(__name__)

_KEY = "_seq_key"
_PART = "_seq_part"
_NULL = "\u0000"


def _key_text(key: Sequence[str]):
    return F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit(_NULL)) for k in key])


def _offsets(summary: list) -> dict[int, int]:
    """Rows of each partition's first key that lie in earlier partitions."""
    offsets: dict[int, int] = {}
    prev_last, carry = None, 0
    for part, first, last, n_last, single in sorted(summary):
        start = carry if first == prev_last else 0
        offsets[part] = start
        carry = n_last + (start if single else 0)
        prev_last = last
    return offsets


def _numberer(name: str, offsets: dict[int, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev_key, prev_count = None, 0
        first = True
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[_KEY]
            if first:
                prev_key = keys.iloc[0]
                prev_count = offsets.get(int(pdf[_PART].iloc[0]), 0)
                first = False
            starts = keys.ne(keys.shift())
            group = starts.cumsum()
            pos = pdf.groupby(group, sort=False).cumcount() + 1
            carried = (group == 1) & (keys == prev_key)
            pos = pos + carried.astype("int64") * prev_count
            last_key = keys.iloc[-1]
            last_pos = int(pos.iloc[-1])
            prev_key, prev_count = last_key, last_pos
            out = pdf.drop(columns=[_KEY, _PART])
            out[name] = pos.astype("int64").values
            yield out

    return run


def ordinal_within(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str = "pos") -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row within ``key`` by ``order``."""
    key, order = list(key), list(order)
    shared_dir(df.sparkSession)
    laid = (
        df.withColumn(_KEY, _key_text(key))
        .repartitionByRange(_KEY, *order)
        .sortWithinPartitions(_KEY, *order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint()
    )
    per_key = laid.groupBy(_PART, _KEY).agg(F.count(F.lit(1)).alias("_n"))
    summary_rows = per_key.groupBy(_PART).agg(
        F.min(_KEY).alias("_first"), F.max(_KEY).alias("_last"),
        F.max_by("_n", _KEY).alias("_n_last"), (F.countDistinct(_KEY) == 1).alias("_single"),
    ).collect()
    offsets = _offsets([(r[_PART], r["_first"], r["_last"], r["_n_last"], r["_single"]) for r in summary_rows])
    schema = T.StructType([f for f in laid.schema.fields if f.name not in (_KEY, _PART)] + [T.StructField(name, T.LongType())])
    return laid.mapInPandas(_numberer(name, offsets), schema)
