"""Incremental tables kept as per-batch slices, read as their current state.

Parquet has no row-level delete, so a table that must absorb corrections
(a match re-delivered with changed balls) is stored as immutable slices,
one folder per micro-batch or upsert batch (``batch_id=<n>``). Each row
carries the version of the document it came from; reading keeps, per key,
only the rows of the newest version. Writing a slice overwrites just that
folder, so replaying a batch after a failure writes the same slice again
and changes nothing, and rows of keys a batch does not touch are never
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def slice_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_slice(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's slice."""
    df.write.mode("overwrite").parquet(slice_path(root, batch_id))


def read_slices(spark: SparkSession, root: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def newest_per_key(df: DataFrame, key: str, version: list[str]) -> DataFrame:
    """Rows of the newest version of every key (all rows of that version).

    A version written by two slices (a batch re-run under a new id) is read
    from the later slice only. One small row per key says which version is
    newest; the rows themselves are only filtered by it.
    """
    this = F.struct(*version, "batch_id")
    newest = df.groupBy(F.col(key).alias("_key")).agg(F.max(this).alias("_newest"))
    return df.join(newest, F.col(key).eqNullSafe(F.col("_key")) & this.eqNullSafe(F.col("_newest")), "left_semi")
