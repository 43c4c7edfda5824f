"""Physical layout: re-partitioning, even parts of uneven keys, and reports of how rows are spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Keys with less than this part of a mean part are packed in bundles.
_SMALL = 64


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin shuffle into ``n`` partitions of even size."""
    return df.repartition(n)


#: Parts up to which Spark shuffles a task's rows without sorting them in memory first.
UNSORTED_PARTS = 200


def deal(df: DataFrame, rows: int, most: int, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns``, about ``rows`` rows to a part, or up to ``most`` to have no more than ``UNSORTED_PARTS``.

    With more parts, each task that reads ``df`` holds all rows of its split
    while it sorts them by part. A split is measured by its compressed size, and
    its rows can take many times that room.
    """
    count = df.count()
    parts = max(min(-(-count // rows), UNSORTED_PARTS), -(-count // most))
    return df.repartition(parts, *columns) if parts > 1 else df.repartition(*columns)


def compact(df: DataFrame, n: int) -> DataFrame:
    """Merge into at most ``n`` partitions without a shuffle."""
    return df.coalesce(n)


def even_parts(df: DataFrame, key: str, parts: int, name: str = "part") -> DataFrame:
    """``df`` with a part from 0 to ``parts - 1`` for each row, so that parts are even although keys are not.

    A key with up to the mean number of rows lies in one part. A larger one is
    split by a hash of its rows into as many pieces as it has means, rounded
    up. Pieces are laid end to end, and the middle of a piece decides its part,
    so no part reaches twice the mean. Only equal rows cannot be told apart:
    they stay together.

    Small keys are packed in bundles first, so the number of pieces follows
    ``parts`` and not the number of keys. A null key is a key of its own.
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    mean = (df.count() or 1) / parts
    bundle = F.when(F.col("_n") * _SMALL < mean, F.pmod(F.xxhash64("_key"), F.lit(_SMALL * parts)))
    split = counts.select("_key", bundle.alias("_bundle"), F.ceil(F.col("_n") / mean).alias("_pieces"))
    salt = F.pmod(F.xxhash64(*df.columns), F.col("_pieces"))
    own = F.when(F.col("_bundle").isNull(), F.struct(F.col(key).alias("key"), salt.alias("salt")))
    pieces = df.join(split, df[key].eqNullSafe(split["_key"])).withColumn("_piece", F.struct("_bundle", own.alias("own")))
    order = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, 0)
    sized = pieces.groupBy("_piece").agg(F.count(F.lit(1)).alias("_rows"))
    middle = F.sum("_rows").over(order) - F.col("_rows") / 2
    placed = sized.select(F.col("_piece").alias("_placed"), F.floor(middle / mean).cast("int").alias(name))
    return pieces.join(placed, F.col("_piece").eqNullSafe(F.col("_placed"))).select(*[df[c] for c in df.columns], name)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows in every non-empty partition of a DataFrame, computed on the executors."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def table_profile(spark: SparkSession, name: str, partition_columns: list[str] | None = None) -> DataFrame:
    """Rows, data files and bytes of a stored table, per partition value if given."""
    from crease.pipelines import partition_storage

    table = spark.table(name)
    cols = partition_columns or []
    if not cols:
        return partition_storage(table.withColumn("_all", F.lit(True)), "_all").drop("_all")
    key = F.struct(*cols).alias("_key")
    return partition_storage(table.withColumn("_key", key), "_key").select("_key.*", "rows", "files", "bytes")
