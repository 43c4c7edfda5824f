"""Streaming sources over landing folders and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.csv import BALL_SCHEMA
from crease.sources.tables import read_table_file


def match_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Match files as they land: ``(path, content, modified)``, oldest files first.

    ``path`` is the file's location below ``landing``.
    """
    root = landing.rstrip("/")
    df = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(root)
    )
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.select(
        F.substring_index(full, root.split("://")[-1] + "/", -1).alias("path"),
        F.col("value").alias("content"),
        F.convert_timezone(None, F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz")).alias("modified"),
    )


def ball_csv_stream(spark: SparkSession, landing: str, files_per_batch: int = 50) -> DataFrame:
    """Ball-by-ball CSV lines as files land, with the declared all-string schema."""
    df = (
        spark.readStream.schema(BALL_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(landing)
    )
    return df.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1))


def table_file_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet`` as a stream of its data files, oldest first."""
    # A stream's plain path must be a folder; a pattern also finds a table that is a single file.
    path = f"{tables_dir.rstrip('/')}/{name}.[p]arquet"
    reader = spark.readStream.schema(read_table_file(spark, tables_dir, name).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
