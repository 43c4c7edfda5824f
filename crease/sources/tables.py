"""Reading and writing stored tables: by path, by catalog name, as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crease.runtime import fresh_path


def read_table_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a stored table by location."""
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table."""
    return spark.table(name)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace a catalog table's rows and schema, creating its database if missing."""
    if "." in name:
        ensure_database(df.sparkSession, name.split(".", 1)[0])
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.saveAsTable(name)


def overwrite_partitioned(df: DataFrame, name: str, by: list[str], fmt: str = "parquet") -> None:
    """As ``overwrite_table``, laid out in one folder per value of ``by``."""
    if "." in name:
        ensure_database(df.sparkSession, name.split(".", 1)[0])
    # Static mode: every existing partition is replaced, whatever the session default is.
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.saveAsTable(name)


def write_path(df: DataFrame, path: str, fmt: str = "parquet", by: Sequence[str] = ()) -> None:
    """Write to a new location, in one folder per value of ``by`` if given; an existing target raises instead of being replaced."""
    df.write.format(fmt).mode("errorifexists").partitionBy(*by).save(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows as CSV files that each start with a header line."""
    df.write.mode("append").option("header", True).csv(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back, for results that are read several times."""
    path = fresh_path(df.sparkSession, name)
    write_path(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
