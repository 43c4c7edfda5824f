"""Ball-by-ball CSV files: declared all-string schema, header checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Columns of the ball-by-ball CSV files, in file order.
BALL_COLUMNS = (
    "match_id", "season", "start_date", "venue", "innings", "ball", "batting_team", "bowling_team",
    "striker", "non_striker", "bowler", "runs_off_bat", "extras", "wides", "noballs", "byes", "legbyes",
    "penalty", "wicket_type", "player_dismissed", "other_wicket_type", "other_player_dismissed",
)

BALL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BALL_COLUMNS])
#: Files that also name, in every line, the file that it came from.
FILED_BALL_SCHEMA = T.StructType([*BALL_SCHEMA.fields, T.StructField("file_name", T.StringType())])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of CSV files with headers.

    With a schema, every file's header must list the schema's columns in
    order (``enforceSchema`` off), so a file with reordered columns fails
    instead of being silently misaligned. Without one, all columns are
    strings named by the header.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def read_ball_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ball-by-ball CSV lines as strings, plus the source file name."""
    from pyspark.sql import functions as F

    df = read_csv(spark, path, BALL_SCHEMA)
    return df.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1))
