"""Streaming jobs: CSV ingestion, daily arrivals and season run totals.

Each job takes a streaming DataFrame (``crease.streaming.sources`` has one for
landing folders and one for stored tables) and is a Structured Streaming query
whose progress lives in a checkpoint folder, so stopping and restarting it
resumes at the first unprocessed file. Outputs that must absorb corrections are incremental
tables of per-batch slices (``crease.streaming.incremental``): a replayed
micro-batch rewrites its own slice, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.scalar import latest_iso_date
from crease.plans import balls_csv, matches
from crease.plans.balls_csv import BALL_CSV_TYPED_SQL
from crease.plans.matches import BALLS_SQL
from crease.plans.records import ball_total
from crease.plans.teams import TOTAL_SQL
from crease.sources.csv import BALL_COLUMNS
from crease.sources.documents import bronze_documents
from crease.streaming.incremental import newest_per_key, read_slices, write_slice


def _line_key():
    parts = [F.coalesce(F.col(c), F.lit("\u0000")) for c in BALL_COLUMNS]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def start_csv_ingest(
    lines: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the typed-ball and quarantine streams over streamed CSV lines.

    Good lines are de-duplicated across micro-batches by a hash of their raw
    columns (file name excluded) held in the query's state store; both sinks
    are file sinks whose commit log makes each micro-batch land once.
    """
    classified = balls_csv.classify(lines)
    good = (
        classified.filter(F.col("reason").isNull())
        .withColumn("_line", _line_key())
        .dropDuplicates(["_line"])
    )
    typed = balls_csv.typed_rows(good)
    bad = classified.filter(F.col("reason").isNotNull()).select(*BALL_COLUMNS, "file_name", "reason")

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start(path)

    return [start(typed, typed_path, "typed"), start(bad, quarantine_path, "quarantine")]


def _arrival_partials(files: DataFrame, late_days: int) -> DataFrame:
    bronze = bronze_documents(files)
    day = F.to_date("modified")
    last = latest_iso_date(F.col("info.dates"))
    late = F.coalesce(F.datediff(day, last) > late_days, F.lit(False))
    return bronze.groupBy(day.alias("day"), "match_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("is_valid"), 1).otherwise(0)).cast("bigint").alias("valid"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late"),
    )


def start_daily_arrivals(
    files: DataFrame, state_root: str, checkpoint: str, late_days: int = 30, available_now: bool = True
) -> StreamingQuery:
    """Start the arrivals stream: per micro-batch, partial counts per day and match."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_slice(_arrival_partials(batch, late_days), state_root, batch_id)

    w = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def daily_arrivals(spark: SparkSession, state_root: str) -> DataFrame:
    """Current per-day counts from the stream's partials; late files are simply added in."""
    p = read_slices(spark, state_root)
    return p.groupBy("day").agg(
        F.sum("files").alias("files"),
        F.sum("valid").alias("valid"),
        F.sum("late").alias("late"),
        F.countDistinct("match_id").alias("matches"),
    )


def _season_contributions(files: DataFrame) -> DataFrame:
    """Per match (its newest document in this batch) and batting team: season and runs."""
    current = matches.current_of_files(files)
    balls = matches.silver_rows(current)
    versions = current.select("match_id", F.col("modified").alias("doc_modified"), F.col("path").alias("doc_path"))
    per_team = (
        balls.filter(F.col("innings_no").isNotNull())
        .groupBy("match_id", "season", "team")
        .agg(F.sum(ball_total()).cast("bigint").alias("runs"))
    )
    # A match whose document has no balls still replaces older rows.
    return versions.join(per_team, "match_id", "left")


def start_season_runs(files: DataFrame, state_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the season-runs stream: each batch stores its matches' newest contributions."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_slice(_season_contributions(batch), state_root, batch_id)

    w = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def season_runs(spark: SparkSession, state_root: str) -> DataFrame:
    """Season totals per batting team, each match counted by its newest document only."""
    contributions = read_slices(spark, state_root)
    current = newest_per_key(contributions, "match_id", ["doc_modified", "doc_path"])
    return (
        current.filter(F.col("team").isNotNull() | F.col("runs").isNotNull())
        .groupBy("season", "team")
        .agg(F.sum("runs").alias("runs"), F.countDistinct("match_id").alias("matches"))
    )


#: DuckDB: the checked columns of the typed table the CSV stream ends with.
CSV_INGEST_STREAM_SQL = f"""
SELECT match_id, innings, "over", delivery, batting_team, striker, bowler, runs_off_bat, extras, wicket_type
FROM ({BALL_CSV_TYPED_SQL})
"""

#: Files landing per day with validity, lateness and distinct match keys.
DAILY_ARRIVALS_STREAM_SQL = """
WITH f AS (
  SELECT path, modified, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS match_id,
         coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END, false) AS ok,
         CASE WHEN json_valid(content) THEN list_max(list_transform(json_extract_string(content, '$.info.dates[*]'),
             lambda d: CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d AS DATE) END)) END
           AS last_date
  FROM match_files
)
SELECT CAST(modified AS DATE) AS day, count(*) AS files, CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS valid,
       CAST(sum(CASE WHEN date_diff('day', last_date, CAST(modified AS DATE)) > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       count(DISTINCT match_id) AS matches
FROM f GROUP BY CAST(modified AS DATE)
"""

#: Season run totals per batting team from the current documents.
SEASON_RUNS_STREAM_SQL = f"""
SELECT season, team, CAST(sum({TOTAL_SQL}) AS BIGINT) AS runs, count(DISTINCT match_id) AS matches
FROM ({BALLS_SQL}) GROUP BY season, team
"""
