"""Streaming jobs end in the same state as their batch counterparts."""

import os
from collections import Counter

from pyspark.sql import functions as F

from crease import jobs
from crease.plans.records import ball_total
from crease.runtime import fresh_path as scratch
from crease.streaming import jobs as streams
from crease.streaming.sources import match_file_stream, table_file_stream


def sliced(spark, folder, name, work, files, per_batch):
    """The table as a stream of several files."""
    spark.read.parquet(f"{folder}/{name}.parquet").repartition(files).write.parquet(f"{work}/{name}.parquet")
    return table_file_stream(spark, work, name, per_batch)


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_csv_stream_equals_batch_typing_and_survives_restart(spark, medium):
    import time

    from crease.plans import balls_csv

    work = scratch(spark, "t-csv")
    lines = sliced(spark, medium, "ball_rows", work, 30, 5)
    typed, bad, ck = (os.path.join(work, d) for d in ("typed", "bad", "ck"))
    # The first run is stopped once a micro-batch has committed; the second resumes from the checkpoint.
    first = streams.start_csv_ingest(lines, typed, bad, ck, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not all(q.lastProgress for q in first):
        time.sleep(0.5)
    for q in first:
        q.stop()
    assert spark.read.parquet(typed).count() < jobs.ball_csv_typed(spark, medium).count()
    for q in streams.start_csv_ingest(lines, typed, bad, ck):
        q.awaitTermination()
    batch = jobs.ball_csv_typed(spark, medium)
    cols = batch.columns
    assert rows(spark.read.parquet(typed), cols) == rows(batch, cols)
    _, batch_bad = balls_csv.ball_csv_typed(spark.read.parquet(f"{medium}/ball_rows.parquet"))
    bad_cols = ["match_id", "ball", "reason"]
    assert rows(spark.read.parquet(bad), bad_cols) == rows(batch_bad, bad_cols)


def test_season_runs_stream_equals_batch(spark, small):
    work = scratch(spark, "t-season")
    files = sliced(spark, small, "match_files", work, 8, 2)
    state, ck = os.path.join(work, "state"), os.path.join(work, "ck")
    streams.start_season_runs(files, state, ck).awaitTermination()
    got = streams.season_runs(spark, state)
    silver = jobs.silver_deliveries(spark, small).filter(F.col("innings_no").isNotNull())
    want = silver.groupBy("season", "team").agg(
        F.sum(ball_total()).alias("runs"), F.countDistinct("match_id").alias("matches")
    )
    assert rows(got, ["season", "team", "runs", "matches"]) == rows(want, ["season", "team", "runs", "matches"])


def test_daily_arrivals_stream_counts_every_file(spark, small):
    work = scratch(spark, "t-arrivals")
    files = sliced(spark, small, "match_files", work, 8, 2)
    state, ck = os.path.join(work, "state"), os.path.join(work, "ck")
    streams.start_daily_arrivals(files, state, ck).awaitTermination()
    # A rerun over the same checkpoint finds nothing new and changes nothing.
    streams.start_daily_arrivals(files, state, ck).awaitTermination()
    got = streams.daily_arrivals(spark, state)
    landed = spark.read.parquet(f"{small}/match_files.parquet")
    assert got.agg(F.sum("files")).first()[0] == landed.count()
    want = landed.groupBy(F.to_date("modified").alias("day")).agg(F.count(F.lit(1)).alias("files"))
    assert rows(got, ["day", "files"]) == rows(want, ["day", "files"])


def test_upsert_equals_full_silver(spark, small):
    full = jobs.silver_deliveries(spark, small)
    cols = ["match_id", "innings_no", "over", "ball_no", "runs", "season"]
    for cutoff, n in (("2015-01-01", 3), ("2030-01-01", 1), ("2000-01-01", 4)):
        got = jobs.silver_match_upsert(spark, small, cutoff, n)
        assert rows(got, cols) == rows(full, cols)


def test_season_runs_stream_resumes_after_a_stop(spark, small):
    import time

    work = scratch(spark, "t-season-restart")
    files = sliced(spark, small, "match_files", work, 8, 2)
    state, ck = os.path.join(work, "state"), os.path.join(work, "ck")
    q = streams.start_season_runs(files, state, ck, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not q.lastProgress:
        time.sleep(0.5)
    q.stop()
    streams.start_season_runs(files, state, ck).awaitTermination()
    got = streams.season_runs(spark, state)
    silver = jobs.silver_deliveries(spark, small).filter(F.col("innings_no").isNotNull())
    want = silver.groupBy("season", "team").agg(
        F.sum(ball_total()).alias("runs"), F.countDistinct("match_id").alias("matches")
    )
    assert rows(got, ["season", "team", "runs", "matches"]) == rows(want, ["season", "team", "runs", "matches"])


def test_match_files_landing_in_a_folder_keep_their_day_in_any_time_zone(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    for name, text, modified in (
        ("1.json", '{"info": {"dates": ["2019-11-01"]}}', 1577836800),  # 2020-01-01 00:00 UTC
        ("2.json", '{"info": ', 1577836799),
    ):
        with open(os.path.join(landing, name), "w") as f:
            f.write(text)
        os.utime(os.path.join(landing, name), (modified, modified))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        streams.start_daily_arrivals(match_file_stream(spark, landing), f"{tmp_dir}/state", f"{tmp_dir}/ck").awaitTermination()
        got = {(str(r.day), r.files, r.valid, r.late) for r in streams.daily_arrivals(spark, f"{tmp_dir}/state").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {("2020-01-01", 1, 1, 1), ("2019-12-31", 1, 0, 0)}
