"""Ball-by-ball CSV lines: reader, typing, quarantine and batter totals."""

import os

import brute
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.plans import balls_csv
from crease.sources.csv import BALL_COLUMNS, read_ball_csv


def write_csv(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def line(**over):
    # Made-up ball-by-ball lines for the test.
    base = {c: "" for c in BALL_COLUMNS}
    base.update(match_id="1001", season="2008", innings="1", ball="0.1", batting_team="Reds", striker="R One",
                bowler="B One", runs_off_bat="0", extras="0")
    base.update(over)
    return [base[c] for c in BALL_COLUMNS]


def test_reordered_header_is_an_error(spark, tmp_dir):
    src = os.path.join(tmp_dir, "csv")
    write_csv(src, "1001.csv", BALL_COLUMNS, [line()])
    swapped = list(BALL_COLUMNS)
    swapped[0], swapped[1] = swapped[1], swapped[0]
    write_csv(src, "1002.csv", swapped, [line()])
    with pytest.raises(Exception):
        read_ball_csv(spark, src).collect()


def test_typed_lines_against_plain_python(spark, odd):
    lines = brute.load(odd, "ball_rows")
    want = brute.ball_lines_typed(lines)
    typed = jobs.ball_csv_typed(spark, odd)
    got = sorted(tuple(r) for r in typed.select("match_id", "innings", "over", "delivery", "runs_off_bat").collect())
    assert got == sorted(want)


def test_batter_match_runs_csv_against_pandas(spark, odd):
    pdf = brute.load(odd, "ball_rows")
    cols = [c for c in pdf.columns]
    header = pd.Series({c: c for c in BALL_COLUMNS})
    stray = pdf[list(BALL_COLUMNS)].eq(header).all(axis=1)
    kept = pdf[~stray].drop_duplicates(subset=cols)
    num = kept["runs_off_bat"].str.strip().where(kept["runs_off_bat"].str.strip().str.fullmatch(r"[+-]?\d+").fillna(False))
    kept = kept.assign(_r=pd.to_numeric(num))
    want = {}
    for key, g in kept.groupby(["match_id", "batting_team", "striker", "season"], dropna=False):
        key = tuple(None if pd.isna(x) else x for x in key)
        vals = g["_r"].dropna()
        want[key] = int(vals.sum()) if len(vals) else None
    df = jobs.batter_match_runs_csv(spark, odd)
    got = {(r.match_id, r.batting_team, r.striker, r.season): r.runs for r in df.collect()}
    assert got == want
    ordered = [(r.match_id, r.batting_team) for r in df.collect()]
    assert ordered == sorted(ordered, key=lambda t: (t[0], (t[1] is not None, t[1] or "")))


def test_frequent_pairs_are_exact_counts(spark, odd):
    typed, _ = balls_csv.ball_csv_typed(spark.read.parquet(f"{odd}/ball_rows.parquet"))
    n = typed.count()
    pairs = typed.groupBy("striker", "bowler").count()
    want = {(r.striker, r.bowler): r["count"] for r in pairs.collect() if r["count"] >= 0.001 * n}
    got = {(r.striker, r.bowler): r.balls for r in balls_csv.frequent_matchups(typed, 0.001).collect()}
    assert got == want


def test_distinct_batters_estimate(spark, medium):
    typed, _ = balls_csv.ball_csv_typed(spark.read.parquet(f"{medium}/ball_rows.parquet"))
    exact = {r.season: r.n for r in typed.filter("striker is not null").groupBy("season")
             .agg(F.countDistinct("striker").alias("n")).collect()}
    est = {r.season: r.batters for r in jobs.approx_distinct_batters(spark, medium).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        if v < 100:
            assert est[k] == v
        else:
            assert abs(est[k] - v) <= 0.02 * v


def test_lines_are_dealt_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(balls_csv, "LINES_PER_TASK", 50)
    lines = spark.range(1000).selectExpr("cast(id % 900 as string) as ball", "if(id % 2 = 0, null, 'x') as bowler")
    parts = balls_csv.without_copies(lines, lines.columns).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 900
    assert len(parts) > 15 and max(r["count"] for r in parts) < 100
