"""Match-document jobs against plain-Python oracles on real and odd inputs."""

import brute
import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from crease import jobs
from crease.plans import matches

FOLDERS = ["odd", "medium"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    files = brute.load(folder, "match_files")
    return folder, brute.current_docs(files), files


def test_match_header(spark, case):
    folder, docs, _ = case
    want = [brute.header(k, d) for k, d in docs.items()]
    assert_same(jobs.match_header(spark, folder), want, matches.HEADER_COLUMNS)


def test_delivery_rows(spark, case):
    folder, docs, _ = case
    rows = brute.all_deliveries(docs)
    df = jobs.delivery_rows(spark, folder)
    assert df.columns == list(matches.DELIVERY_COLUMNS)
    assert_same(df, rows, matches.DELIVERY_COLUMNS)


def test_delivery_key_is_unique(spark, case):
    folder, _, _ = case
    df = jobs.delivery_rows(spark, folder).filter(F.col("innings_no").isNotNull())
    assert df.count() == df.select("match_id", "innings_no", "over", "ball_no").distinct().count()


def test_delivery_wicket_rows_count(spark, case):
    folder, docs, _ = case
    want = sum(max(1, r.get("wicket_count") or 0) for r in brute.all_deliveries(docs))
    assert jobs.delivery_wicket_rows(spark, folder).count() == want


def test_silver_keeps_every_ball_once(spark, case):
    folder, docs, _ = case
    silver = jobs.silver_deliveries(spark, folder)
    rows = brute.all_deliveries(docs)
    assert silver.count() == len(rows)
    assert silver.agg(F.sum("runs")).first()[0] == sum(r.get("runs") or 0 for r in rows)
    assert silver.filter(F.col("extras_wides").isNull()).count() == 0


def test_batter_innings(spark, case):
    folder, docs, _ = case
    cols = ["match_id", "innings_no", "team", "batter", "runs", "balls", "fours", "sixes", "out", "how_out"]
    assert_same(jobs.batter_innings(spark, folder), brute.batter_innings(docs), cols)


def test_team_innings_totals(spark, case):
    folder, docs, _ = case
    cols = ["match_id", "innings_no", "team", "super_over", "runs", "extras", "wickets", "legal_balls", "overs", "run_rate"]
    assert_same(jobs.team_innings_totals(spark, folder), brute.team_innings_totals(docs), cols)


def test_bowler_match_figures(spark, case):
    folder, docs, _ = case
    cols = ["match_id", "innings_no", "bowler", "legal_balls", "overs", "maidens", "runs_conceded", "wickets", "wides", "noballs"]
    assert_same(jobs.bowler_match_figures(spark, folder), brute.bowler_match_figures(docs), cols)


def test_partnerships(spark, case):
    folder, docs, _ = case
    cols = ["match_id", "innings_no", "wicket_no", "batter_1", "batter_2", "runs", "balls", "ended_by_wicket"]
    assert_same(jobs.partnerships(spark, folder), brute.partnerships(docs), cols)


def test_fall_of_wickets(spark, case):
    folder, docs, _ = case
    cols = ["match_id", "innings_no", "wicket_no", "score", "over_ball", "player_out", "kind"]
    assert_same(jobs.fall_of_wickets(spark, folder), brute.fall_of_wickets(docs), cols)


def test_flatten_row_counts(spark, case):
    folder, _, files = case
    want = []
    for path, content in zip(files["path"], files["content"]):
        doc = brute.parse(content)
        if doc is None:
            continue
        info = brute.flatten_count(doc.get("info"), name="info")
        inns = brute.flatten_count(doc.get("innings"), name="innings")
        want.append({"path": path, "rows": brute.flatten_count(doc), "info_rows": info, "innings_rows": inns})
    assert_same(jobs.flatten_row_counts(spark, folder), want, ["path", "rows", "info_rows", "innings_rows"])


def test_corrupt_files_are_those_json_rejects(spark, case):
    folder, _, files = case
    want = {p for p, c in zip(files["path"], files["content"]) if brute.parse(c) is None}
    got = {r.path for r in jobs.corrupt_document_quarantine(spark, folder).collect()}
    assert got == want


def test_current_document_wins_by_modified_then_path(spark, case):
    folder, docs, _ = case
    revs = {r.match_id: r.current_revision for r in jobs.document_revisions(spark, folder).collect()}
    for k, d in docs.items():
        assert revs[k] == (d.get("meta") or {}).get("revision")


def test_curated_table_equals_silver_without_the_dropped_columns(spark, case):
    folder, _, _ = case
    curated = jobs.curated_match_balls(spark, folder)
    silver = jobs.silver_deliveries(spark, folder).drop("balls_per_over", "match_type", "gender", "team_type",
                                                        "reserve_umpires")
    assert curated.columns == silver.columns
    assert curated.exceptAll(silver).count() == 0 and silver.exceptAll(curated).count() == 0


def test_season_profile_counts_silver_rows(spark, case):
    folder, _, _ = case
    silver = jobs.silver_deliveries(spark, folder)
    want = {r.season: r["count"] for r in silver.groupBy("season").count().collect()}
    prof = jobs.silver_season_profile(spark, folder).collect()
    assert {r.season: r.rows for r in prof} == want
    assert all(r.files > 0 and r.bytes > 0 for r in prof)


def test_innings_quartiles_are_close_in_rank(spark, case):
    folder, docs, _ = case
    from collections import defaultdict

    totals = {(r["match_id"], r["innings_no"]): r["runs"] for r in brute.team_innings_totals(docs)}
    groups = defaultdict(list)
    for k, d in docs.items():
        if (k, 1) in totals:
            info = d.get("info") or {}
            groups[(info.get("venue"), info.get("match_type"))].append(totals[(k, 1)])
    for r in jobs.approx_innings_quantiles(spark, folder).collect():
        xs = sorted(groups[(r.venue, r.match_type)])
        assert r.innings == len(xs)
        for q, v in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert v in xs
            lo, hi = xs.index(v), len(xs) - 1 - xs[::-1].index(v)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 1 + 0.01 * len(xs)
