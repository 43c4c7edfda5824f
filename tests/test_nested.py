"""Flattening operators and the match pipeline on small hand-written documents."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T
from crease.plans import matches
from crease.sources.documents import bronze_documents

DOC_1001 = {
    "info": {
        "dates": ["2008-04-18"], "teams": ["Reds", "Blues"], "officials": {"umpires": ["Z Ump", "A Ump"]},
        "players": {"Reds": ["R One", "R Two"], "Blues": ["B One", "B Two"]},
        "registry": {"R One": "r1", "B One": "b1"},
    },
    "innings": [
        {"team": "Reds", "overs": [{"over": 0, "deliveries": [
            {"batter": "R One", "runs": 0}, {"batter": "R One", "runs": 0}, {"batter": "R One", "runs": 4},
            {"batter": "R Two", "runs": 0, "extras": {"wides": 1}}]}]},
        {"team": "Blues", "overs": [{"over": 0, "deliveries": [
            {"batter": "B One", "runs": 6}, {"batter": "B One", "runs": 0, "wickets": [{"kind": "caught"}]}]}]},
    ],
}
DOC_1002 = {
    "info": {"dates": ["2008-12-31", "2009-01-01"], "teams": ["Greens", "Reds"],
             "officials": {"umpires": ["A Ump"]}, "event": {"stage": "Final"}},
    "innings": [{"team": "Greens", "overs": [{"over": 0, "deliveries": [
        {"batter": "G One", "runs": 1, "extras": {"noballs": 1}},
        {"batter": "G One", "runs": 2, "wickets": [{"kind": "run out"}, {"kind": "retired"}]}]}]}],
}
DOC_1003 = {"info": {"dates": ["2009-05-01"], "teams": ["Blues", "Greens"],
                     "officials": {"umpires": ["A Ump", "M Ump"]}}, "innings": []}
DOCS = {"1001": DOC_1001, "1002": DOC_1002, "1003": DOC_1003}


def files_frame(spark, extra=()):
    rows = [(f"matches/2008/{k}.json", json.dumps(v, indent=1), dt.datetime(2024, 1, 1)) for k, v in DOCS.items()]
    rows += list(extra)
    return spark.createDataFrame(rows, "path string, content string, modified timestamp_ntz")


def inferred(spark, key):
    return spark.read.json(spark.sparkContext.parallelize([json.dumps(DOCS[key])]))


def test_match_pipeline_on_hand_written_documents(spark):
    current = matches.current_documents(bronze_documents(files_frame(spark)))
    header = {r.match_id: r for r in matches.match_header(current).collect()}
    assert (header["1001"].umpire_1, header["1001"].umpire_2) == ("A Ump", "Z Ump")
    assert (header["1002"].umpire_1, header["1002"].umpire_2) == ("A Ump", None)
    assert (header["1001"].team_a, header["1001"].team_b) == ("Blues", "Reds")
    assert [header[k].season for k in ("1001", "1002", "1003")] == [2008, 2008, 2009]
    assert [header[k].event_stage for k in ("1001", "1002", "1003")] == ["League", "Final", "League"]
    balls = matches.delivery_rows(current)
    counts = {r.match_id: r["count"] for r in balls.groupBy("match_id").count().collect()}
    assert counts == {"1001": 6, "1002": 2, "1003": 1}
    wickets = {r.match_id: r["count"] for r in matches.delivery_wicket_rows(current).groupBy("match_id").count().collect()}
    assert wickets == {"1001": 6, "1002": 3, "1003": 1}
    silver = matches.silver_rows(current)
    runs = {r.match_id: r.runs for r in silver.groupBy("match_id").agg(F.sum("runs").alias("runs")).collect()}
    assert runs == {"1001": 10, "1002": 3, "1003": None}
    placeholder = silver.filter("match_id = '1003'").first()
    assert placeholder.innings_no is None and placeholder.extras_byes == 0 and placeholder.wicket_count is None


def test_identical_balls_stay_separate(spark):
    current = matches.current_documents(bronze_documents(files_frame(spark)))
    first_over = matches.delivery_rows(current).filter("match_id = '1001' and innings_no = 1").orderBy("ball_no")
    assert [r.ball_no for r in first_over.collect()] == [1, 2, 3, 4]


def test_truncated_and_late_copies(spark):
    # Made-up files for the test: a truncated newer copy and a corrected update.
    text = json.dumps(DOC_1002)
    update = dict(DOC_1002, meta={"revision": 2})
    extra = [
        ("matches/backup.2008/1002.json", text[:40], dt.datetime(2025, 1, 1)),
        ("matches/updates/1002.json", json.dumps(update), dt.datetime(2024, 6, 1)),
        ("matches/2009/1004 copy.json", "{\r\n\"info\": {}}\r\n", dt.datetime(2024, 1, 1)),
    ]
    bronze = bronze_documents(files_frame(spark, extra))
    keys = {r.path: (r.match_id, r.is_valid) for r in bronze.collect()}
    assert keys["matches/backup.2008/1002.json"] == ("1002", False)
    assert keys["matches/2009/1004 copy.json"] == ("1004 copy", True)
    current = matches.current_documents(bronze)
    assert current.filter("match_id = '1002'").first().path == "matches/updates/1002.json"
