"""Which landed files count as match documents; all texts are made up for the test."""

import json

from crease import jobs
from crease.plans.quality import info_key_profile
from crease.sources.documents import bronze_documents

GOOD = json.dumps({"meta": {"revision": 1}, "info": {"season": 2018}}, indent=1)


def test_only_a_single_object_is_valid(spark):
    texts = {
        "good": GOOD, "crlf": GOOD.replace("\n", "\r\n"), "spaces": f"  {GOOD}\n", "odd type": '{"info": 3}',
        "trailing": GOOD + " more", "two": GOOD + GOOD, "listed": f"{GOOD},{GOOD}", "array": f"[{GOOD}]",
        "cut": GOOD[:-4], "empty": "", "null": None, "number": "12",
    }
    files = spark.createDataFrame(list(texts.items()), "path string, content string").selectExpr(
        "path", "content", "timestamp_ntz '2020-01-01 00:00:00' AS modified"
    )
    valid = {r["path"] for r in bronze_documents(files).filter("is_valid").collect()}
    assert valid == {"good", "crlf", "spaces", "odd type"}


def test_key_profile_has_every_level(spark):
    nested = 1
    for level in range(25, 0, -1):
        nested = {f"k{level}": nested}
    files = spark.createDataFrame([("a.json", json.dumps({"info": nested}))], "path string, content string")
    assert info_key_profile(files).count() == 25


def test_header_lines_are_no_players(spark, medium):
    names = {r["name"] for r in jobs.learned_name_matching(spark, medium).select("name").distinct().collect()}
    assert names and not names & {"striker", "non_striker", "bowler"}
