"""Scalar column functions."""

from pyspark.sql import functions as F

from crease.functions import scalar as S


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


def test_match_key_uses_the_file_name_only(spark):
    assert one(spark, S.match_key(F.col("v")), "matches/backup.2019/300172.json") == "300172"
    assert one(spark, S.match_key(F.col("v")), "matches/2016/300410 copy.json") == "300410 copy"


def test_iso_dates(spark):
    assert str(one(spark, S.iso_date(F.col("v")), "2018-04-18")) == "2018-04-18"
    assert one(spark, S.iso_date(F.col("v")), "18-04-2018") is None
    assert one(spark, S.iso_date(F.col("v")), "2018-02-30") is None
    dates = F.array(F.lit("18-04-2018"), F.lit("2018-12-31"), F.lit("2019-01-01"))
    assert str(one(spark, S.earliest_iso_date(dates), None)) == "2018-12-31"


def test_score_and_label_cleaning(spark):
    assert one(spark, S.to_long(S.strip_marker(F.col("v"))), "248*") == 248
    assert one(spark, S.to_long(S.strip_marker(F.col("v"))), "-") is None
    assert one(spark, S.extract_bracketed(F.col("v")), "D Batter (jr) (DDD)") == "jr"
    assert one(spark, S.extract_bracketed(F.col("v")), "C Batter") == ""
    assert one(spark, S.remove_bracketed(F.col("v")), "B Batter (XI/BBB)") == "B Batter"
    assert one(spark, S.remove_bracketed(F.col("v")), "D Batter (jr) (DDD)") == "D Batter"
    assert one(spark, S.keep_word_chars(F.col("v")), "248*") == "248"
    assert one(spark, S.keep_word_chars(F.col("v")), "-") == "-"


def test_overs_text_and_slots(spark):
    assert one(spark, S.overs_text(F.col("v")), 20, "v bigint") == "3.2"
    assert one(spark, S.array_slot(F.array(F.lit("a")), 1), None) is None
    arr = F.array(F.lit("b"), F.lit(None).cast("string"), F.lit("a"), F.lit("b"))
    assert one(spark, S.sorted_distinct(arr), None) == ["a", "b"]


def test_url_param(spark):
    url = "https://stats.example.org/engine/stats/index.html?class=3;size=200;page=2;template=results;type=batting"
    assert one(spark, S.url_param(F.col("v"), "class"), url) == "3"
    assert one(spark, S.url_param(F.col("v"), "page"), url) == "2"
