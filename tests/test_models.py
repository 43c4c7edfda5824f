"""Learned views: rules of the chase model, held-out quality, role clusters."""

from pyspark.sql import functions as F

from crease import jobs
from crease.plans.models import held_out_quality, win_probability


def test_win_probability_laws_and_quality(spark, medium):
    states = jobs._chase_states(spark, medium).cache()
    scored = win_probability(states).cache()
    assert scored.filter((F.col("p_win") < 0) | (F.col("p_win") > 1) | F.col("p_win").isNull()).count() == 0
    assert scored.filter((F.col("runs_needed") <= 0) & (F.col("p_win") != 1.0)).count() == 0
    exhausted = (F.col("runs_needed") > 0) & ((F.col("balls_left") <= 0) | (F.col("wickets_left") <= 0))
    assert scored.filter(exhausted & (F.col("p_win") != 0.0)).count() == 0
    base = states.filter("season <= 2020").agg(F.avg("label")).first()[0]
    q = held_out_quality(scored, base)
    assert q["log_loss"] < q["base_log_loss"]
    assert q["auc"] >= 0.75
    key = scored.select("match_id", "over", "ball_no")
    assert key.count() == key.distinct().count()


def test_role_clusters_cover_every_player_once(spark, odd):
    roles = jobs.player_role_clusters(spark, odd)
    assert roles.count() == roles.select("player").distinct().count()
    assert set(r.role for r in roles.select("role").distinct().collect()) <= {"batter", "bowler", "all-rounder", "lower order"}


def test_name_matching_levels(spark):
    from crease.plans.linkage import name_matches

    # Made-up player names for the test.
    canonical = spark.createDataFrame([("JP Dumont",), ("A Kowalski",), ("I Holgu",), ("R Perez",)], "name string")
    names = spark.createDataFrame(
        [("pages", "jp  dumont"), ("pages", "J.P. Dumont"), ("csv", "A Kowalsky"), ("csv", "K Holgu"),
         ("pages", "R Pérez"), ("csv", "Nobody Here")],
        "source string, name string",
    )
    got = {(r.name): (r.matched_name, r.method) for r in name_matches(names, canonical).collect()}
    assert got["jp  dumont"] == ("JP Dumont", "normalised")
    assert got["J.P. Dumont"] == ("JP Dumont", "loose")
    assert got["R Pérez"] == ("R Perez", "loose")
    assert got["A Kowalsky"] == ("A Kowalski", "edit")
    assert got["K Holgu"] == (None, "none")
    assert got["Nobody Here"] == (None, "none")
