"""Generic column, reshape, layout and I/O operators."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from crease.operators import columns as C
from crease.operators import graph
from crease.operators import layout as L
from crease.operators import reshape as R
from crease.plans import matches
from crease.sources import tables


def test_select_strip_and_drop(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, "k")], "info_teams int, info_registry_x int, innings_overs_over int, innings_team int, match_id string")
    picked = C.select_matching(df, "info_", exclude=("info_registry",), keys=["match_id"])
    assert picked.columns == ["info_teams", "match_id"]
    assert C.strip_prefixes(df.select("innings_overs_over", "innings_team"), ["innings", "overs"]).columns == ["over", "team"]
    assert C.drop_matching(df, ["registry", "overs"]).columns == ["info_teams", "innings_team", "match_id"]
    with pytest.raises(ValueError):
        C.strip_prefixes(spark.createDataFrame([(1, 2)], "a_x int, b_x int"), ["a", "b"])


def test_fill_defaults_adds_absent_columns(spark):
    df = spark.createDataFrame([(None, None)], "extras_wides bigint, event_stage string")
    out = C.fill_defaults(df, {"extras_wides": 0, "extras_byes": 0, "event_stage": "League"}).first()
    assert (out.extras_wides, out.extras_byes, out.event_stage) == (0, 0, "League")
    filled = C.fill_subset(spark.createDataFrame([(None, None)], "wides string, runs bigint"), "0", ["wides", "runs"]).first()
    assert (filled.wides, filled.runs) == ("0", None)


def test_project_names_like_numbers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`100` int, `50` int, `0` int")
    assert C.project(df, ["0", "100"]).columns == ["0", "100"]


def test_slots_are_sorted_and_padded(spark):
    df = spark.createDataFrame([("m", "Z"), ("m", "A"), ("m", "Z"), ("n", "B")], "match_id string, u string")
    got = {r.match_id: (r.u1, r.u2) for r in R.spread_slots(df, ["match_id"], {"u": ["u1", "u2"]}).collect()}
    assert got == {"m": ("A", "Z"), "n": ("B", None)}


def test_union_sum_count_and_sort(spark):
    a = spark.createDataFrame([("x", "1")], "k string, v string")
    b = spark.createDataFrame([("x", "2", 9)], "k string, v string, extra int")
    u = R.union_by_name([a, b])
    assert u.count() == 2 and "extra" in u.columns
    assert R.grouped_sum(u, ["k"], "v", "total").first().total == 3
    assert R.row_count(u).first().rows == 2
    assert [r.v for r in R.sort_rows(u, ["v"]).collect()] == ["1", "2"]


def test_layout_and_profiles(spark, tmp_dir):
    df = spark.range(100)
    assert L.rebalance(df, 5).rdd.getNumPartitions() == 5
    assert L.compact(L.rebalance(df, 5), 2).rdd.getNumPartitions() == 2
    prof = L.partition_profile(L.rebalance(df, 4))
    assert prof.agg(F.sum("rows")).first()[0] == 100
    tables.ensure_database(spark, "ops_db", os.path.join(tmp_dir, "ops_db"))
    part = spark.range(10).withColumn("p", F.col("id") % 2)
    tables.overwrite_partitioned(part, "ops_db.t", ["p"])
    tables.overwrite_partitioned(part, "ops_db.t", ["p"])
    got = {r.p: r.rows for r in L.table_profile(spark, "ops_db.t", ["p"]).collect()}
    assert got == {0: 5, 1: 5}


def test_path_writes_refuse_existing_targets_and_csv_appends(spark, tmp_dir):
    df = spark.createDataFrame([("a", None), ("b", "x")], "k string, v string")
    target = os.path.join(tmp_dir, "t")
    tables.write_path(df, target)
    with pytest.raises(Exception):
        tables.write_path(df, target)
    assert tables.read_path(spark, target).count() == 2
    csv = os.path.join(tmp_dir, "csv")
    tables.append_csv(df, csv)
    tables.append_csv(df, csv)
    back = spark.read.option("header", True).csv(csv)
    assert back.count() == 4 and back.filter(F.col("v").isNull()).count() == 2


def test_components_read_no_edge_again_within_a_tree(spark, monkeypatch):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    crowd = [(a, b) for a in range(30) for b in range(a)]
    loose = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)]
    edges = chain + crowd + loose + [(7000, 7000)]
    want = {n: n for e in edges for n in e}
    for _ in want:
        for a, b in edges:
            want[a] = want[b] = min(want[a], want[b])
    kept = []

    def counted(df, name):
        out = tables.stored(df, name)
        if name == "graph-edges":
            kept.append(out.count())
        return out

    monkeypatch.setattr(graph, "stored", counted)
    found = graph.connected_components(spark.createDataFrame([*edges, (None, 3)], "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == sorted(want.items())
    assert kept[-1] == 0 and sum(kept[1:]) < kept[0] / 4


def test_rows_are_dealt_to_few_parts_until_these_are_full(spark):
    found = {n: L.deal(spark.range(n), 10, 40, "id") for n in (1000, 2010, 7000, 9000)}
    assert {n: df.rdd.getNumPartitions() for n, df in found.items()} == {1000: 100, 2010: 200, 7000: 200, 9000: 225}
