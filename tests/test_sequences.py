"""Positions within a key, with one key spread over many partitions."""

from pyspark.sql import functions as F

from crease.operators.sequences import _offsets, ordinal_within


def test_positions_with_a_hot_key(spark):
    hot = spark.range(5000).select(F.lit("hot").alias("k"), (F.col("id") * 7 % 5000).alias("t"))
    cold = spark.range(300).select(F.concat(F.lit("c"), (F.col("id") % 30).cast("string")).alias("k"), F.col("id").alias("t"))
    nulls = spark.range(3).select(F.lit(None).cast("string").alias("k"), F.col("id").alias("t"))
    df = hot.unionByName(cold).unionByName(nulls).repartition(13)
    got = ordinal_within(df, ["k"], ["t"], "pos")
    rows = got.collect()
    assert len(rows) == 5303
    by_key = {}
    for r in rows:
        by_key.setdefault(r.k, []).append((r.t, r.pos))
    for k, pairs in by_key.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(1, len(pairs) + 1)), k


def test_offsets_carry_across_single_key_partitions():
    summary = [(0, "a", "b", 3, False), (1, "b", "b", 10, True), (2, "b", "c", 2, False), (3, "d", "d", 1, True)]
    assert _offsets(summary) == {0: 0, 1: 3, 2: 13, 3: 0}


def test_elo_replay_is_the_same_in_many_chunks(spark):
    import datetime as dt

    from crease.plans.ratings import team_elo_ratings

    # Made-up fixtures for the test: three teams playing in turn over 300 days.
    teams = ["A", "B", "C"]
    rows = []
    for i in range(300):
        a, b = teams[i % 3], teams[(i + 1) % 3]
        winner = [a, b, None][(i * 7) % 3]
        rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i), f"m{i:04d}", min(a, b), max(a, b), winner))
    df = spark.createDataFrame(rows, "start_date date, match_id string, team_a string, team_b string, winner string")
    one = {r.team: (round(r.rating, 9), r.matches, round(r.peak, 9)) for r in team_elo_ratings(df).collect()}
    many = {r.team: (round(r.rating, 9), r.matches, round(r.peak, 9))
            for r in team_elo_ratings(df, rows_per_chunk=37).collect()}
    assert one == many and sum(v[1] for v in one.values()) == 600
