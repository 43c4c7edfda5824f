"""Elo ratings of teams, replayed over all matches in date order.

Each match changes both teams' ratings before the next match is rated, so
the replay is a sequential fold and cannot be split by key. It is run as a
chain of bounded steps instead of one unbounded task: the matches are
range-partitioned by date into chunks of at most ``rows_per_chunk`` rows and
written once below the shared checkpoint folder (one folder per chunk);
then, chunk after chunk, one executor task folds that chunk in date order
starting from the ratings left by the previous chunk. Only the ratings
(one row per team) travel between steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.scalar import sorted_distinct
from crease.plans.matches import header_values
from crease.runtime import fresh_path, pickle_by_value

pickle_by_value(__name__)

#: Starting rating of every team and the update factor of each match.
START_RATING = 1500.0
K_FACTOR = 20.0

STATE_SCHEMA = "team string, rating double, matches bigint, peak double"


def rated_matches(current: DataFrame) -> DataFrame:
    """Matches with two distinct teams and a start date: date, key, the two teams, the winner."""
    hv = header_values(F.col("info"))
    teams = sorted_distinct(F.col("info.teams"))
    return current.filter((F.size(teams) == 2) & hv["start_date"].isNotNull()).select(
        hv["start_date"].alias("start_date"),
        "match_id",
        F.get(teams, 0).alias("team_a"),
        F.get(teams, 1).alias("team_b"),
        F.col("info.outcome.winner").alias("winner"),
    )


def _fold(state: dict[str, tuple[float, int, float]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings = {t: list(v) for t, v in state.items()}
        for pdf in batches:
            for a, b, winner in zip(pdf["team_a"], pdf["team_b"], pdf["winner"]):
                ra = ratings.setdefault(a, [START_RATING, 0, START_RATING])
                rb = ratings.setdefault(b, [START_RATING, 0, START_RATING])
                expected_a = 1.0 / (1.0 + 10.0 ** ((rb[0] - ra[0]) / 400.0))
                if winner is None or (isinstance(winner, float) and math.isnan(winner)):
                    actual_a, actual_b = 0.5, 0.5
                else:
                    actual_a, actual_b = float(winner == a), float(winner == b)
                new_a = ra[0] + K_FACTOR * (actual_a - expected_a)
                new_b = rb[0] + K_FACTOR * (actual_b - (1.0 - expected_a))
                for rec, new in ((ra, new_a), (rb, new_b)):
                    rec[0] = new
                    rec[1] += 1
                    rec[2] = max(rec[2], new)
        yield pd.DataFrame(
            {
                "team": list(ratings),
                "rating": [v[0] for v in ratings.values()],
                "matches": [int(v[1]) for v in ratings.values()],
                "peak": [v[2] for v in ratings.values()],
            }
        )

    return run


def team_elo_ratings(matches: DataFrame, rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Final rating, matches rated and peak of every team after replaying all matches."""
    spark = matches.sparkSession
    order = ["start_date", "match_id"]
    total = matches.count()
    chunks = max(1, math.ceil(total / rows_per_chunk))
    root = fresh_path(spark, "elo_chunks")
    (
        matches.repartitionByRange(chunks, *order)
        .withColumn("_chunk", F.spark_partition_id())
        .write.partitionBy("_chunk")
        .parquet(root)
    )
    laid = spark.read.parquet(root)
    present = sorted(r["_chunk"] for r in laid.select("_chunk").distinct().collect())
    state: dict[str, tuple[float, int, float]] = {}
    for chunk in present:
        part = laid.filter(F.col("_chunk") == chunk).coalesce(1).sortWithinPartitions(*order)
        rows = part.mapInPandas(_fold(state), STATE_SCHEMA).collect()
        state = {r["team"]: (r["rating"], r["matches"], r["peak"]) for r in rows}
    final = [(t, v[0], v[1], v[2]) for t, v in state.items()]
    return spark.createDataFrame(final, STATE_SCHEMA)
