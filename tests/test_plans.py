"""Physical-plan properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from crease import jobs
from crease.plans import balls_csv, matches


def plan_of(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def exchanges(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\]\nArguments: (\w+)\(", plan)


def test_ball_grain_needs_one_shuffle(spark, odd):
    for name in ("delivery_rows", "team_innings_totals", "partnerships", "fall_of_wickets", "bowler_match_figures"):
        plan = plan_of(getattr(jobs, name)(spark, odd))
        assert exchanges(plan) == ["hashpartitioning"], (name, exchanges(plan))
        assert "WindowGroupLimit" in plan and "Python" not in plan


def test_distinct_batters_shuffle_sketches_only(spark, odd):
    assert exchanges(plan_of(jobs.approx_distinct_batters(spark, odd))) == ["hashpartitioning"]


def test_scan_prunes_columns(spark, odd):
    plan = plan_of(jobs.stats_page_manifest(spark, odd))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "html" not in schema and "fetched_at" in schema


def test_season_filter_prunes_silver_partitions(spark, odd):
    silver = jobs.silver_deliveries(spark, odd)
    plan = plan_of(silver.filter(F.col("season") == 2010))
    assert re.search(r"PartitionFilters: \[[^\]]*season", plan)


def test_top_k_is_limited_before_the_shuffle(spark, odd):
    plan = plan_of(jobs.highest_innings(spark, odd))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_only_page_extraction_runs_python(spark, odd):
    assert "MapInPandas" in plan_of(jobs.career_batting_clean(spark, odd))
    assert "Python" not in plan_of(jobs.batter_career(spark, odd))


def test_documents_are_parsed_once(spark, odd):
    for name in ("bronze_flat", "flatten_row_counts", "venue_scoring", "approx_innings_quantiles", "match_result_check"):
        plan = getattr(jobs, name)(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
        assert (plan.count("Relation ["), plan.count("from_json(")) == (1, 1), name


def test_seasons_have_few_files(spark, odd):
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        files = jobs.silver_season_profile(spark, odd).agg(F.max("files")).first()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert files == 1


def operators(plan: str) -> list[str]:
    """The operators that a formatted plan describes, scans first."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.M)


def test_documents_are_dealt_before_they_are_sorted(spark, odd):
    for name in ("batter_innings", "partnerships", "highest_innings", "batter_career"):
        found = operators(plan_of(getattr(jobs, name)(spark, odd)))
        assert found.index("Exchange") < found.index("Sort"), (name, found)


def test_a_task_holds_a_bounded_number_of_documents(spark, odd, monkeypatch):
    monkeypatch.setattr(matches, "DOCUMENTS_PER_TASK", 2)
    files = spark.read.parquet(f"{odd}/match_files.parquet")
    assert matches.current_of_files(files).rdd.getNumPartitions() == -(-files.count() // 2)


def test_lines_are_dealt_before_copies_are_looked_for(spark, odd):
    lines = spark.read.parquet(f"{odd}/ball_rows.parquet")
    for df in (balls_csv.ball_csv_typed(lines)[0], balls_csv.batter_match_runs(lines)):
        found = operators(plan_of(df))
        assert found.index("Exchange") < found.index("HashAggregate"), found


def test_role_clusters_compute_their_features_once(spark, small):
    assert "Aggregate" not in plan_of(jobs.player_role_clusters(spark, small))
