"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``match_files.parquet`` (one row per landed match file),
``ball_rows.parquet`` (ball-by-ball CSV lines as strings) and
``stat_pages.parquet`` (fetched statistics pages). Every job returns a
DataFrame; jobs that store tables (bronze, silver, quarantines, exports)
put them below the session's ``spark.checkpoint.dir`` and return what they
read back. Pipelines with explicit source and target arguments are in
``crease.pipelines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import pipelines
from crease.operators.nested import flatten_branch
from crease.plans import balls_csv, careers, matches, people, quality, records, sources, teams
from crease.runtime import fresh_name, fresh_path
from crease.sources import documents, pages
from crease.sources.tables import read_table_file, stored
from crease.streaming import jobs as streams
from crease.streaming.sources import table_file_stream


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, "match_files")


_HEADER_ONLY = ("meta", "info")


def _bronze(spark: SparkSession, tables_dir: str, branches: tuple[str, ...] = documents.BRANCHES) -> DataFrame:
    return documents.bronze_documents(_files(spark, tables_dir), branches)


def _current(spark: SparkSession, tables_dir: str, branches: tuple[str, ...] = documents.BRANCHES) -> DataFrame:
    return matches.current_of_files(_files(spark, tables_dir), branches)


def _headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents with only ``meta`` and ``info`` parsed."""
    return _current(spark, tables_dir, _HEADER_ONLY)


def _balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.match_balls(_current(spark, tables_dir))


def _innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.batter_innings(_balls(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, "ball_rows")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, "stat_pages")


# ---- match documents: bronze, header and ball grain -------------------------


def bronze_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed row per landed file: key, validity and the nested document."""
    return _bronze(spark, tables_dir)


def bronze_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze in the flat layout: every struct expanded and every array exploded."""
    return pipelines.bronze_frame(_files(spark, tables_dir), layout="flat")


def flatten_info_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The info branch alone flattened to ``info_*`` columns, arrays exploded."""
    docs = _bronze(spark, tables_dir).filter("is_valid")
    return flatten_branch(docs, "info", keys=["match_id", "path"])


def flatten_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a full flatten of each file would produce, overall and per branch."""
    return quality.flatten_row_counts(_bronze(spark, tables_dir))


def match_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header row per match from its current document."""
    return matches.match_header(_headers(spark, tables_dir))


def match_header_expanded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header rows per combination of the multi-valued info fields."""
    return matches.match_header_expanded(_headers(spark, tables_dir))


def match_header_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header rows rebuilt from the flattened info branch of each current document."""
    headers = _headers(spark, tables_dir).select("match_id", F.col("info").dropFields(*documents.KEYED_BY_DATA).alias("info"))
    return matches.header_from_flat(flatten_branch(headers, "info", keys=["match_id"]))


def delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ball of each current document."""
    return matches.delivery_rows(_current(spark, tables_dir))


def delivery_wicket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per wicket, or per ball without a wicket."""
    return matches.delivery_wicket_rows(_current(spark, tables_dir))


def silver_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build bronze and silver tables in fresh databases and read silver back."""
    bronze_db, silver_db = fresh_name("crease_bronze"), fresh_name("crease_silver")
    bronze_table, silver_table = f"{bronze_db}.match_documents", f"{silver_db}.deliveries"
    pipelines.create_database(spark, bronze_db, fresh_path(spark, bronze_db))
    pipelines.build_bronze(spark, _files(spark, tables_dir), bronze_table)
    pipelines.create_database(spark, silver_db, fresh_path(spark, silver_db))
    pipelines.build_silver(spark, bronze_table, silver_table)
    return spark.table(silver_table).select(*matches.SILVER_COLUMNS)


def silver_season_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and bytes per season partition of a freshly built silver table."""
    silver = silver_deliveries(spark, tables_dir)
    return pipelines.partition_storage(silver, "season")


def curated_match_balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match JSON straight to a joined ball table at a new path, read back."""
    return pipelines.curate_documents(spark, _files(spark, tables_dir), fresh_path(spark, "curated"))


def corrupt_document_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparseable match files, written to a quarantine location and read back."""
    target = fresh_path(spark, "document_quarantine")
    quality.corrupt_documents(_bronze(spark, tables_dir, _HEADER_ONLY)).write.parquet(target)
    return spark.read.parquet(target)


def document_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, valid files, distinct texts and current revision per match key."""
    return quality.document_revisions(_bronze(spark, tables_dir, _HEADER_ONLY))


def match_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that a later file of a match changed."""
    return sources.corrections(_bronze(spark, tables_dir))


def late_file_arrivals(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Files that landed more than ``days`` days after their match."""
    return quality.late_file_arrivals(_bronze(spark, tables_dir, _HEADER_ONLY), days).select(
        "path", "match_id", "last_date", "modified", "days_late"
    )


def info_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key paths below info with the files carrying them and their JSON types."""
    return quality.info_key_profile(_files(spark, tables_dir))


# ---- people ------------------------------------------------------------------


def match_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed players of each team in each match with registry ids."""
    return people.match_players(_headers(spark, tables_dir))


def player_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances per player, team and season."""
    return people.player_match_counts(match_players(spark, tables_dir))


def player_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name-to-id pairs from the registries, with conflicts flagged."""
    return people.player_registry(_headers(spark, tables_dir))


def official_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per official and role with first and last season."""
    return people.official_appearances(_headers(spark, tables_dir))


def umpire_pairings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per pair of on-field umpires."""
    return people.umpire_pairings(_headers(spark, tables_dir))


def player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting, bowling and fielding figures per player and match type, beside the published career runs."""
    current = _current(spark, tables_dir)
    balls = stored(records.match_balls(current).filter("innings_no is not null"), "profile_balls")
    headers = _headers(spark, tables_dir)
    types = headers.select("match_id", F.col("info.match_type").alias("match_type"))
    return people.player_profiles(
        people.match_players(headers).join(types, "match_id"),
        records.batter_career(records.batter_innings(balls)),
        records.bowler_career(records.bowler_match_figures(balls)),
        people.fielding(balls),
        career_latest_per_player(spark, tables_dir),
    )


def player_team_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive appearances of each player for one team."""
    current = _headers(spark, tables_dir)
    return people.player_team_spells(people.match_players(current), matches.match_header(current))


def teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the played-together graph."""
    from crease.operators.graph import teammate_components as components

    return components(match_players(spark, tables_dir))


def miscounted_overs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overs the officials miscounted, with the legal balls found."""
    current = _current(spark, tables_dir)
    return people.miscounted_overs_report(current, matches.delivery_rows(current))


# ---- batting -------------------------------------------------------------------


def batter_innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batter's innings: runs, balls, fours, sixes and how out."""
    return _innings(spark, tables_dir).select(*records.INNINGS_COLUMNS)


def batter_career(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career batting per player and match type."""
    return records.batter_career(_innings(spark, tables_dir))


def top_scorers_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten leading run scorers per season and match type, ties kept."""
    return records.top_scorers_by_season(_innings(spark, tables_dir))


def highest_innings(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Highest individual innings per match type."""
    return records.highest_innings(_innings(spark, tables_dir), k)


def batter_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifties, hundreds and ducks per batter and match type."""
    return records.batter_milestones(_innings(spark, tables_dir))


def batter_rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs over the current and previous four innings of each batter."""
    return records.batter_rolling_form(_innings(spark, tables_dir))


def batter_vs_bowler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balls, runs, dots and dismissals per batter and bowler."""
    return records.batter_vs_bowler(_balls(spark, tables_dir))


def batter_match_runs_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per match, team, batter and season from the ball grain with headers."""
    balls = _balls(spark, tables_dir).filter(F.col("innings_no").isNotNull())
    return balls.groupBy("match_id", "team", "batter", "season").agg(F.sum("runs").alias("runs"))


# ---- bowling -------------------------------------------------------------------


def bowler_match_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bowler's figures per match innings."""
    return records.bowler_match_figures(_balls(spark, tables_dir)).select(*records.FIGURES_COLUMNS)


def bowler_career(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career bowling per player and match type."""
    return records.bowler_career(records.bowler_match_figures(_balls(spark, tables_dir)))


def death_over_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economy in overs 16 to 19 of T20 innings per bowler and season."""
    return records.death_over_economy(_balls(spark, tables_dir))


def dot_ball_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of legal balls with nothing scored per bowler and season."""
    return records.dot_ball_share(_balls(spark, tables_dir))


# ---- teams and innings ----------------------------------------------------------


def team_innings_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, wickets, balls and run rate of every innings."""
    return teams.team_innings_totals(_balls(spark, tables_dir))


def fall_of_wickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team score and over when each wicket fell."""
    return teams.fall_of_wickets(_balls(spark, tables_dir))


def over_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per over and running totals per innings."""
    return teams.over_progression(_balls(spark, tables_dir))


def partnerships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and balls of each batting partnership."""
    return teams.partnerships(_balls(spark, tables_dir))


def super_over_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, wickets and balls of every super-over innings."""
    return teams.super_over_results(_balls(spark, tables_dir))


def powerplay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Powerplay runs and wickets averaged per team, season and match type."""
    return teams.powerplay_totals(_balls(spark, tables_dir))


def extras_by_team_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extras conceded per fielding team and season."""
    return teams.extras_by_team_season(matches.silver_rows(_current(spark, tables_dir)))


def boundary_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of runs scored in fours and sixes per team, season and match type."""
    return teams.boundary_share(_balls(spark, tables_dir))


def wicket_kind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dismissals by kind per season and match type."""
    balls = _balls(spark, tables_dir)
    w = balls.select("season", "match_type", F.explode("wickets").alias("_w")).select(
        "season", "match_type", F.col("_w.kind").alias("kind")
    )
    return teams.wicket_kind_summary(w)


def match_result_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated results of two-innings limited-overs matches against the totals."""
    return teams.match_result_check(_current(spark, tables_dir))


def team_season_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played, won, lost and no result per team, season and match type."""
    return teams.team_season_record(_headers(spark, tables_dir))


def league_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League tables of every competition and season."""
    return teams.league_standings(_current(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time results between every pair of teams."""
    return teams.head_to_head(_headers(spark, tables_dir))


def toss_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the toss winner won, by venue and decision."""
    return teams.toss_outcomes(_headers(spark, tables_dir))


def _first_innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.first_innings(_balls(spark, tables_dir))


def venue_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-innings scoring per ground and match type."""
    return teams.venue_scoring(_first_innings(spark, tables_dir))


def approx_innings_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of first-innings totals per ground and match type."""
    return teams.approx_innings_quantiles(_first_innings(spark, tables_dir))


def team_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's longest winning streak."""
    return teams.team_win_streaks(_headers(spark, tables_dir))


# ---- ball-by-ball CSV lines -------------------------------------------------------


def batter_match_runs_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs off the bat per match, batting team, striker and season from CSV lines."""
    return balls_csv.batter_match_runs(_lines(spark, tables_dir))


def ball_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and de-duplicated CSV balls, stored in one folder with the quarantined bad lines and the counts of lines."""
    path = fresh_path(spark, "balls")
    pipelines.ingest_ball_lines(spark, _lines(spark, tables_dir), f"{path}/typed", f"{path}/quarantine", f"{path}/report")
    return spark.read.parquet(f"{path}/typed").select(*balls_csv.TYPED_COLUMNS)


def team_balanced_layout(spark: SparkSession, tables_dir: str, parts: int = 20) -> DataFrame:
    """Lines per part and batting team after storing all CSV lines in parts of even size."""
    table = pipelines.store_even_parts(_lines(spark, tables_dir), "batting_team", parts, fresh_path(spark, "balls_by_team"))
    return table.groupBy("part", "batting_team").agg(F.count(F.lit(1)).alias("lines"))


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-match totals of the documents compared with the CSV lines."""
    typed, _ = balls_csv.ball_csv_typed(_lines(spark, tables_dir))
    return balls_csv.source_reconciliation(delivery_rows(spark, tables_dir), typed)


def all_match_balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ball table from match documents and, for matches that they lack, CSV lines."""
    return pipelines.store_all_balls(spark, _current(spark, tables_dir), _lines(spark, tables_dir), fresh_path(spark, "all_balls")).select(
        *sources.ALL_BALL_COLUMNS
    )


def match_release_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each match may be published, after storing released and held silver rows apart."""
    bronze = _bronze(spark, tables_dir)
    current = matches.current_documents(bronze)
    gate = stored(sources.release_gate(bronze, current, _lines(spark, tables_dir)), "release_gate")
    released, held = fresh_path(spark, "silver_released"), fresh_path(spark, "silver_held")
    pipelines.release_matches(spark, matches.silver_rows(current), gate, released, held)
    return gate


def approx_distinct_batters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct strikers per season."""
    return balls_csv.approx_distinct_batters(balls_csv.typed_good_lines(_lines(spark, tables_dir)))


def approx_frequent_matchups(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Batter-bowler pairs with at least ``phi`` of all deliveries."""
    typed, _ = balls_csv.ball_csv_typed(_lines(spark, tables_dir))
    return balls_csv.frequent_matchups(typed, phi)


# ---- statistics pages ---------------------------------------------------------------


def career_batting_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned career batting rows of each url's latest successful fetch."""
    return careers.career_batting_clean(_pages(spark, tables_dir)).select(*careers.CLEAN_OUTPUT)


def stats_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of every fetch's results table, stacked by column name."""
    return careers.stacked_table_rows(_pages(spark, tables_dir))


def stats_page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected crawl pages with their fetch counts and latest status."""
    return pipelines.manifest_status(pages.page_manifest(spark), _pages(spark, tables_dir))


def career_stats_csv_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned career rows appended as CSV with headers to a new folder, read back."""
    target = fresh_path(spark, "career_csv")
    clean = careers.career_batting_clean(_pages(spark, tables_dir)).select(*careers.CLEAN_COLUMNS)
    return pipelines.export_career_csv(spark, clean, target)


def career_latest_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current career line per class, player and nationality."""
    return careers.career_latest_per_player(careers.career_batting_clean(_pages(spark, tables_dir)))


def nationality_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players, runs and best score per nationality code and class."""
    return careers.nationality_totals(career_latest_per_player(spark, tables_dir))


def career_runs_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per class in buckets of 1000 career runs."""
    return careers.career_runs_distribution(career_latest_per_player(spark, tables_dir))


def career_page_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose figures changed between a url's last two usable fetches."""
    return careers.career_page_changes(_pages(spark, tables_dir))


def stats_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches per class and status, and urls whose latest fetch is unusable."""
    return careers.stats_fetch_health(_pages(spark, tables_dir))


def career_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned career lines whose figures contradict each other."""
    return careers.career_consistency_check(careers.career_batting_clean(_pages(spark, tables_dir)))


def hs_word_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-score text of every extracted row reduced to word characters."""
    return careers.hs_word_chars(_pages(spark, tables_dir))


def player_name_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page player names linked to match-document names by normal form."""
    from crease.plans.linkage import player_name_linkage as link

    clean = careers.career_batting_clean(_pages(spark, tables_dir))
    return link(clean, match_players(spark, tables_dir))


def silver_match_upsert(
    spark: SparkSession, tables_dir: str, cutoff: str = "2020-01-01", n_batches: int = 3
) -> DataFrame:
    """Silver built from files before ``cutoff``, then upserted by match in later batches.

    Rows that a later batch replaced are then removed from the stored table,
    which keeps every silver column; the key and the figures that show which
    document won are returned.
    """
    root = fresh_path(spark, "silver_upsert")
    pipelines.upsert_in_batches(spark, _files(spark, tables_dir), root, cutoff, n_batches)
    table = pipelines.compact_upserted_silver(spark, root, fresh_path(spark, "silver_compacted"))
    return table.select("match_id", "innings_no", "over", "ball_no", "runs", "season")


# ---- streams -----------------------------------------------------------------------


def csv_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ball table after all CSV lines have streamed in, with bad lines in a quarantine."""
    typed, bad, checkpoint = (fresh_path(spark, f"stream_{x}") for x in ("balls", "quarantine", "checkpoint"))
    for query in streams.start_csv_ingest(table_file_stream(spark, tables_dir, "ball_rows"), typed, bad, checkpoint):
        query.awaitTermination()
    return spark.read.parquet(typed).select(
        "match_id", "innings", "over", "delivery", "batting_team", "striker", "bowler", "runs_off_bat", "extras",
        "wicket_type",
    )


def daily_arrivals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match files per day of arrival after all of them have streamed in."""
    state, checkpoint = fresh_path(spark, "arrivals"), fresh_path(spark, "arrivals_checkpoint")
    streams.start_daily_arrivals(table_file_stream(spark, tables_dir, "match_files"), state, checkpoint).awaitTermination()
    return streams.daily_arrivals(spark, state)


def season_runs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per season and team after all match files have streamed in, corrections included."""
    state, checkpoint = fresh_path(spark, "season_runs"), fresh_path(spark, "season_runs_checkpoint")
    streams.start_season_runs(table_file_stream(spark, tables_dir, "match_files"), state, checkpoint).awaitTermination()
    return streams.season_runs(spark, state)


# ---- learned views -------------------------------------------------------------------


def _chase_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crease.plans.models import chase_states

    current = _current(spark, tables_dir)
    return chase_states(records.match_balls(current), teams.match_result_check(current))


def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chasing side's win probability after each ball of later-season T20 chases."""
    from crease.plans.models import win_probability

    scored = win_probability(_chase_states(spark, tables_dir))
    return scored.drop("label")


def player_role_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players clustered into batting and bowling roles from their career figures."""
    from crease.plans.models import career_features, role_clusters

    balls = _balls(spark, tables_dir)
    batting = records.batter_career(records.batter_innings(balls))
    bowling = records.bowler_career(records.bowler_match_figures(balls))
    return role_clusters(career_features(batting, bowling))


def opposition_adjusted_ratings(spark: SparkSession, tables_dir: str, penalty: float = 100.0) -> DataFrame:
    """Batters and bowlers by runs per 100 balls, with their opponents' strength taken out."""
    from crease.plans.models import opposition_adjusted_ratings as rate

    return rate(_balls(spark, tables_dir), penalty)


def learned_name_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names on pages and in CSV lines matched to match-document names despite spelling differences."""
    from crease.plans.linkage import name_matches

    lines = _lines(spark, tables_dir).filter(~balls_csv.is_stray_header())
    csv_names = lines.select(F.lit("csv").alias("source"), F.explode(F.array("striker", "non_striker", "bowler")).alias("name"))
    page_names = careers.career_batting_clean(_pages(spark, tables_dir)).select(
        F.lit("pages").alias("source"), F.col("Player").alias("name")
    )
    canonical = match_players(spark, tables_dir).select(F.col("player").alias("name"))
    return name_matches(csv_names.unionByName(page_names), canonical)


def team_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's Elo rating after replaying all matches in date order, with matches rated and peak."""
    from crease.plans.ratings import rated_matches, team_elo_ratings as replay

    return replay(rated_matches(_headers(spark, tables_dir)))
