"""Innings, over and match results: the team side of the scorecard.

Plans keyed by match (innings totals, over progressions, fall of wickets,
partnerships) run their windows and aggregates on the ``match_id``
partitioning established when the current document was chosen, so they add
no shuffle. Plans keyed by team or season aggregate with map-side partial
aggregation first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalar import overs_text, sorted_distinct
from crease.plans.matches import BALLS_SQL, CURRENT_DOCUMENTS_SQL, EXTRA_KINDS, balls_of, header_values
from crease.plans.records import ball_total, extras_total, is_legal, is_wide, played_balls


def team_innings_totals(balls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Runs, extras, wickets, legal balls and run rate of every innings.

    ``keep`` names match columns of the balls to return as well.
    """
    played = played_balls(balls, super_overs=True)
    g = played.groupBy("match_id", "innings_no", "team", "super_over", *keep).agg(
        F.sum(ball_total()).cast("bigint").alias("runs"),
        F.sum(extras_total()).cast("bigint").alias("extras"),
        F.sum(_wickets_lost()).cast("bigint").alias("wickets"),
        F.sum(F.when(is_legal(), 1).otherwise(0)).cast("bigint").alias("legal_balls"),
    )
    return g.select(
        "match_id", "innings_no", "team", "super_over", "runs", "extras", "wickets", "legal_balls",
        overs_text("legal_balls").alias("overs"),
        F.when(F.col("legal_balls") > 0, 6.0 * F.col("runs") / F.col("legal_balls")).alias("run_rate"),
        *keep,
    )


def fall_of_wickets(balls: DataFrame) -> DataFrame:
    """Team score and over when each wicket fell, retired hurt included."""
    played = played_balls(balls, super_overs=True)
    innings = Window.partitionBy("match_id", "innings_no").orderBy("over", "ball_no")
    this_over = Window.partitionBy("match_id", "innings_no", "over").orderBy("ball_no")
    scored = played.select(
        "match_id", "innings_no", "over", "ball_no", "wickets",
        F.sum(ball_total()).over(innings.rowsBetween(Window.unboundedPreceding, 0)).alias("score"),
        F.sum(F.when(is_legal(), 1).otherwise(0)).over(this_over.rowsBetween(Window.unboundedPreceding, 0)).alias("_legal"),
    )
    fallen = scored.select(
        "match_id", "innings_no", "over", "ball_no", "score", "_legal", F.posexplode("wickets").alias("_pos", "_w")
    ).filter(F.col("_w.kind").isNotNull())
    order = Window.partitionBy("match_id", "innings_no").orderBy("over", "ball_no", "_pos")
    return fallen.select(
        "match_id", "innings_no",
        F.row_number().over(order).cast("int").alias("wicket_no"),
        F.col("score").cast("bigint").alias("score"),
        F.concat(F.col("over").cast("string"), F.lit("."), F.col("_legal").cast("string")).alias("over_ball"),
        F.col("_w.player_out").alias("player_out"),
        F.col("_w.kind").alias("kind"),
    )


def over_progression(balls: DataFrame) -> DataFrame:
    """Runs and wickets per over with running totals: the scoring worm."""
    played = played_balls(balls, super_overs=True)
    per_over = played.groupBy("match_id", "innings_no", "over").agg(
        F.sum(ball_total()).cast("bigint").alias("over_runs"),
        F.sum(F.size("wickets")).cast("bigint").alias("over_wickets"),
    )
    upto = Window.partitionBy("match_id", "innings_no").orderBy("over").rowsBetween(Window.unboundedPreceding, 0)
    return per_over.select(
        "match_id", "innings_no", "over", "over_runs", "over_wickets",
        F.sum("over_runs").over(upto).alias("cumulative_runs"),
        F.sum("over_wickets").over(upto).alias("cumulative_wickets"),
    )


def partnerships(balls: DataFrame) -> DataFrame:
    """Runs and balls of each batting partnership, wicket by wicket."""
    played = played_balls(balls, super_overs=True)
    before = (
        Window.partitionBy("match_id", "innings_no").orderBy("over", "ball_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = played.select(
        "*", (F.coalesce(F.sum(F.size("wickets")).over(before), F.lit(0)) + 1).cast("int").alias("wicket_no")
    )
    pair = F.array_sort(F.array_distinct(F.filter(F.array("batter", "non_striker"), lambda x: x.isNotNull())))
    g = numbered.groupBy("match_id", "innings_no", "wicket_no").agg(
        F.min(F.struct("over", "ball_no", pair.alias("pair"))).alias("_first"),
        F.max(F.struct("over", "ball_no", (F.size("wickets") > 0).alias("wicket"))).alias("_last"),
        F.sum(ball_total()).cast("bigint").alias("runs"),
        F.sum(F.when(~is_wide(), 1).otherwise(0)).cast("bigint").alias("balls"),
    )
    return g.select(
        "match_id", "innings_no", "wicket_no",
        F.get(F.col("_first.pair"), 0).alias("batter_1"),
        F.get(F.col("_first.pair"), 1).alias("batter_2"),
        "runs", "balls",
        F.col("_last.wicket").alias("ended_by_wicket"),
    )


def super_over_results(balls: DataFrame) -> DataFrame:
    """Runs, wickets and balls of every super-over innings."""
    so = balls.filter(F.col("super_over"))
    return so.groupBy("match_id", "innings_no", "team").agg(
        F.sum(ball_total()).cast("bigint").alias("runs"),
        F.sum(F.size("wickets")).cast("bigint").alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
    )


def powerplay_totals(balls: DataFrame) -> DataFrame:
    """Runs and wickets in overs 0 to 5 of limited-overs innings, averaged per team and season."""
    pp = played_balls(balls).filter(
        F.col("match_type").isin("T20", "ODI") & F.col("over").between(0, 5) & F.col("season").isNotNull()
    )
    per_innings = pp.groupBy("match_id", "innings_no", "season", "match_type", "team").agg(
        F.sum(ball_total()).cast("bigint").alias("runs"),
        F.sum(F.size("wickets")).cast("bigint").alias("wickets"),
    )
    return per_innings.groupBy("season", "match_type", "team").agg(
        F.count(F.lit(1)).alias("innings"),
        F.avg("runs").alias("avg_runs"),
        F.avg("wickets").alias("avg_wickets"),
        F.max("runs").alias("best_runs"),
    )


def extras_by_team_season(silver: DataFrame) -> DataFrame:
    """Extras conceded per fielding team and season, by kind and per match."""
    played = silver.filter(F.col("innings_no").isNotNull())
    fielding = (
        F.when(F.col("team") == F.col("team_a"), F.col("team_b"))
        .when(F.col("team") == F.col("team_b"), F.col("team_a"))
    )
    known = played.filter((F.col("team") == F.col("team_a")) | (F.col("team") == F.col("team_b")))
    sums = [F.sum(F.col(f"extras_{k}")).cast("bigint").alias(k) for k in EXTRA_KINDS]
    g = known.withColumn("fielding_team", fielding).groupBy("season", "fielding_team").agg(
        *sums, F.countDistinct("match_id").alias("_matches")
    )
    total = sum((F.col(k) for k in EXTRA_KINDS[1:]), F.col(EXTRA_KINDS[0]))
    return g.select(
        "season", "fielding_team", *EXTRA_KINDS, total.alias("total"), (total / F.col("_matches")).alias("per_match")
    )


def boundary_share(balls: DataFrame) -> DataFrame:
    """Share of a batting team's runs that came in fours and sixes."""
    played = played_balls(balls).filter(F.col("season").isNotNull())
    runs = F.col("runs")
    g = played.groupBy("season", "match_type", "team").agg(
        F.coalesce(F.sum(runs), F.lit(0)).cast("bigint").alias("bat_runs"),
        F.sum(F.when(runs == 4, 1).otherwise(0)).cast("bigint").alias("fours"),
        F.sum(F.when(runs == 6, 1).otherwise(0)).cast("bigint").alias("sixes"),
    )
    return g.select(
        "season", "match_type", "team", "bat_runs", "fours", "sixes",
        F.when(F.col("bat_runs") != 0, (4 * F.col("fours") + 6 * F.col("sixes")) / F.col("bat_runs")).alias(
            "boundary_share"
        ),
    )


def _wickets_lost() -> Column:
    return F.size(F.filter("wickets", lambda w: ~F.coalesce(w["kind"] == "retired hurt", F.lit(False))))


def match_result_check(current: DataFrame) -> DataFrame:
    """Stated result of two-innings limited-overs matches against the innings totals.

    Each ball carries what its document states, so the documents are read once.
    """
    innings = F.coalesce(F.col("innings"), F.array())
    eligible = current.filter(
        F.col("info.match_type").isin("T20", "ODI")
        & (F.size(innings) == 2)
        & ~F.exists(innings, lambda i: F.coalesce(i["super_over"], F.lit(False)))
    )
    stated = F.struct(
        F.col("info.outcome.winner").alias("stated_winner"),
        F.col("info.outcome.by.runs").alias("stated_by_runs"),
        F.col("info.outcome.by.wickets").alias("stated_by_wickets"),
        F.col("innings")[0]["team"].alias("_team1"),
        F.col("innings")[1]["team"].alias("_team2"),
    )
    balls = balls_of(eligible.withColumn("_stated", stated), keep=("_stated",))
    in_innings = lambda k, value: F.sum(F.when(F.col("innings_no") == k, value)).cast("bigint")
    j = balls.groupBy("match_id", "_stated").agg(
        in_innings(1, ball_total()).alias("first_runs"),
        in_innings(2, ball_total()).alias("second_runs"),
        in_innings(2, _wickets_lost()).alias("second_wickets"),
    ).select("match_id", "_stated.*", "first_runs", "second_runs", "second_wickets")
    derived = (
        F.when(F.col("first_runs") > F.col("second_runs"), F.col("_team1"))
        .when(F.col("second_runs") > F.col("first_runs"), F.col("_team2"))
    )
    return j.select(
        "match_id",
        F.col("_team1").alias("first_team"), "first_runs",
        F.col("_team2").alias("second_team"), "second_runs", "second_wickets",
        derived.alias("derived_winner"),
        "stated_winner", "stated_by_runs", "stated_by_wickets",
        derived.eqNullSafe(F.col("stated_winner")).alias("agrees"),
    )


def _team_results(current: DataFrame) -> DataFrame:
    """One row per match and distinct team name, with the stated winner."""
    hv = header_values(F.col("info"))
    return current.select(
        "match_id",
        hv["season"].alias("season"),
        hv["start_date"].alias("start_date"),
        hv["match_type"].alias("match_type"),
        F.col("info.outcome.winner").alias("winner"),
        F.explode(sorted_distinct(F.col("info.teams"))).alias("team"),
    )


def team_season_record(current: DataFrame) -> DataFrame:
    """Played, won, lost and no-result counts per team, season and match type."""
    r = _team_results(current).filter(F.col("season").isNotNull())
    won = F.col("winner") == F.col("team")
    lost = F.col("winner").isNotNull() & (F.col("winner") != F.col("team"))
    g = r.groupBy("season", "match_type", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(F.when(won, 1).otherwise(0)).cast("bigint").alias("won"),
        F.sum(F.when(lost, 1).otherwise(0)).cast("bigint").alias("lost"),
        F.sum(F.when(F.col("winner").isNull(), 1).otherwise(0)).cast("bigint").alias("no_result"),
    )
    decided = F.col("won") + F.col("lost")
    return g.select("*", F.when(decided > 0, F.col("won") / decided).alias("win_pct"))


def league_standings(current: DataFrame) -> DataFrame:
    """The table of every competition and season: results, points, net run rate and rank.

    Counts league matches of two teams in limited overs. The totals of both
    sides come from one pass over a match's balls, on the partitions in which the
    current documents already lie. A side that is all out counts as having
    faced all its overs.
    """
    info, values = F.col("info"), header_values()
    context = F.struct(
        info["event"]["name"].alias("competition"), info["season"].alias("season"), info["match_type"].alias("match_type"),
        values["team_a"].alias("a"), values["team_b"].alias("b"), info["outcome"]["winner"].alias("winner"),
        info["outcome"]["result"].alias("result"), info["overs"].alias("overs"),
    )
    league = current.filter(
        info["match_type"].isin("T20", "ODI") & (values["event_stage"] == "League") & info["event"]["name"].isNotNull()
        & (F.size(sorted_distinct(info["teams"])) == 2)
    )
    innings = balls_of(league.withColumn("_match", context), keep=("_match",)).groupBy("match_id", "_match", "innings_no", "team", "super_over").agg(
        F.sum(ball_total()).alias("runs"), F.sum(_wickets_lost()).alias("wickets"), F.sum(F.when(is_legal(), 1).otherwise(0)).alias("legal")
    )
    faced = F.when((F.col("wickets") == 10) & F.col("_match.overs").isNotNull(), 6 * F.col("_match.overs")).otherwise(F.col("legal"))
    total = lambda side, value: F.coalesce(F.sum(F.when((F.col("team") == F.col(f"_match.{side}")) & ~F.col("super_over"), value)), F.lit(0))
    matches = innings.groupBy("match_id", "_match").agg(
        *[total(side, value).alias(f"{side}_{name}") for side in "ab" for name, value in (("runs", F.col("runs")), ("balls", faced))]
    )
    side = lambda own, other: F.struct(
        F.col(f"_match.{own}").alias("team"), F.col(f"{own}_runs").alias("runs_for"), F.col(f"{own}_balls").alias("balls_for"),
        F.col(f"{other}_runs").alias("runs_against"), F.col(f"{other}_balls").alias("balls_against"),
    )
    sides = matches.select("_match.*", F.inline(F.array(side("a", "b"), side("b", "a"))))
    tie = F.coalesce(F.col("result") == "tie", F.lit(False))
    outcome = (
        F.when(F.col("winner") == F.col("team"), "won").when(F.col("winner").isNotNull(), "lost").when(tie, "tied").otherwise("no_result")
    )
    count = lambda name: F.sum(F.when(F.col("outcome") == name, 1).otherwise(0)).cast("bigint").alias(name)
    figures = ("runs_for", "balls_for", "runs_against", "balls_against")
    keys = ("competition", "season", "match_type")
    table = sides.withColumn("outcome", outcome).groupBy(*keys, "team").agg(
        F.count(F.lit(1)).alias("played"), *[count(x) for x in ("won", "lost", "tied", "no_result")],
        *[F.coalesce(F.sum(F.when(F.col("outcome") != "no_result", F.col(c))), F.lit(0)).alias(c) for c in figures],
    )
    rate = 6 * F.col("runs_for") / F.col("balls_for") - 6 * F.col("runs_against") / F.col("balls_against")
    table = table.withColumn("points", 2 * F.col("won") + F.col("tied") + F.col("no_result")).withColumn(
        "net_run_rate", F.when((F.col("balls_for") > 0) & (F.col("balls_against") > 0), rate)
    )
    order = Window.partitionBy(*keys).orderBy(F.col("points").desc(), F.col("net_run_rate").desc_nulls_last())
    return table.select(
        *keys, "team", "played", "won", "lost", "tied", "no_result", "points", "net_run_rate", F.rank().over(order).cast("int").alias("rank")
    )


def head_to_head(current: DataFrame) -> DataFrame:
    """All-time results between every pair of teams."""
    hv = header_values(F.col("info"))
    teams = sorted_distinct(F.col("info.teams"))
    two = current.filter(F.size(teams) == 2).select(
        hv["team_a"].alias("team_a"), hv["team_b"].alias("team_b"), hv["match_type"].alias("match_type"),
        F.col("info.outcome.winner").alias("winner"),
    )
    a = F.coalesce(F.col("winner") == F.col("team_a"), F.lit(False))
    b = F.coalesce(F.col("winner") == F.col("team_b"), F.lit(False))
    return two.groupBy("team_a", "team_b", "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(a, 1).otherwise(0)).cast("bigint").alias("team_a_wins"),
        F.sum(F.when(b, 1).otherwise(0)).cast("bigint").alias("team_b_wins"),
        F.sum(F.when(~a & ~b, 1).otherwise(0)).cast("bigint").alias("others"),
    )


def toss_outcomes(current: DataFrame) -> DataFrame:
    """How often the toss winner went on to win, by venue and decision."""
    known = current.filter(F.col("info.toss.winner").isNotNull() & F.col("info.outcome.winner").isNotNull())
    g = known.groupBy(F.col("info.venue").alias("venue"), F.col("info.toss.decision").alias("decision")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(F.col("info.toss.winner") == F.col("info.outcome.winner"), 1).otherwise(0))
        .cast("bigint")
        .alias("toss_winner_won"),
    )
    return g.select("*", (F.col("toss_winner_won") / F.col("matches")).alias("share"))


def first_innings(balls: DataFrame) -> DataFrame:
    """First-innings totals with the venue and match type of their match."""
    return team_innings_totals(balls.filter(F.col("innings_no") == 1), keep=("venue", "match_type"))


def venue_scoring(first: DataFrame) -> DataFrame:
    """Average, extremes and lower median of first-innings scores per ground."""
    return first.groupBy("venue", "match_type").agg(
        F.count(F.lit(1)).alias("innings"),
        F.avg("runs").alias("avg_runs"),
        F.max("runs").alias("max_runs"),
        F.min("runs").alias("min_runs"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY runs)").cast("bigint").alias("median_runs"),
    )


def approx_innings_quantiles(first: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of first-innings totals per ground, from mergeable sketches."""
    g = first.groupBy("venue", "match_type").agg(
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("runs", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("venue", "match_type", "innings", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])


def team_win_streaks(current: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive wins (earliest on ties).

    Positions within a team come from ``ordinal_within`` (no window over a
    whole team); a streak is a run of wins whose position minus its rank
    among the team's wins is constant, so streaks and the longest one are
    grouped aggregates with partial aggregation.
    """
    from crease.operators.sequences import ordinal_within

    r = _team_results(current).filter(F.col("start_date").isNotNull())
    won = F.coalesce(F.col("winner") == F.col("team"), F.lit(False))
    seq = ordinal_within(
        r.select("team", "match_id", "start_date", won.alias("won")), ["team"], ["start_date", "match_id"], "_pos"
    )
    wins = ordinal_within(seq.filter("won"), ["team"], ["start_date", "match_id"], "_win_pos")
    streaks = wins.groupBy("team", (F.col("_pos") - F.col("_win_pos")).alias("_island")).agg(
        F.count(F.lit(1)).cast("int").alias("longest"),
        F.min(F.struct("_pos", "match_id", "start_date")).alias("_from"),
        F.max(F.struct("_pos", "match_id", "start_date")).alias("_to"),
    )
    best = streaks.groupBy("team").agg(
        F.max(F.struct("longest", (-F.col("_from._pos")).alias("_neg_from"), "_from", "_to")).alias("_b")
    )
    return best.select(
        "team", F.col("_b.longest").alias("longest"),
        F.col("_b._from.match_id").alias("from_match"), F.col("_b._to.match_id").alias("to_match"),
        F.col("_b._from.start_date").alias("from_date"), F.col("_b._to.start_date").alias("to_date"),
    )


def wicket_kind_summary(wicket_rows: DataFrame) -> DataFrame:
    """Dismissals by kind per season and match type, with their share."""
    w = wicket_rows.filter(F.col("kind").isNotNull())
    g = w.groupBy("season", "match_type", "kind").agg(F.count(F.lit(1)).alias("wickets"))
    per = Window.partitionBy("season", "match_type")
    return g.select("season", "match_type", "kind", "wickets", (F.col("wickets") / F.sum("wickets").over(per)).alias("share"))


_EXTRA_SUM_SQL = " + ".join(f"coalesce(TRY_CAST(json_extract(d, '$.extras.{k}') AS BIGINT), 0)" for k in EXTRA_KINDS)

#: DuckDB statement of ``team_innings_totals`` over the current documents.
TEAM_INNINGS_TOTALS_SQL = f"""
WITH cur AS ({CURRENT_DOCUMENTS_SQL}),
inn AS (
  SELECT match_id, innings_no, json_extract(content, '$.innings[' || (innings_no - 1) || ']') AS j
  FROM (SELECT match_id, content,
               unnest(range(1, CAST(coalesce(json_array_length(content, '$.innings'), 0) AS BIGINT) + 1)) AS innings_no
        FROM cur)
),
ov AS (
  SELECT match_id, innings_no, json_extract_string(j, '$.team') AS team,
         coalesce(TRY_CAST(json_extract(j, '$.super_over') AS BOOLEAN), false) AS super_over,
         unnest(json_extract(j, '$.overs[*]')) AS o
  FROM inn
),
dl AS (
  SELECT match_id, innings_no, team, super_over, unnest(json_extract(o, '$.deliveries[*]')) AS d FROM ov
),
balls AS (
  SELECT match_id, innings_no, team, super_over,
         coalesce(TRY_CAST(json_extract(d, '$.runs') AS BIGINT), 0) AS bat,
         {_EXTRA_SUM_SQL} AS extra,
         coalesce(TRY_CAST(json_extract(d, '$.extras.wides') AS BIGINT), 0) AS wides,
         coalesce(TRY_CAST(json_extract(d, '$.extras.noballs') AS BIGINT), 0) AS noballs,
         len(list_filter(coalesce(json_extract_string(d, '$.wickets[*].kind'), []),
                         lambda k: k IS DISTINCT FROM 'retired hurt')) AS wk
  FROM dl
),
agg AS (
  SELECT match_id, innings_no, team, super_over,
         CAST(sum(bat + extra) AS BIGINT) AS runs, CAST(sum(extra) AS BIGINT) AS extras,
         CAST(sum(wk) AS BIGINT) AS wickets,
         CAST(sum(CASE WHEN wides = 0 AND noballs = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
  FROM balls GROUP BY match_id, innings_no, team, super_over
)
SELECT match_id, CAST(innings_no AS INTEGER) AS innings_no, team, super_over, runs, extras, wickets, legal_balls,
       CAST(legal_balls // 6 AS VARCHAR) || '.' || CAST(legal_balls % 6 AS VARCHAR) AS overs,
       CASE WHEN legal_balls > 0 THEN 6.0 * runs / legal_balls END AS run_rate
FROM agg
"""

#: DuckDB: one row per current match and distinct team name, with season, type and winner.
_TEAM_RESULTS_SQL = f"""
SELECT match_id, start_date, CAST(year(start_date) AS INTEGER) AS season,
       json_extract_string(content, '$.info.match_type') AS match_type,
       json_extract_string(content, '$.info.outcome.winner') AS winner,
       unnest(list_distinct(json_extract_string(content, '$.info.teams[*]'))) AS team
FROM ({CURRENT_DOCUMENTS_SQL})
"""

#: DuckDB statement of ``team_season_record``.
TEAM_SEASON_RECORD_SQL = f"""
WITH r AS ({_TEAM_RESULTS_SQL}),
g AS (
  SELECT season, match_type, team, count(*) AS played,
         CAST(sum(CASE WHEN winner = team THEN 1 ELSE 0 END) AS BIGINT) AS won,
         CAST(sum(CASE WHEN winner IS NOT NULL AND winner <> team THEN 1 ELSE 0 END) AS BIGINT) AS lost,
         CAST(sum(CASE WHEN winner IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_result
  FROM r WHERE season IS NOT NULL AND team IS NOT NULL GROUP BY season, match_type, team
)
SELECT *, CASE WHEN won + lost > 0 THEN won / (won + lost) END AS win_pct FROM g
"""

#: DuckDB statement of ``head_to_head``.
HEAD_TO_HEAD_SQL = f"""
WITH c AS (
  SELECT json_extract_string(content, '$.info.match_type') AS match_type,
         json_extract_string(content, '$.info.outcome.winner') AS winner,
         list_sort(list_distinct(json_extract_string(content, '$.info.teams[*]'))) AS t
  FROM ({CURRENT_DOCUMENTS_SQL})
), two AS (SELECT t[1] AS team_a, t[2] AS team_b, match_type, winner FROM c WHERE len(t) = 2)
SELECT team_a, team_b, match_type, count(*) AS matches,
       CAST(sum(CASE WHEN winner = team_a THEN 1 ELSE 0 END) AS BIGINT) AS team_a_wins,
       CAST(sum(CASE WHEN winner = team_b THEN 1 ELSE 0 END) AS BIGINT) AS team_b_wins,
       CAST(sum(CASE WHEN winner IS DISTINCT FROM team_a AND winner IS DISTINCT FROM team_b THEN 1 ELSE 0 END) AS BIGINT)
         AS others
FROM two GROUP BY team_a, team_b, match_type
"""

#: DuckDB statement of ``toss_outcomes``.
TOSS_OUTCOMES_SQL = f"""
WITH c AS (
  SELECT json_extract_string(content, '$.info.venue') AS venue,
         json_extract_string(content, '$.info.toss.decision') AS decision,
         json_extract_string(content, '$.info.toss.winner') AS toss_winner,
         json_extract_string(content, '$.info.outcome.winner') AS winner
  FROM ({CURRENT_DOCUMENTS_SQL})
)
SELECT venue, decision, count(*) AS matches,
       CAST(sum(CASE WHEN toss_winner = winner THEN 1 ELSE 0 END) AS BIGINT) AS toss_winner_won,
       sum(CASE WHEN toss_winner = winner THEN 1 ELSE 0 END) / count(*) AS share
FROM c WHERE toss_winner IS NOT NULL AND winner IS NOT NULL
GROUP BY venue, decision
"""


TOTAL_SQL = "coalesce(runs, 0) + " + " + ".join(f"coalesce(extras_{k}, 0)" for k in EXTRA_KINDS)

#: DuckDB statement of ``over_progression``.
OVER_PROGRESSION_SQL = f"""
WITH per_over AS (
  SELECT match_id, innings_no, "over", CAST(sum({TOTAL_SQL}) AS BIGINT) AS over_runs,
         CAST(sum(wicket_count) AS BIGINT) AS over_wickets
  FROM ({BALLS_SQL}) GROUP BY match_id, innings_no, "over"
)
SELECT *, CAST(sum(over_runs) OVER w AS BIGINT) AS cumulative_runs,
          CAST(sum(over_wickets) OVER w AS BIGINT) AS cumulative_wickets
FROM per_over
WINDOW w AS (PARTITION BY match_id, innings_no ORDER BY "over" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

#: DuckDB statement of ``super_over_results``.
SUPER_OVER_RESULTS_SQL = f"""
SELECT match_id, innings_no, team, CAST(sum({TOTAL_SQL}) AS BIGINT) AS runs,
       CAST(sum(wicket_count) AS BIGINT) AS wickets, count(*) AS balls
FROM ({BALLS_SQL}) WHERE super_over GROUP BY match_id, innings_no, team
"""

#: DuckDB statement of ``boundary_share``.
BOUNDARY_SHARE_SQL = f"""
WITH g AS (
  SELECT season, match_type, team, CAST(coalesce(sum(runs), 0) AS BIGINT) AS bat_runs,
         CAST(sum(CASE WHEN runs = 4 THEN 1 ELSE 0 END) AS BIGINT) AS fours,
         CAST(sum(CASE WHEN runs = 6 THEN 1 ELSE 0 END) AS BIGINT) AS sixes
  FROM ({BALLS_SQL}) WHERE NOT super_over AND season IS NOT NULL GROUP BY season, match_type, team
)
SELECT *, CASE WHEN bat_runs <> 0 THEN (4 * fours + 6 * sixes) / bat_runs END AS boundary_share FROM g
"""

#: DuckDB statement of ``extras_by_team_season``.
EXTRAS_BY_TEAM_SEASON_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN team = _teams[1] THEN _teams[2] WHEN team = _teams[2] THEN _teams[1] END AS fielding_team
  FROM ({BALLS_SQL}) WHERE team = _teams[1] OR team = _teams[2]
), g AS (
  SELECT season, fielding_team,
         {", ".join(f"CAST(sum(coalesce(extras_{k}, 0)) AS BIGINT) AS {k}" for k in EXTRA_KINDS)},
         count(DISTINCT match_id) AS _m
  FROM b GROUP BY season, fielding_team
)
SELECT season, fielding_team, {", ".join(EXTRA_KINDS)}, {" + ".join(EXTRA_KINDS)} AS total,
       ({" + ".join(EXTRA_KINDS)}) / _m AS per_match
FROM g
"""

#: DuckDB statement of ``powerplay_totals``.
POWERPLAY_TOTALS_SQL = f"""
WITH inn AS (
  SELECT match_id, innings_no, season, match_type, team, CAST(sum({TOTAL_SQL}) AS BIGINT) AS runs,
         CAST(sum(wicket_count) AS BIGINT) AS wickets
  FROM ({BALLS_SQL})
  WHERE match_type IN ('T20', 'ODI') AND NOT super_over AND "over" BETWEEN 0 AND 5 AND season IS NOT NULL
  GROUP BY match_id, innings_no, season, match_type, team
)
SELECT season, match_type, team, count(*) AS innings, avg(runs) AS avg_runs, avg(wickets) AS avg_wickets,
       max(runs) AS best_runs
FROM inn GROUP BY season, match_type, team
"""


#: DuckDB statement of ``partnerships``.
PARTNERSHIPS_SQL = f"""
WITH b AS (
  SELECT *, 1 + coalesce(sum(wicket_count) OVER (PARTITION BY match_id, innings_no ORDER BY "over", ball_no
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS wicket_no
  FROM ({BALLS_SQL})
), g AS (
  SELECT match_id, innings_no, wicket_no,
         arg_min(list_sort(list_distinct([batter, non_striker])), ("over", ball_no)) AS pair,
         CAST(sum({TOTAL_SQL}) AS BIGINT) AS runs,
         CAST(sum(CASE WHEN coalesce(extras_wides, 0) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS balls,
         arg_max(wicket_count > 0, ("over", ball_no)) AS ended_by_wicket
  FROM b GROUP BY match_id, innings_no, wicket_no
)
SELECT match_id, innings_no, CAST(wicket_no AS INTEGER) AS wicket_no, pair[1] AS batter_1, pair[2] AS batter_2,
       runs, balls, ended_by_wicket
FROM g
"""

#: DuckDB statement of ``fall_of_wickets``.
FALL_OF_WICKETS_SQL = f"""
WITH b AS (
  SELECT *, sum({TOTAL_SQL}) OVER (PARTITION BY match_id, innings_no ORDER BY "over", ball_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score,
         sum(CASE WHEN coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY match_id, innings_no, "over" ORDER BY ball_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS legal_so_far
  FROM ({BALLS_SQL})
), w AS (
  SELECT * FROM (
    SELECT *, json_extract_string(d, '$.wickets[' || pos || '].kind') AS kind,
           json_extract_string(d, '$.wickets[' || pos || '].player_out') AS player_out
    FROM (SELECT *, unnest(range(0, wicket_count)) AS pos FROM b)
  ) WHERE kind IS NOT NULL
)
SELECT match_id, innings_no,
       CAST(row_number() OVER (PARTITION BY match_id, innings_no ORDER BY "over", ball_no, pos) AS INTEGER) AS wicket_no,
       CAST(score AS BIGINT) AS score, CAST("over" AS VARCHAR) || '.' || CAST(legal_so_far AS VARCHAR) AS over_ball,
       player_out, kind
FROM w
"""

#: DuckDB statement of ``wicket_kind_summary``.
WICKET_KIND_SUMMARY_SQL = f"""
WITH w AS (
  SELECT season, match_type, unnest(json_extract_string(d, '$.wickets[*].kind')) AS kind
  FROM ({BALLS_SQL}) WHERE wicket_count > 0
), g AS (
  SELECT season, match_type, kind, count(*) AS wickets FROM w WHERE kind IS NOT NULL GROUP BY season, match_type, kind
)
SELECT season, match_type, kind, wickets, wickets / sum(wickets) OVER (PARTITION BY season, match_type) AS share FROM g
"""


#: DuckDB statement of ``venue_scoring`` (lower median by position).
VENUE_SCORING_SQL = f"""
WITH t AS (SELECT * FROM ({TEAM_INNINGS_TOTALS_SQL}) WHERE innings_no = 1),
h AS (SELECT match_id, json_extract_string(content, '$.info.venue') AS venue,
             json_extract_string(content, '$.info.match_type') AS match_type FROM ({CURRENT_DOCUMENTS_SQL}))
SELECT venue, match_type, count(*) AS innings, avg(runs) AS avg_runs, max(runs) AS max_runs, min(runs) AS min_runs,
       list_sort(list(runs))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS median_runs
FROM t JOIN h ON t.match_id = h.match_id
GROUP BY venue, match_type
"""

#: DuckDB statement of ``match_result_check``.
MATCH_RESULT_CHECK_SQL = f"""
WITH t AS ({TEAM_INNINGS_TOTALS_SQL}),
e AS (
  SELECT match_id, json_extract_string(content, '$.info.outcome.winner') AS stated_winner,
         TRY_CAST(json_extract(content, '$.info.outcome.by.runs') AS BIGINT) AS stated_by_runs,
         TRY_CAST(json_extract(content, '$.info.outcome.by.wickets') AS BIGINT) AS stated_by_wickets,
         json_extract_string(content, '$.innings[0].team') AS first_team,
         json_extract_string(content, '$.innings[1].team') AS second_team
  FROM ({CURRENT_DOCUMENTS_SQL})
  WHERE json_extract_string(content, '$.info.match_type') IN ('T20', 'ODI')
    AND json_array_length(content, '$.innings') = 2
    AND NOT coalesce(TRY_CAST(json_extract(content, '$.innings[0].super_over') AS BOOLEAN), false)
    AND NOT coalesce(TRY_CAST(json_extract(content, '$.innings[1].super_over') AS BOOLEAN), false)
), j AS (
  SELECT e.*, a.runs AS first_runs, b.runs AS second_runs, b.wickets AS second_wickets,
         CASE WHEN a.runs > b.runs THEN e.first_team WHEN b.runs > a.runs THEN e.second_team END AS derived_winner
  FROM e
  LEFT JOIN t a ON a.match_id = e.match_id AND a.innings_no = 1
  LEFT JOIN t b ON b.match_id = e.match_id AND b.innings_no = 2
)
SELECT match_id, first_team, first_runs, second_team, second_runs, second_wickets, derived_winner, stated_winner,
       stated_by_runs, stated_by_wickets, derived_winner IS NOT DISTINCT FROM stated_winner AS agrees
FROM j
"""

#: DuckDB statement of ``team_win_streaks``.
TEAM_WIN_STREAKS_SQL = f"""
WITH r AS (SELECT * FROM ({_TEAM_RESULTS_SQL}) WHERE start_date IS NOT NULL AND team IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY start_date, match_id) AS pos FROM r),
w AS (SELECT *, pos - row_number() OVER (PARTITION BY team ORDER BY pos) AS isl FROM s WHERE winner = team),
st AS (
  SELECT team, isl, count(*) AS len, min(pos) AS p0, arg_min(match_id, pos) AS from_match,
         arg_max(match_id, pos) AS to_match, arg_min(start_date, pos) AS from_date, arg_max(start_date, pos) AS to_date
  FROM w GROUP BY team, isl
),
best AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY len DESC, p0) AS rk FROM st)
SELECT team, CAST(len AS INTEGER) AS longest, from_match, to_match, from_date, to_date FROM best WHERE rk = 1
"""
