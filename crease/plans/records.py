"""Batting and bowling records derived from the ball grain.

Every plan here starts from ``match_balls``: the balls of the current
documents with the few header values the records need (season, date,
match type, venue, teams) computed from the same document row, so no plan
joins balls back to headers. Aggregations are plain ``groupBy``s whose
partial aggregation runs before the shuffle; a batter or bowler with a
huge number of balls therefore costs one combined row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalar import overs_text, zero_if_null
from crease.plans.matches import BALLS_SQL, EXTRA_COLUMNS, balls_of, header_values

#: Dismissals credited to the bowler.
BOWLER_WICKETS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")

MATCH_CONTEXT = ("season", "start_date", "match_type", "venue", "team_a", "team_b")


def match_balls(current: DataFrame) -> DataFrame:
    """Balls of current documents with match context; placeholders included."""
    hv = header_values(F.col("info"))
    balls = balls_of(current, keep=("info",))
    return balls.select(
        *[c for c in balls.columns if c != "info"],
        *[hv[k].alias(k) for k in MATCH_CONTEXT],
        F.col("info.outcome.winner").alias("winner"),
    )


def is_wide(df_col_prefix: str = "") -> Column:
    return zero_if_null(F.col(f"{df_col_prefix}extras_wides")) > 0


def is_legal() -> Column:
    return (zero_if_null(F.col("extras_wides")) == 0) & (zero_if_null(F.col("extras_noballs")) == 0)


def ball_total() -> Column:
    """Runs off the bat plus all five extras, nulls as 0."""
    total = zero_if_null(F.col("runs"))
    for c in EXTRA_COLUMNS:
        total = total + zero_if_null(F.col(c))
    return total


def extras_total() -> Column:
    total = F.lit(0).cast("bigint")
    for c in EXTRA_COLUMNS:
        total = total + zero_if_null(F.col(c))
    return total


def played_balls(balls: DataFrame, super_overs: bool = False) -> DataFrame:
    """Real balls (no placeholders), super-over innings left out unless asked."""
    out = balls.filter(F.col("innings_no").isNotNull())
    return out if super_overs else out.filter(~F.col("super_over"))


def batter_innings(balls: DataFrame) -> DataFrame:
    """Each batter's innings: runs, balls faced, fours, sixes, whether and how out.

    A name appearing as batter, non-striker or dismissed player bats in that
    innings. Each delivery emits one entry per role and a single grouped
    aggregate folds them, instead of three aggregates joined together.
    """
    played = played_balls(balls)
    facts = played.select(
        "match_id", "innings_no", "team", *MATCH_CONTEXT, "batter", "non_striker", "runs", "extras_wides", "over", "ball_no",
        F.posexplode_outer("wickets").alias("_wpos", "_w"),
    )
    # A ball with several wickets has several rows; its runs count on the first.
    counted = F.coalesce(F.col("_wpos"), F.lit(0)) == 0
    runs = zero_if_null(F.col("runs"))
    zero = F.lit(0).cast("bigint")
    no_out = F.lit(None).cast("struct<over:bigint,ball_no:int,wicket_no:int,kind:string>")
    as_batter = F.struct(
        F.col("batter").alias("name"),
        F.when(counted, runs).otherwise(zero).alias("runs"),
        F.when(counted & ~is_wide(), 1).otherwise(0).cast("bigint").alias("balls"),
        F.when(counted & (runs == 4), 1).otherwise(0).cast("bigint").alias("fours"),
        F.when(counted & (runs == 6), 1).otherwise(0).cast("bigint").alias("sixes"),
        no_out.alias("out_at"),
    )
    as_partner = F.struct(
        F.col("non_striker").alias("name"), zero.alias("runs"), zero.alias("balls"), zero.alias("fours"),
        zero.alias("sixes"), no_out.alias("out_at"),
    )
    dismissal = F.struct(
        F.col("over"), F.col("ball_no"), (F.col("_wpos") + 1).cast("int").alias("wicket_no"), F.col("_w.kind").alias("kind")
    )
    as_out = F.struct(
        F.col("_w.player_out").alias("name"), zero.alias("runs"), zero.alias("balls"), zero.alias("fours"),
        zero.alias("sixes"),
        F.when(F.col("_w.kind") != "retired hurt", dismissal)
        .otherwise(no_out)
        .alias("out_at"),
    )
    roles = facts.select(
        "match_id", "innings_no", "team", *MATCH_CONTEXT, F.explode(F.array(as_batter, as_partner, as_out)).alias("r")
    ).filter(F.col("r.name").isNotNull())
    return roles.groupBy("match_id", "innings_no", "team", *MATCH_CONTEXT, F.col("r.name").alias("batter")).agg(
        F.sum("r.runs").alias("runs"),
        F.sum("r.balls").alias("balls"),
        F.sum("r.fours").alias("fours"),
        F.sum("r.sixes").alias("sixes"),
        F.min("r.out_at").alias("_out_at"),
    ).select(
        "match_id", "innings_no", "team", "batter", "runs", "balls", "fours", "sixes",
        F.col("_out_at").isNotNull().alias("out"),
        F.col("_out_at.kind").alias("how_out"),
        *MATCH_CONTEXT,
    )


INNINGS_COLUMNS = ("match_id", "innings_no", "team", "batter", "runs", "balls", "fours", "sixes", "out", "how_out")


def batter_career(innings: DataFrame) -> DataFrame:
    """Career batting per player and match type."""
    g = innings.groupBy("batter", "match_type").agg(
        F.countDistinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("innings"),
        F.sum(F.when(~F.col("out"), 1).otherwise(0)).cast("bigint").alias("not_outs"),
        F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.max(F.struct(F.col("runs"), (~F.col("out")).alias("not_out"))).alias("_best"),
    )
    outs = F.col("innings") - F.col("not_outs")
    return g.select(
        "batter", "match_type", "matches", "innings", "not_outs", "runs", "balls", "fours", "sixes",
        F.col("_best.runs").alias("highest"),
        F.col("_best.not_out").alias("highest_not_out"),
        F.when(outs > 0, F.col("runs") / outs).alias("average"),
        F.when(F.col("balls") > 0, 100.0 * F.col("runs") / F.col("balls")).alias("strike_rate"),
    )


def top_scorers_by_season(innings: DataFrame, k: int = 10) -> DataFrame:
    """Leading run scorers per season and match type; ties at the cut all kept."""
    totals = innings.filter(F.col("season").isNotNull()).groupBy("season", "match_type", "batter").agg(
        F.sum("runs").alias("runs")
    )
    w = Window.partitionBy("season", "match_type").orderBy(F.col("runs").desc_nulls_last())
    return (
        totals.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("season", "match_type", "batter", "runs", "rank")
    )


def highest_innings(innings: DataFrame, k: int = 50) -> DataFrame:
    """The highest individual scores per match type; ties at the cut all kept.

    The top ``k`` of each partition is found before the shuffle, so only a
    bounded number of candidates per task and match type is ranked.
    """
    w = Window.partitionBy("match_type").orderBy(F.col("runs").desc_nulls_last())
    return (
        innings.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(
            "match_type", "rank", "batter", "team", "match_id", "innings_no", "runs", "balls",
            (~F.col("out")).alias("not_out"), "season",
        )
    )


def batter_milestones(innings: DataFrame) -> DataFrame:
    """Fifties, hundreds, ducks and golden ducks per batter and match type."""
    ducks = (F.col("runs") == 0) & F.col("out")
    return innings.groupBy("batter", "match_type").agg(
        F.sum(F.when(F.col("runs").between(50, 99), 1).otherwise(0)).cast("bigint").alias("fifties"),
        F.sum(F.when(F.col("runs") >= 100, 1).otherwise(0)).cast("bigint").alias("hundreds"),
        F.sum(F.when(ducks, 1).otherwise(0)).cast("bigint").alias("ducks"),
        F.sum(F.when(ducks & (F.col("balls") == 1), 1).otherwise(0)).cast("bigint").alias("golden_ducks"),
    )


def batter_rolling_form(innings: DataFrame, span: int = 5) -> DataFrame:
    """Runs over each innings and the previous ``span - 1`` of the same batter.

    Innings are numbered per batter with ``ordinal_within``; each innings is
    then sent to the ``span`` positions whose window it belongs to and the
    windows are summed by a join and aggregate keyed by ``(batter,
    position)``, which spreads even the longest career over many tasks.
    """
    from crease.operators.sequences import ordinal_within

    dated = innings.filter(F.col("start_date").isNotNull()).select(
        "batter", "match_id", "innings_no", "start_date", "runs", "out"
    )
    seq = ordinal_within(dated, ["batter"], ["start_date", "match_id", "innings_no"], "innings_seq")
    spread = seq.select(
        "batter", "innings_seq", F.col("runs").alias("_r"), F.col("out").alias("_o"),
        F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("_ahead"),
    ).select("batter", (F.col("innings_seq") + F.col("_ahead")).alias("innings_seq"), "_r", "_o")
    windows = spread.groupBy("batter", "innings_seq").agg(
        F.sum("_r").alias("last5_runs"),
        F.count(F.lit(1)).cast("int").alias("last5_innings"),
        F.sum(F.when(F.col("_o"), 1).otherwise(0)).alias("_outs"),
    )
    j = seq.join(windows, ["batter", "innings_seq"])
    return j.select(
        "batter", "match_id", "innings_no", "start_date",
        F.col("innings_seq").cast("int").alias("innings_seq"),
        "runs", "last5_runs", "last5_innings",
        F.when(F.col("_outs") > 0, F.col("last5_runs") / F.col("_outs")).alias("last5_average"),
    )


def batter_vs_bowler(balls: DataFrame) -> DataFrame:
    """Balls, runs, dots and dismissals of every batter against every bowler."""
    played = played_balls(balls)
    counted = ~is_wide()
    credited = F.filter(
        "wickets", lambda w: w["kind"].isin(*BOWLER_WICKETS) & (w["player_out"] == F.col("batter"))
    )
    return played.groupBy("batter", "bowler").agg(
        F.sum(F.when(counted, 1).otherwise(0)).cast("bigint").alias("balls"),
        F.sum(zero_if_null(F.col("runs"))).alias("runs"),
        F.sum(F.when(counted & (zero_if_null(F.col("runs")) == 0), 1).otherwise(0)).cast("bigint").alias("dots"),
        F.sum(F.when(F.size(credited) > 0, 1).otherwise(0)).cast("bigint").alias("dismissals"),
    )


def bowler_match_figures(balls: DataFrame) -> DataFrame:
    """Each bowler's figures per match innings, with maidens."""
    played = balls.filter(F.col("innings_no").isNotNull())
    legal = is_legal()
    conceded = zero_if_null(F.col("runs")) + zero_if_null(F.col("extras_wides")) + zero_if_null(F.col("extras_noballs"))
    credited = F.size(F.filter("wickets", lambda w: w["kind"].isin(*BOWLER_WICKETS)))
    by_bowler_over = played.groupBy("match_id", "innings_no", "over", "bowler", *MATCH_CONTEXT, "super_over").agg(
        F.sum(F.when(legal, 1).otherwise(0)).cast("bigint").alias("legal_balls"),
        F.sum(conceded).cast("bigint").alias("runs_conceded"),
        F.sum(credited).cast("bigint").alias("wickets"),
        F.sum(zero_if_null(F.col("extras_wides"))).cast("bigint").alias("wides"),
        F.sum(zero_if_null(F.col("extras_noballs"))).cast("bigint").alias("noballs"),
    )
    # One row per bowler and over; an over bowled by one bowler alone has one row.
    over_rows = Window.partitionBy("match_id", "innings_no", "over")
    maiden = (
        (F.count(F.lit(1)).over(over_rows) == 1) & (F.col("legal_balls") >= 6) & (F.col("runs_conceded") == 0)
    )
    figures = (
        by_bowler_over.withColumn("_maiden", F.when(maiden, 1).otherwise(0))
        .groupBy("match_id", "innings_no", "bowler", *MATCH_CONTEXT, "super_over")
        .agg(
            F.sum("legal_balls").alias("legal_balls"),
            F.sum("_maiden").cast("bigint").alias("maidens"),
            F.sum("runs_conceded").alias("runs_conceded"),
            F.sum("wickets").alias("wickets"),
            F.sum("wides").alias("wides"),
            F.sum("noballs").alias("noballs"),
        )
    )
    return figures.select(
        "match_id", "innings_no", "bowler", "legal_balls", overs_text("legal_balls").alias("overs"), "maidens",
        "runs_conceded", "wickets", "wides", "noballs", *MATCH_CONTEXT, "super_over",
    )


FIGURES_COLUMNS = (
    "match_id", "innings_no", "bowler", "legal_balls", "overs", "maidens", "runs_conceded", "wickets", "wides", "noballs",
)


def bowler_career(figures: DataFrame) -> DataFrame:
    """Career bowling per player and match type, with best figures."""
    f = figures.filter(~F.col("super_over"))
    g = f.groupBy("bowler", "match_type").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum("legal_balls").alias("legal_balls"),
        F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
        F.sum("maidens").alias("maidens"),
        F.max(F.struct(F.col("wickets"), (-F.col("runs_conceded")).alias("neg_runs"))).alias("_best"),
        F.sum(F.when(F.col("wickets") >= 5, 1).otherwise(0)).cast("bigint").alias("five_fors"),
    )
    return g.select(
        "bowler", "match_type", "innings", "legal_balls", "runs_conceded", "wickets", "maidens",
        F.when(F.col("wickets") > 0, F.col("runs_conceded") / F.col("wickets")).alias("average"),
        F.when(F.col("legal_balls") > 0, 6.0 * F.col("runs_conceded") / F.col("legal_balls")).alias("economy"),
        F.when(F.col("wickets") > 0, F.col("legal_balls") / F.col("wickets")).alias("strike_rate"),
        F.col("_best.wickets").alias("best_wickets"),
        (-F.col("_best.neg_runs")).alias("best_runs"),
        "five_fors",
    )


def death_over_economy(balls: DataFrame, min_balls: int = 12) -> DataFrame:
    """Economy per bowler and season in overs 16 to 19 of T20 innings."""
    death = played_balls(balls).filter(
        (F.col("match_type") == "T20") & F.col("over").between(16, 19) & F.col("season").isNotNull()
    )
    conceded = zero_if_null(F.col("runs")) + zero_if_null(F.col("extras_wides")) + zero_if_null(F.col("extras_noballs"))
    g = death.groupBy("season", "bowler").agg(
        F.sum(F.when(is_legal(), 1).otherwise(0)).cast("bigint").alias("legal_balls"),
        F.sum(conceded).cast("bigint").alias("runs_conceded"),
    )
    return g.filter(F.col("legal_balls") >= min_balls).select(
        "season", "bowler", "legal_balls", "runs_conceded",
        (6.0 * F.col("runs_conceded") / F.col("legal_balls")).alias("economy"),
    )


def dot_ball_share(balls: DataFrame) -> DataFrame:
    """Share of legal balls with nothing scored, per bowler and season."""
    legal = played_balls(balls).filter(F.col("season").isNotNull() & is_legal())
    g = legal.groupBy("season", "bowler").agg(
        F.count(F.lit(1)).alias("legal_balls"),
        F.sum(F.when(ball_total() == 0, 1).otherwise(0)).cast("bigint").alias("dots"),
    )
    return g.select("season", "bowler", "legal_balls", "dots", (F.col("dots") / F.col("legal_balls")).alias("dot_share"))


_CREDITED_SQL = ", ".join(f"'{k}'" for k in BOWLER_WICKETS)
_LEGAL_SQL = "coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0"
_CONCEDED_SQL = "coalesce(runs, 0) + coalesce(extras_wides, 0) + coalesce(extras_noballs, 0)"

#: DuckDB statement of ``batter_vs_bowler``.
BATTER_VS_BOWLER_SQL = f"""
SELECT batter, bowler,
       CAST(sum(CASE WHEN coalesce(extras_wides, 0) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS balls,
       CAST(sum(coalesce(runs, 0)) AS BIGINT) AS runs,
       CAST(sum(CASE WHEN coalesce(extras_wides, 0) = 0 AND coalesce(runs, 0) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS dots,
       CAST(sum(CASE WHEN len(list_filter(
                  list_zip(coalesce(json_extract_string(d, '$.wickets[*].kind'), []),
                           coalesce(json_extract_string(d, '$.wickets[*].player_out'), [])),
                  lambda w: w[1] IN ({_CREDITED_SQL}) AND w[2] = batter)) > 0 THEN 1 ELSE 0 END) AS BIGINT)
         AS dismissals
FROM ({BALLS_SQL}) WHERE NOT super_over
GROUP BY batter, bowler
"""

#: DuckDB statement of ``dot_ball_share``.
DOT_BALL_SHARE_SQL = f"""
WITH g AS (
  SELECT season, bowler, count(*) AS legal_balls,
         CAST(sum(CASE WHEN coalesce(runs, 0) + coalesce(extras_byes, 0) + coalesce(extras_legbyes, 0)
                          + coalesce(extras_penalty, 0) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS dots
  FROM ({BALLS_SQL}) WHERE NOT super_over AND season IS NOT NULL AND {_LEGAL_SQL}
  GROUP BY season, bowler
)
SELECT season, bowler, legal_balls, dots, dots / legal_balls AS dot_share FROM g
"""

#: DuckDB statement of ``death_over_economy``.
DEATH_OVER_ECONOMY_SQL = f"""
WITH g AS (
  SELECT season, bowler, CAST(sum(CASE WHEN {_LEGAL_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls,
         CAST(sum({_CONCEDED_SQL}) AS BIGINT) AS runs_conceded
  FROM ({BALLS_SQL})
  WHERE match_type = 'T20' AND "over" BETWEEN 16 AND 19 AND NOT super_over AND season IS NOT NULL
  GROUP BY season, bowler
)
SELECT season, bowler, legal_balls, runs_conceded, 6.0 * runs_conceded / legal_balls AS economy
FROM g WHERE legal_balls >= 12
"""

#: DuckDB: bowler figures per match innings, with super-over flag and match type.
_FIGURES_SQL = f"""
WITH per_over AS (
  SELECT match_id, innings_no, "over", bowler, super_over, match_type,
         CAST(sum(CASE WHEN {_LEGAL_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls,
         CAST(sum({_CONCEDED_SQL}) AS BIGINT) AS runs_conceded,
         CAST(sum(len(list_filter(coalesce(json_extract_string(d, '$.wickets[*].kind'), []),
                                  lambda k: k IN ({_CREDITED_SQL})))) AS BIGINT) AS wickets,
         CAST(sum(coalesce(extras_wides, 0)) AS BIGINT) AS wides,
         CAST(sum(coalesce(extras_noballs, 0)) AS BIGINT) AS noballs
  FROM ({BALLS_SQL}) GROUP BY match_id, innings_no, "over", bowler, super_over, match_type
), marked AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY match_id, innings_no, "over") = 1
                      AND legal_balls >= 6 AND runs_conceded = 0 THEN 1 ELSE 0 END AS maiden
  FROM per_over
), g AS (
  SELECT match_id, innings_no, bowler, super_over, match_type, CAST(sum(legal_balls) AS BIGINT) AS legal_balls,
         CAST(sum(maiden) AS BIGINT) AS maidens, CAST(sum(runs_conceded) AS BIGINT) AS runs_conceded,
         CAST(sum(wickets) AS BIGINT) AS wickets, CAST(sum(wides) AS BIGINT) AS wides,
         CAST(sum(noballs) AS BIGINT) AS noballs
  FROM marked GROUP BY match_id, innings_no, bowler, super_over, match_type
)
SELECT match_id, innings_no, bowler, legal_balls,
       CAST(legal_balls // 6 AS VARCHAR) || '.' || CAST(legal_balls % 6 AS VARCHAR) AS overs,
       maidens, runs_conceded, wickets, wides, noballs, super_over, match_type
FROM g
"""

#: DuckDB statement of ``bowler_match_figures``.
BOWLER_MATCH_FIGURES_SQL = f"""
SELECT match_id, innings_no, bowler, legal_balls, overs, maidens, runs_conceded, wickets, wides, noballs
FROM ({_FIGURES_SQL})
"""

#: DuckDB statement of ``bowler_career``.
BOWLER_CAREER_SQL = f"""
WITH g AS (
  SELECT bowler, match_type, count(*) AS innings, CAST(sum(legal_balls) AS BIGINT) AS legal_balls,
         CAST(sum(runs_conceded) AS BIGINT) AS runs_conceded, CAST(sum(wickets) AS BIGINT) AS wickets,
         CAST(sum(maidens) AS BIGINT) AS maidens,
         arg_max(wickets, (wickets, -runs_conceded)) AS best_wickets,
         arg_max(runs_conceded, (wickets, -runs_conceded)) AS best_runs,
         CAST(sum(CASE WHEN wickets >= 5 THEN 1 ELSE 0 END) AS BIGINT) AS five_fors
  FROM ({_FIGURES_SQL}) WHERE NOT super_over GROUP BY bowler, match_type
)
SELECT bowler, match_type, innings, legal_balls, runs_conceded, wickets, maidens,
       CASE WHEN wickets > 0 THEN runs_conceded / wickets END AS average,
       CASE WHEN legal_balls > 0 THEN 6.0 * runs_conceded / legal_balls END AS economy,
       CASE WHEN wickets > 0 THEN legal_balls / wickets END AS strike_rate,
       best_wickets, best_runs, five_fors
FROM g
"""

#: DuckDB statement of ``batter_match_runs_silver``.
BATTER_MATCH_RUNS_SILVER_SQL = f"""
SELECT match_id, team, batter, season, CAST(sum(runs) AS BIGINT) AS runs
FROM ({BALLS_SQL}) GROUP BY match_id, team, batter, season
"""


_WICKET_ROWS_SQL = f"""
SELECT *, json_extract_string(d, '$.wickets[' || pos || '].kind') AS kind,
       json_extract_string(d, '$.wickets[' || pos || '].player_out') AS player_out
FROM (SELECT *, unnest(range(0, wicket_count)) AS pos FROM b)
"""

#: DuckDB statement of ``batter_innings`` (plus season, start date and match type).
BATTER_INNINGS_SQL = f"""
WITH b AS (SELECT * FROM ({BALLS_SQL}) WHERE NOT super_over),
w AS ({_WICKET_ROWS_SQL}),
ctx AS (SELECT DISTINCT match_id, innings_no, team, season, start_date, match_type FROM b),
names AS (
  SELECT match_id, innings_no, batter AS name FROM b WHERE batter IS NOT NULL
  UNION SELECT match_id, innings_no, non_striker FROM b WHERE non_striker IS NOT NULL
  UNION SELECT match_id, innings_no, player_out FROM w WHERE player_out IS NOT NULL
),
bat AS (
  SELECT match_id, innings_no, batter AS name, sum(coalesce(runs, 0)) AS runs,
         sum(CASE WHEN coalesce(extras_wides, 0) = 0 THEN 1 ELSE 0 END) AS balls,
         sum(CASE WHEN coalesce(runs, 0) = 4 THEN 1 ELSE 0 END) AS fours,
         sum(CASE WHEN coalesce(runs, 0) = 6 THEN 1 ELSE 0 END) AS sixes
  FROM b GROUP BY match_id, innings_no, batter
),
outs AS (
  SELECT match_id, innings_no, player_out AS name, arg_min(kind, ("over", ball_no, pos)) AS how_out
  FROM w WHERE player_out IS NOT NULL AND kind <> 'retired hurt' GROUP BY match_id, innings_no, player_out
)
SELECT n.match_id, n.innings_no, c.team, n.name AS batter, CAST(coalesce(bat.runs, 0) AS BIGINT) AS runs,
       CAST(coalesce(bat.balls, 0) AS BIGINT) AS balls, CAST(coalesce(bat.fours, 0) AS BIGINT) AS fours,
       CAST(coalesce(bat.sixes, 0) AS BIGINT) AS sixes, outs.name IS NOT NULL AS out, outs.how_out,
       c.season, c.start_date, c.match_type
FROM names n
JOIN ctx c ON n.match_id = c.match_id AND n.innings_no = c.innings_no
LEFT JOIN bat ON n.match_id = bat.match_id AND n.innings_no = bat.innings_no AND n.name = bat.name
LEFT JOIN outs ON n.match_id = outs.match_id AND n.innings_no = outs.innings_no AND n.name = outs.name
"""

#: DuckDB statement of ``batter_career``.
BATTER_CAREER_SQL = f"""
WITH i AS ({BATTER_INNINGS_SQL}),
g AS (
  SELECT batter, match_type, count(DISTINCT match_id) AS matches, count(*) AS innings,
         CAST(sum(CASE WHEN NOT out THEN 1 ELSE 0 END) AS BIGINT) AS not_outs,
         CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls) AS BIGINT) AS balls,
         CAST(sum(fours) AS BIGINT) AS fours, CAST(sum(sixes) AS BIGINT) AS sixes, max(runs) AS highest,
         bool_or(NOT out) FILTER (WHERE runs = hi) AS highest_not_out
  FROM (SELECT *, max(runs) OVER (PARTITION BY batter, match_type) AS hi FROM i)
  GROUP BY batter, match_type
)
SELECT batter, match_type, matches, innings, not_outs, runs, balls, fours, sixes, highest, highest_not_out,
       CASE WHEN innings - not_outs > 0 THEN runs / (innings - not_outs) END AS average,
       CASE WHEN balls > 0 THEN 100.0 * runs / balls END AS strike_rate
FROM g
"""

#: DuckDB statement of ``batter_milestones``.
BATTER_MILESTONES_SQL = f"""
SELECT batter, match_type,
       CAST(sum(CASE WHEN runs BETWEEN 50 AND 99 THEN 1 ELSE 0 END) AS BIGINT) AS fifties,
       CAST(sum(CASE WHEN runs >= 100 THEN 1 ELSE 0 END) AS BIGINT) AS hundreds,
       CAST(sum(CASE WHEN runs = 0 AND out THEN 1 ELSE 0 END) AS BIGINT) AS ducks,
       CAST(sum(CASE WHEN runs = 0 AND out AND balls = 1 THEN 1 ELSE 0 END) AS BIGINT) AS golden_ducks
FROM ({BATTER_INNINGS_SQL}) GROUP BY batter, match_type
"""

#: DuckDB statement of ``top_scorers_by_season``.
TOP_SCORERS_BY_SEASON_SQL = f"""
WITH t AS (
  SELECT season, match_type, batter, CAST(sum(runs) AS BIGINT) AS runs
  FROM ({BATTER_INNINGS_SQL}) WHERE season IS NOT NULL GROUP BY season, match_type, batter
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY season, match_type ORDER BY runs DESC) AS INTEGER) AS rank FROM t
)
SELECT season, match_type, batter, runs, rank FROM r WHERE rank <= 10
"""

#: DuckDB statement of ``highest_innings`` with the default of 50.
HIGHEST_INNINGS_SQL = f"""
WITH r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY match_type ORDER BY runs DESC) AS INTEGER) AS rank
  FROM ({BATTER_INNINGS_SQL})
)
SELECT match_type, rank, batter, team, match_id, innings_no, runs, balls, NOT out AS not_out, season
FROM r WHERE rank <= 50
"""

#: DuckDB statement of ``batter_innings`` in its own columns.
BATTER_INNINGS_ROWS_SQL = f"""
SELECT match_id, innings_no, team, batter, runs, balls, fours, sixes, out, how_out FROM ({BATTER_INNINGS_SQL})
"""

#: DuckDB statement of ``batter_rolling_form``.
BATTER_ROLLING_FORM_SQL = f"""
WITH d AS (SELECT * FROM ({BATTER_INNINGS_SQL}) WHERE start_date IS NOT NULL)
SELECT batter, match_id, innings_no, start_date,
       CAST(row_number() OVER (PARTITION BY batter ORDER BY start_date, match_id, innings_no) AS INTEGER) AS innings_seq,
       runs,
       CAST(sum(runs) OVER w AS BIGINT) AS last5_runs,
       CAST(count(*) OVER w AS INTEGER) AS last5_innings,
       CASE WHEN sum(CASE WHEN out THEN 1 ELSE 0 END) OVER w > 0
            THEN sum(runs) OVER w / sum(CASE WHEN out THEN 1 ELSE 0 END) OVER w END AS last5_average
FROM d
WINDOW w AS (PARTITION BY batter ORDER BY start_date, match_id, innings_no ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
