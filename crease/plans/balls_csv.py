"""Ball-by-ball CSV lines: validation, typing, totals and reconciliation.

Lines arrive as strings exactly as a CSV reader returns them. Duplicate
lines (files loaded twice, repeated single lines) are removed by a
de-duplicating aggregate over every column. Lines are first spread by a hash
of all their columns, not by match or team: nearly all lines differ, so a
task that looked for copies in its part of the files would hold all of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.scalar import iso_date, whole_number
from crease.operators.layout import deal
from crease.sources.csv import BALL_COLUMNS

TEXT_COLUMNS = (
    "match_id", "season", "venue", "batting_team", "bowling_team", "striker", "non_striker", "bowler",
    "wicket_type", "player_dismissed", "other_wicket_type", "other_player_dismissed",
)
EXTRA_FIELDS = ("wides", "noballs", "byes", "legbyes", "penalty")

TYPED_COLUMNS = (
    "match_id", "season", "start_date", "venue", "innings", "over", "delivery", "batting_team", "bowling_team",
    "striker", "non_striker", "bowler", "runs_off_bat", "extras", *EXTRA_FIELDS,
    "wicket_type", "player_dismissed", "other_wicket_type", "other_player_dismissed",
)


def is_stray_header() -> Column:
    """True for a header line loaded as data: every column holds its own name."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c) == F.lit(c), F.lit(False)) for c in BALL_COLUMNS])


def bad_reason() -> Column:
    """Why a line cannot be typed, or null for a good line."""
    t = F.trim
    return (
        F.when(is_stray_header(), "stray_header")
        .when(~F.coalesce(F.col("match_id").rlike(r"^\d+$"), F.lit(False)), "bad_match_id")
        .when(~F.coalesce(F.col("innings").rlike(r"^\d+$"), F.lit(False)), "bad_innings")
        .when(~F.coalesce(F.col("ball").rlike(r"^\d+\.\d+$"), F.lit(False)), "bad_ball")
        .when(~F.coalesce(t(F.col("runs_off_bat")).rlike(r"^[+-]?\d+$"), F.lit(False)), "bad_runs_off_bat")
        .when(~F.coalesce(t(F.col("extras")).rlike(r"^[+-]?\d+$"), F.lit(False)), "bad_extras")
    )


def classify(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", bad_reason())


def typed_rows(good: DataFrame) -> DataFrame:
    """Typed columns of good lines (text trimmed, case kept)."""
    over = F.substring_index(F.col("ball"), ".", 1)
    delivery = F.substring_index(F.col("ball"), ".", -1)
    cols = {c: F.trim(F.col(c)) for c in TEXT_COLUMNS}
    cols["start_date"] = iso_date(F.trim(F.col("start_date")))
    cols["innings"] = F.col("innings").try_cast("int")
    cols["over"] = over.try_cast("int")
    cols["delivery"] = delivery.try_cast("int")
    cols["runs_off_bat"] = whole_number(F.col("runs_off_bat"))
    cols["extras"] = whole_number(F.col("extras"))
    for c in EXTRA_FIELDS:
        cols[c] = F.coalesce(whole_number(F.col(c)), F.lit(0).cast("bigint"))
    return good.select(*[cols[c].alias(c) for c in TYPED_COLUMNS])


#: Lines among which one task looks for copies, and the most when there are very many.
LINES_PER_TASK = 1 << 18
MOST_LINES_PER_TASK = 1 << 21


def without_copies(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for each set of lines equal in ``columns``.

    A bounded number of lines is dealt to a task. Lines compress well and take
    many times that room once they are looked up, so partitions sized by what
    was shuffled would be too large.
    """
    return deal(lines, LINES_PER_TASK, MOST_LINES_PER_TASK, *columns).dropDuplicates(list(columns))


def ball_csv_typed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, de-duplicated good lines and the quarantined bad lines.

    Good lines equal in every column but ``file_name`` count once; balls
    repeating a position with different values all stay.
    """
    classified = classify(lines)
    good = without_copies(classified.filter(F.col("reason").isNull()).select(*BALL_COLUMNS), BALL_COLUMNS)
    bad = classified.filter(F.col("reason").isNotNull()).select(*BALL_COLUMNS, "file_name", "reason")
    return typed_rows(good), bad


def typed_good_lines(lines: DataFrame) -> DataFrame:
    """Typed good lines with their copies, for results that copies do not change; nothing is shuffled."""
    return typed_rows(classify(lines).filter(F.col("reason").isNull()))


def batter_match_runs(lines: DataFrame) -> DataFrame:
    """Runs off the bat per match, batting team, striker and season, values as given."""
    kept = without_copies(lines.filter(~is_stray_header()), lines.columns)
    filled = kept.na.fill("0", subset=["wides"])
    g = filled.groupBy("match_id", "batting_team", "striker", "season").agg(
        F.sum(whole_number(F.col("runs_off_bat"))).alias("runs")
    )
    return g.orderBy("match_id", "batting_team")


def source_reconciliation(json_balls: DataFrame, csv_typed: DataFrame) -> DataFrame:
    """Per match: balls, runs, wides and wickets from the documents against the CSV."""
    j = (
        json_balls.filter(F.col("innings_no").isNotNull())
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("json_balls"),
            F.sum("runs").cast("bigint").alias("json_runs"),
            F.sum(F.coalesce("extras_wides", F.lit(0))).cast("bigint").alias("json_wides"),
            F.sum("wicket_count").cast("bigint").alias("json_wickets"),
        )
    )
    c = csv_typed.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("csv_balls"),
        F.sum("runs_off_bat").cast("bigint").alias("csv_runs"),
        F.sum("wides").cast("bigint").alias("csv_wides"),
        (
            F.count("wicket_type") + F.count("other_wicket_type")
        ).cast("bigint").alias("csv_wickets"),
    )
    both = j.join(c, "match_id", "full")
    same = reduce(
        lambda a, b: a & b,
        [F.col(f"json_{k}").eqNullSafe(F.col(f"csv_{k}")) for k in ("balls", "runs", "wides", "wickets")],
    )
    status = (
        F.when(F.col("csv_balls").isNull(), "json_only")
        .when(F.col("json_balls").isNull(), "csv_only")
        .when(same, "match")
        .otherwise("differ")
    )
    return both.select(
        "match_id", "json_balls", "csv_balls", "json_runs", "csv_runs", "json_wides", "csv_wides",
        "json_wickets", "csv_wickets", status.alias("status"),
    )


def approx_distinct_batters(typed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct strikers per season from mergeable HLL sketches.

    Sketches are built per task and merged, so the state per season is a
    few kilobytes whatever the number of lines.
    """
    return (
        typed.filter(F.col("striker").isNotNull())
        .groupBy("season")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("striker", lg_k)).alias("batters"))
    )


#: Pairs a frequent-items sketch keeps, and the part of all lines by which it can miscount one.
FREQUENT_TRACKED = 24_000
FREQUENT_ERROR = 0.0002


def frequent_matchups(typed: DataFrame, phi: float = 0.001) -> DataFrame:
    """Batter-bowler pairs that faced each other in about ``phi`` of all lines or more.

    A frequent-items sketch counts pairs in one pass and bounded memory. It
    never counts too few, and at most 0.00011 of all lines too many, so no
    pair with ``phi`` of the lines is missed. Up to ``FREQUENT_TRACKED``
    different pairs are counted exactly.
    """
    pair = F.to_json(F.struct("striker", "bowler"))
    reported = int(1 / (phi - FREQUENT_ERROR)) + 1
    sketched = typed.select(pair.alias("pair")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(pair, {reported}, {FREQUENT_TRACKED})").alias("top")
    )
    frequent = sketched.select("n", F.inline("top")).filter(F.col("count") >= F.lit(phi) * F.col("n"))
    names = F.from_json("item", "striker string, bowler string")
    return frequent.select(names.alias("_pair"), F.col("count").alias("balls")).select("_pair.striker", "_pair.bowler", "balls")


_STRAY_SQL = " AND ".join(f"coalesce({c} = '{c}', false)" for c in BALL_COLUMNS)
_WHOLE_SQL = "'^[+-]?[0-9]+$'"

#: DuckDB statement of ``batter_match_runs``: stray headers and repeated
#: lines dropped, runs summed where the trimmed text is a whole number.
BATTER_MATCH_RUNS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT * FROM ball_rows WHERE NOT ({_STRAY_SQL})
)
SELECT match_id, batting_team, striker, season,
       CAST(sum(CASE WHEN regexp_matches(trim(runs_off_bat), {_WHOLE_SQL})
                     THEN CAST(trim(runs_off_bat) AS BIGINT) END) AS BIGINT) AS runs
FROM lines
GROUP BY match_id, batting_team, striker, season
"""


def _typed_extra_sql(c: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_matches(trim({c}), {_WHOLE_SQL}) THEN CAST(trim({c}) AS BIGINT) END, 0) AS {c}"
    )


#: DuckDB statement of the typed table of ``ball_csv_typed``.
BALL_CSV_TYPED_SQL = f"""
WITH good AS (
  SELECT DISTINCT {", ".join(BALL_COLUMNS)}
  FROM ball_rows
  WHERE NOT ({_STRAY_SQL})
    AND regexp_matches(match_id, '^[0-9]+$')
    AND regexp_matches(innings, '^[0-9]+$')
    AND regexp_matches(ball, '^[0-9]+[.][0-9]+$')
    AND regexp_matches(trim(runs_off_bat), {_WHOLE_SQL})
    AND regexp_matches(trim(extras), {_WHOLE_SQL})
)
SELECT trim(match_id) AS match_id, trim(season) AS season,
       CASE WHEN regexp_matches(trim(start_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN TRY_CAST(trim(start_date) AS DATE) END AS start_date,
       trim(venue) AS venue,
       TRY_CAST(innings AS INTEGER) AS innings,
       TRY_CAST(split_part(ball, '.', 1) AS INTEGER) AS "over",
       TRY_CAST(split_part(ball, '.', 2) AS INTEGER) AS delivery,
       trim(batting_team) AS batting_team, trim(bowling_team) AS bowling_team,
       trim(striker) AS striker, trim(non_striker) AS non_striker, trim(bowler) AS bowler,
       CAST(trim(runs_off_bat) AS BIGINT) AS runs_off_bat, CAST(trim(extras) AS BIGINT) AS extras,
       {", ".join(_typed_extra_sql(c) for c in EXTRA_FIELDS)},
       trim(wicket_type) AS wicket_type, trim(player_dismissed) AS player_dismissed,
       trim(other_wicket_type) AS other_wicket_type, trim(other_player_dismissed) AS other_player_dismissed
FROM good
"""


#: DuckDB statement of ``frequent_matchups`` with phi = 0.001 (exact counts).
FREQUENT_MATCHUPS_SQL = f"""
WITH t AS ({BALL_CSV_TYPED_SQL})
SELECT striker, bowler, count(*) AS balls
FROM t GROUP BY striker, bowler
HAVING count(*) >= 0.001 * (SELECT count(*) FROM t)
"""


def _reconciliation_sql() -> str:
    from crease.plans.matches import BALLS_SQL

    figures = ("balls", "runs", "wides", "wickets")
    same = " AND ".join(f"j.json_{k} IS NOT DISTINCT FROM c.csv_{k}" for k in figures)
    return f"""
WITH j AS (
  SELECT match_id, count(*) AS json_balls, CAST(sum(runs) AS BIGINT) AS json_runs,
         CAST(sum(coalesce(extras_wides, 0)) AS BIGINT) AS json_wides, CAST(sum(wicket_count) AS BIGINT) AS json_wickets
  FROM ({BALLS_SQL}) GROUP BY match_id
), c AS (
  SELECT match_id, count(*) AS csv_balls, CAST(sum(runs_off_bat) AS BIGINT) AS csv_runs,
         CAST(sum(wides) AS BIGINT) AS csv_wides, count(wicket_type) + count(other_wicket_type) AS csv_wickets
  FROM ({BALL_CSV_TYPED_SQL}) GROUP BY match_id
)
SELECT coalesce(j.match_id, c.match_id) AS match_id, json_balls, csv_balls, json_runs, csv_runs, json_wides, csv_wides,
       json_wickets, csv_wickets,
       CASE WHEN c.match_id IS NULL THEN 'json_only' WHEN j.match_id IS NULL THEN 'csv_only'
            WHEN {same} THEN 'match' ELSE 'differ' END AS status
FROM j FULL OUTER JOIN c ON j.match_id = c.match_id
"""


#: DuckDB statement of ``source_reconciliation``.
SOURCE_RECONCILIATION_SQL = _reconciliation_sql()
