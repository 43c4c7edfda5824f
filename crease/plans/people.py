"""Players, officials and the person registry of the match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalar import sorted_distinct, zero_if_null
from crease.plans.matches import BALLS_SQL, CURRENT_DOCUMENTS_SQL, header_values
from crease.sources.documents import registry_entries

OFFICIAL_ROLES = ("umpires", "reserve_umpires", "tv_umpires", "match_referees")


def match_players(current: DataFrame) -> DataFrame:
    """The listed players of each team in each match, with slot and registry id."""
    hv = header_values(F.col("info"))
    teams = current.select(
        "match_id",
        hv["season"].alias("season"),
        registry_entries(F.col("info.registry")).alias("_registry"),
        F.explode(F.col("info.players")).alias("team", "_names"),
    )
    listed = teams.select(
        "match_id", "season", "team", "_registry", F.posexplode("_names").alias("_pos", "player")
    ).filter(F.col("player").isNotNull())
    firsts = listed.groupBy("match_id", "team", "player").agg(
        F.min(
            F.struct(
                (F.col("_pos") + 1).cast("int").alias("slot"),
                F.try_element_at(F.col("_registry"), F.col("player")).alias("person_id"),
                "season",
            )
        ).alias("_f")
    )
    return firsts.select("match_id", "team", "player", "_f.slot", "_f.person_id", "_f.season")


def player_match_counts(players: DataFrame) -> DataFrame:
    """Appearances per player, team and season; a match counts once."""
    return players.groupBy("player", "team", "season").agg(
        F.countDistinct("match_id").alias("matches"),
        F.min("match_id").alias("first_match"),
        F.max("match_id").alias("last_match"),
    )


#: The class of a statistics page that holds each match type.
PAGE_CLASSES = {"Test": 1, "ODI": 2, "T20": 3}


def fielding(balls: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per player and match type; a player counts once for a wicket."""
    wickets = balls.filter("not super_over").select("match_type", "bowler", F.explode("wickets").alias("w"))
    names = F.when(F.col("w.kind") == "caught and bowled", F.array("bowler")).otherwise(
        F.array_distinct(F.transform("w.fielders", lambda x: x["name"]))
    )
    counted = {"catches": ("caught", "caught and bowled"), "stumpings": ("stumped",), "run_outs": ("run out",)}
    return wickets.select("match_type", F.col("w.kind").alias("kind"), F.explode(names).alias("player")).groupBy("player", "match_type").agg(
        *[F.sum(F.when(F.col("kind").isin(*kinds), 1).otherwise(0)).alias(c) for c, kinds in counted.items()]
    ).filter("catches + stumpings + run_outs > 0")


def player_profiles(appearances: DataFrame, batting: DataFrame, bowling: DataFrame, fielded: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per player and match type with figures of every kind, beside the published career runs.

    ``appearances`` are ``(match_id, player, match_type)``, the next two career
    records, ``latest`` current career lines. The figures are stacked and
    grouped, so a null match type is a group and no chain of full joins is needed.
    """
    from crease.operators.reshape import union_by_name
    from crease.plans.linkage import normal_name

    kinds = [
        appearances.groupBy("player", "match_type").agg(F.countDistinct("match_id").alias("matches")),
        batting.select(F.col("batter").alias("player"), "match_type", "runs", F.col("average").alias("batting_average")),
        bowling.select(F.col("bowler").alias("player"), "match_type", "wickets", "economy"),
        fielded,
    ]
    counts, figures = ("matches", "catches", "stumpings", "run_outs"), ("runs", "batting_average", "wickets", "economy")
    merged = union_by_name(kinds).filter("player is not null").groupBy("player", "match_type").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts], *[F.max(c).alias(c) for c in figures]
    )
    page_class = F.create_map(*[F.lit(x) for pair in PAGE_CLASSES.items() for x in pair])[F.col("match_type")]
    published = latest.withColumn("_norm", normal_name("Player")).groupBy("_norm", F.col("class").alias("_class")).agg(
        F.count(F.lit(1)).alias("published_lines"), F.max("Runs").alias("published_runs")
    )
    named = merged.withColumn("norm", normal_name("player"))
    return named.join(published, (named["norm"] == published["_norm"]) & (page_class == published["_class"]), "left").select(
        "player", "match_type", "matches", "runs", "batting_average", "wickets", "economy", "catches", "stumpings", "run_outs",
        F.coalesce("published_lines", F.lit(0)).cast("bigint").alias("published_lines"), "published_runs",
    )


def player_registry(current: DataFrame) -> DataFrame:
    """Distinct name-to-id pairs with the documents carrying them and id conflicts."""
    pairs = current.select(
        "match_id", F.explode(registry_entries(F.col("info.registry"))).alias("name", "person_id")
    )
    counted = pairs.groupBy("name", "person_id").agg(F.countDistinct("match_id").alias("matches"))
    ids = Window.partitionBy("name")
    return counted.select(
        "name", "person_id", "matches",
        (F.count(F.col("person_id")).over(ids) > 1).alias("conflict"),
    )


def official_appearances(current: DataFrame) -> DataFrame:
    """Matches per official and role, with first and last season."""
    hv = header_values(F.col("info"))
    roles = F.array(
        *[
            F.struct(F.lit(r).alias("role"), sorted_distinct(F.col("info.officials")[r]).alias("names"))
            for r in OFFICIAL_ROLES
        ]
    )
    per_role = current.select("match_id", hv["season"].alias("season"), F.inline(roles))
    named = per_role.select("match_id", "season", "role", F.explode("names").alias("official"))
    return named.groupBy("official", "role").agg(
        F.countDistinct("match_id").alias("matches"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def umpire_pairings(current: DataFrame) -> DataFrame:
    """How often each pair of on-field umpires stood together.

    The pairs come from one match's umpire list (one to three names), so a
    match emits at most three rows.
    """
    u = sorted_distinct(F.col("info.officials.umpires"))
    pairs = F.filter(
        F.flatten(
            F.transform(u, lambda a, i: F.transform(u, lambda b, j: F.when(j > i, F.struct(a.alias("lo"), b.alias("hi")))))
        ),
        lambda p: p.isNotNull(),
    )
    return (
        current.select("match_id", F.explode(pairs).alias("_p"))
        .groupBy(F.col("_p.lo").alias("umpire_low"), F.col("_p.hi").alias("umpire_high"))
        .agg(F.countDistinct("match_id").alias("matches"))
    )


def player_team_spells(players: DataFrame, header: DataFrame) -> DataFrame:
    """Runs of consecutive appearances of a player for the same team.

    A spell is a run whose position among the player's appearances minus
    its position among the player's appearances for that team is constant;
    positions come from ``ordinal_within``, so a player with a very long
    record is never gathered into one task.
    """
    from crease.operators.sequences import ordinal_within

    dated = players.join(header.select("match_id", "start_date"), "match_id").filter(F.col("start_date").isNotNull())
    base = dated.select("player", "team", "match_id", "start_date")
    order = ["start_date", "match_id", "team"]
    seq = ordinal_within(base, ["player"], order, "_pos")
    seq = ordinal_within(seq, ["player", "team"], order, "_team_pos")
    spells = seq.groupBy("player", "team", (F.col("_pos") - F.col("_team_pos")).alias("_island")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(F.struct("_pos", "start_date")).alias("_first"),
        F.max(F.struct("_pos", "start_date")).alias("_last"),
    )
    numbered = ordinal_within(spells.withColumn("_start", F.col("_first._pos")), ["player"], ["_start"], "_spell")
    return numbered.select(
        "player",
        F.col("_spell").cast("int").alias("spell_no"),
        "team", "matches",
        F.col("_first.start_date").alias("first_date"),
        F.col("_last.start_date").alias("last_date"),
    )


def miscounted_overs_report(current: DataFrame, balls: DataFrame) -> DataFrame:
    """Overs the officials miscounted, with recorded and found legal balls."""
    innings = current.select("match_id", F.posexplode(F.col("innings")).alias("_i", "_inn"))
    entries = innings.select(
        "match_id",
        (F.col("_i") + 1).cast("int").alias("innings_no"),
        F.explode(F.col("_inn.miscounted_overs")).alias("_over", "_entry"),
    ).select(
        "match_id", "innings_no",
        F.col("_over").try_cast("bigint").alias("over"),
        F.col("_entry.balls").alias("declared_balls"),
    )
    legal = (zero_if_null(F.col("extras_wides")) == 0) & (zero_if_null(F.col("extras_noballs")) == 0)
    found = (
        balls.filter(F.col("innings_no").isNotNull())
        .groupBy("match_id", "innings_no", "over")
        .agg(F.sum(F.when(legal, 1).otherwise(0)).cast("bigint").alias("legal_balls"))
    )
    return entries.join(found, ["match_id", "innings_no", "over"], "left").select(
        "match_id", "innings_no", "over", "declared_balls", zero_if_null(F.col("legal_balls")).alias("legal_balls")
    )


#: DuckDB: name-to-id entries of each current document, flat or under ``people``.
REGISTRY_SQL = f"""
WITH cur AS ({CURRENT_DOCUMENTS_SQL})
SELECT match_id, r.key AS name, r.value->>'$' AS person_id
FROM cur, json_each(cur.content, '$.info.registry') AS r
WHERE coalesce(json_type(cur.content, '$.info.registry.people'), '') <> 'OBJECT'
UNION ALL
SELECT match_id, r.key AS name, r.value->>'$' AS person_id
FROM cur, json_each(cur.content, '$.info.registry.people') AS r
WHERE json_type(cur.content, '$.info.registry.people') = 'OBJECT'
"""

#: DuckDB statement of ``player_registry``.
PLAYER_REGISTRY_SQL = f"""
WITH pairs AS (
  SELECT name, person_id, count(DISTINCT match_id) AS matches FROM ({REGISTRY_SQL}) GROUP BY name, person_id
)
SELECT name, person_id, matches, count(person_id) OVER (PARTITION BY name) > 1 AS conflict FROM pairs
"""

#: DuckDB statement of ``match_players``.
MATCH_PLAYERS_SQL = f"""
WITH cur AS ({CURRENT_DOCUMENTS_SQL}),
lists AS (SELECT match_id, start_date, p.key AS team, p.value AS names
          FROM cur, json_each(cur.content, '$.info.players') AS p),
listed AS (
  SELECT match_id, start_date, team, idx + 1 AS slot, json_extract_string(names, '$[' || idx || ']') AS player
  FROM (SELECT *, unnest(range(0, CAST(coalesce(json_array_length(names), 0) AS BIGINT))) AS idx FROM lists)
),
firsts AS (
  SELECT match_id, team, player, min(slot) AS slot, min(start_date) AS start_date
  FROM listed WHERE player IS NOT NULL GROUP BY match_id, team, player
)
SELECT f.match_id, f.team, f.player, CAST(f.slot AS INTEGER) AS slot, r.person_id,
       CAST(year(f.start_date) AS INTEGER) AS season
FROM firsts f LEFT JOIN ({REGISTRY_SQL}) r ON f.match_id = r.match_id AND f.player = r.name
"""

#: DuckDB statement of ``player_match_counts``.
PLAYER_MATCH_COUNTS_SQL = f"""
SELECT player, team, season, count(DISTINCT match_id) AS matches, min(match_id) AS first_match,
       max(match_id) AS last_match
FROM ({MATCH_PLAYERS_SQL}) GROUP BY player, team, season
"""


def _role_sql(role: str) -> str:
    return (
        f"SELECT match_id, CAST(year(start_date) AS INTEGER) AS season, '{role}' AS role, "
        f"unnest(list_distinct(json_extract_string(content, '$.info.officials.{role}[*]'))) AS official FROM cur"
    )


#: DuckDB statement of ``official_appearances``.
OFFICIAL_APPEARANCES_SQL = f"""
WITH cur AS ({CURRENT_DOCUMENTS_SQL}),
o AS ({" UNION ALL ".join(_role_sql(r) for r in OFFICIAL_ROLES)})
SELECT official, role, count(DISTINCT match_id) AS matches, min(season) AS first_season, max(season) AS last_season
FROM o WHERE official IS NOT NULL GROUP BY official, role
"""

#: DuckDB statement of ``umpire_pairings``.
UMPIRE_PAIRINGS_SQL = f"""
WITH u AS (
  SELECT match_id, list_sort(list_distinct(json_extract_string(content, '$.info.officials.umpires[*]'))) AS us
  FROM ({CURRENT_DOCUMENTS_SQL})
),
p AS (SELECT match_id, us, unnest(range(1, len(us) + 1)) AS i FROM u),
q AS (SELECT match_id, us[i] AS lo, unnest(list_slice(us, i + 1, len(us))) AS hi FROM p)
SELECT lo AS umpire_low, hi AS umpire_high, count(DISTINCT match_id) AS matches FROM q GROUP BY lo, hi
"""


#: DuckDB statement of ``player_team_spells``.
PLAYER_TEAM_SPELLS_SQL = f"""
WITH mp AS ({MATCH_PLAYERS_SQL}),
h AS (SELECT match_id, start_date FROM ({CURRENT_DOCUMENTS_SQL})),
s AS (
  SELECT mp.player, mp.team, mp.match_id, h.start_date,
         row_number() OVER (PARTITION BY mp.player ORDER BY h.start_date, mp.match_id, mp.team) AS pos
  FROM mp JOIN h ON mp.match_id = h.match_id WHERE h.start_date IS NOT NULL
),
i AS (SELECT *, pos - row_number() OVER (PARTITION BY player, team ORDER BY pos) AS isl FROM s),
sp AS (
  SELECT player, team, isl, count(*) AS matches, min(pos) AS p0, arg_min(start_date, pos) AS first_date,
         arg_max(start_date, pos) AS last_date
  FROM i GROUP BY player, team, isl
)
SELECT player, CAST(row_number() OVER (PARTITION BY player ORDER BY p0) AS INTEGER) AS spell_no, team, matches,
       first_date, last_date
FROM sp
"""

#: DuckDB statement of ``miscounted_overs_report``.
MISCOUNTED_OVERS_SQL = f"""
WITH cur AS ({CURRENT_DOCUMENTS_SQL}),
inn AS (
  SELECT match_id, innings_no, json_extract(content, '$.innings[' || (innings_no - 1) || ']') AS j
  FROM (SELECT match_id, content,
               unnest(range(1, CAST(coalesce(json_array_length(content, '$.innings'), 0) AS BIGINT) + 1)) AS innings_no
        FROM cur)
),
m AS (
  SELECT match_id, CAST(innings_no AS INTEGER) AS innings_no, TRY_CAST(e.key AS BIGINT) AS "over",
         TRY_CAST(json_extract(e.value, '$.balls') AS BIGINT) AS declared_balls
  FROM inn, json_each(inn.j, '$.miscounted_overs') AS e
),
found AS (
  SELECT match_id, innings_no, "over",
         CAST(sum(CASE WHEN coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0 THEN 1 ELSE 0 END)
              AS BIGINT) AS legal_balls
  FROM ({BALLS_SQL}) GROUP BY match_id, innings_no, "over"
)
SELECT m.match_id, m.innings_no, m."over", m.declared_balls, coalesce(found.legal_balls, 0) AS legal_balls
FROM m LEFT JOIN found ON m.match_id = found.match_id AND m.innings_no = found.innings_no AND m."over" = found."over"
"""
