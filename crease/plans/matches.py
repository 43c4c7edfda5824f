"""Match grain and ball grain built from parsed documents.

The current document of a match is chosen with one window over the match
key, over documents hash-partitioned by ``match_id``. The header and the
deliveries are then computed from that same row (the header is a projection
of ``info``; the deliveries are one generator over ``innings``), so the two
stay co-partitioned and silver needs no join shuffle or header broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalar import earliest_iso_date, iso_date, sorted_distinct
from crease.operators.layout import deal
from crease.operators.nested import flatten
from crease.sources.documents import BRANCHES, landed_documents, parse_chosen

EXTRA_KINDS = ("byes", "legbyes", "noballs", "penalty", "wides")
EXTRA_COLUMNS = tuple(f"extras_{k}" for k in EXTRA_KINDS)

HEADER_COLUMNS = (
    "match_id",
    "season",
    "start_date",
    "team_a",
    "team_b",
    "umpire_1",
    "umpire_2",
    "event_stage",
    "match_type",
    "gender",
    "team_type",
    "venue",
    "city",
    "balls_per_over",
    "dates",
    "reserve_umpires",
)

DELIVERY_COLUMNS = (
    "match_id",
    "innings_no",
    "team",
    "super_over",
    "over",
    "ball_no",
    "batter",
    "bowler",
    "non_striker",
    "runs",
    *EXTRA_COLUMNS,
    "wicket_count",
    "wicket_kinds",
)

WICKET_ROW_COLUMNS = (
    "match_id",
    "innings_no",
    "team",
    "over",
    "ball_no",
    "batter",
    "bowler",
    "non_striker",
    "runs",
    *EXTRA_COLUMNS,
    "wicket_no",
    "kind",
    "player_out",
    "fielder",
)


#: Documents whose balls one task holds, and the most it can hold when there are very many.
DOCUMENTS_PER_TASK = 256
MOST_DOCUMENTS_PER_TASK = 1 << 12


def current_documents(bronze: DataFrame) -> DataFrame:
    """The current document of every match key.

    Among a key's parseable files the latest ``modified`` wins, ties going
    to the greatest path. Keys without a parseable file drop out.

    Validity is the first ranking key rather than a filter before the
    window: a filter would be pushed down to the scan and evaluate the JSON
    parse a second time, while the ranking uses the parse already projected.
    Documents are dealt by match before they are sorted, a bounded number to a
    task. The balls of a match take many times the room of its compressed
    document, so partitions sized by what was shuffled would be too large.
    """
    order = Window.partitionBy("match_id").orderBy(
        F.col("is_valid").desc(), F.col("modified").desc(), F.col("path").desc()
    )
    return (
        deal(bronze, DOCUMENTS_PER_TASK, MOST_DOCUMENTS_PER_TASK, "match_id")
        .withColumn("_rank", F.row_number().over(order))
        .filter((F.col("_rank") == 1) & F.col("is_valid"))
        .drop("_rank")
    )


def current_of_files(files: DataFrame, branches: tuple[str, ...] = BRANCHES) -> DataFrame:
    """The current document of every match key among landed files, parsed.

    Only chosen texts are parsed: a parsed document takes several times the
    room of its text, which sorting would need for all documents of a task.
    """
    return parse_chosen(current_documents(landed_documents(files)), branches)


def header_values(info: Column | None = None) -> dict[str, Column]:
    """Match-header values computed from one document's ``info`` struct."""
    info = F.col("info") if info is None else info
    teams = sorted_distinct(info["teams"])
    umpires = sorted_distinct(info["officials"]["umpires"])
    start = earliest_iso_date(info["dates"])
    return {
        "season": F.year(start),
        "start_date": start,
        "team_a": F.get(teams, 0),
        "team_b": F.get(teams, 1),
        "umpire_1": F.get(umpires, 0),
        "umpire_2": F.get(umpires, 1),
        "event_stage": F.coalesce(info["event"]["stage"], F.lit("League")),
        "match_type": info["match_type"],
        "gender": info["gender"],
        "team_type": info["team_type"],
        "venue": info["venue"],
        "city": info["city"],
        "balls_per_over": info["balls_per_over"],
        "dates": sorted_distinct(info["dates"]),
        "reserve_umpires": sorted_distinct(info["officials"]["reserve_umpires"]),
    }


def header_columns(info: Column | None = None) -> list[Column]:
    return [c.alias(k) for k, c in header_values(info).items()]


def match_header(current: DataFrame) -> DataFrame:
    """One row per match: two team and two umpire slots, season, filled stage."""
    return current.select("match_id", *header_columns())


def match_header_expanded(current: DataFrame) -> DataFrame:
    """The header at the grain of every combination of multi-valued info fields.

    Each of dates, reserve umpires, tv umpires, match referees and player of
    the match contributes its values (one null when absent or empty);
    repeated combinations count once, and season follows each row's date.
    """
    info = F.col("info")
    skip = ("season", "start_date", "dates", "reserve_umpires", "balls_per_over")
    head = [c.alias(k) for k, c in header_values().items() if k not in skip]

    def values(c: Column) -> Column:
        return F.when(F.coalesce(F.size(c), F.lit(0)) > 0, c).otherwise(F.array(F.lit(None).cast("string")))

    sources = {
        "date": info["dates"],
        "reserve_umpire": info["officials"]["reserve_umpires"],
        "tv_umpire": info["officials"]["tv_umpires"],
        "match_referee": info["officials"]["match_referees"],
        "player_of_match": info["player_of_match"],
    }
    base = current.select("match_id", *head, *[values(c).alias(f"_{k}") for k, c in sources.items()])
    for k in sources:
        base = base.withColumn(k, F.explode(f"_{k}")).drop(f"_{k}")
    out = base.withColumn("season", F.year(iso_date("date")))
    cols = [
        "match_id",
        "date",
        "season",
        "reserve_umpire",
        "tv_umpire",
        "match_referee",
        "player_of_match",
        "team_a",
        "team_b",
        "umpire_1",
        "umpire_2",
        "event_stage",
        "match_type",
        "gender",
        "team_type",
        "venue",
        "city",
    ]
    return out.select(*cols).dropDuplicates()


def _ball_struct(inn: Column, i: Column, over: Column, d: Column, j: Column) -> Column:
    return F.struct(
        (i + 1).cast("int").alias("innings_no"),
        inn["team"].alias("team"),
        F.coalesce(inn["super_over"], F.lit(False)).alias("super_over"),
        over["over"].alias("over"),
        (j + 1).cast("int").alias("ball_no"),
        d["batter"].alias("batter"),
        d["bowler"].alias("bowler"),
        d["non_striker"].alias("non_striker"),
        d["runs"].alias("runs"),
        *[d["extras"][k].alias(f"extras_{k}") for k in EXTRA_KINDS],
        F.coalesce(d["wickets"], F.array()).alias("wickets"),
    )


def _empty(c: Column) -> Column:
    return F.coalesce(c, F.array())


def nested_balls() -> Column:
    """Every delivery of a document as one array, with 1-based innings and ball ordinals."""
    return F.flatten(
        _empty(
            F.transform(
                F.col("innings"),
                lambda inn, i: F.flatten(
                    _empty(
                        F.transform(
                            inn["overs"],
                            lambda o: _empty(F.transform(o["deliveries"], lambda d, j: _ball_struct(inn, i, o, d, j))),
                        )
                    )
                ),
            )
        )
    )


def balls_of(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every delivery of each document.

    One generator emits all balls of a document; a document without any
    delivery yields a single placeholder row whose ball columns are null.
    ``wickets`` stays an array of structs for the callers to reduce.
    """
    return current.select("match_id", *keep, F.inline_outer(nested_balls()))


def _wicket_summary() -> list[Column]:
    is_ball = F.col("innings_no").isNotNull()
    return [
        F.when(is_ball, F.size("wickets")).cast("int").alias("wicket_count"),
        F.when(is_ball, F.transform("wickets", lambda w: w["kind"])).alias("wicket_kinds"),
    ]


def delivery_rows(current: DataFrame) -> DataFrame:
    """One row per ball: position, players, runs, extras, wicket count and kinds."""
    balls = balls_of(current)
    return balls.select(
        *[c for c in DELIVERY_COLUMNS if c not in ("wicket_count", "wicket_kinds")],
        *_wicket_summary(),
    )


def delivery_wicket_rows(current: DataFrame) -> DataFrame:
    """One row per wicket of a ball, or one row for a ball without a wicket."""
    balls = balls_of(current)
    exploded = balls.select(
        *[c for c in balls.columns if c != "wickets"],
        F.posexplode_outer("wickets").alias("_pos", "_w"),
    )
    return exploded.select(
        *WICKET_ROW_COLUMNS[:-4],
        F.when(F.col("_pos").isNotNull(), F.col("_pos") + 1).cast("int").alias("wicket_no"),
        F.col("_w.kind").alias("kind"),
        F.col("_w.player_out").alias("player_out"),
        F.get(F.col("_w.fielders"), 0)["name"].alias("fielder"),
    )


def silver_rows(current: DataFrame) -> DataFrame:
    """Deliveries with their match header and filled defaults.

    The header values come from the same document row as the balls, which
    is what an equi-join of balls to headers on ``match_id`` yields, without
    its shuffle. Extras default to 0 (also on placeholder rows).
    """
    balls = balls_of(current, keep=("info",))
    header = header_columns()
    return balls.select(
        *[c for c in DELIVERY_COLUMNS if c not in ("wicket_count", "wicket_kinds") and c not in EXTRA_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in EXTRA_COLUMNS],
        *_wicket_summary(),
        *header,
    ).select(*SILVER_COLUMNS)


SILVER_COLUMNS = DELIVERY_COLUMNS + HEADER_COLUMNS[1:]


#: DuckDB: the current document of each match key (latest parseable file by
#: modified, ties to the greatest path), with its season and start date.
CURRENT_DOCUMENTS_SQL = """
SELECT match_id, path, modified, content,
       list_min(list_transform(json_extract_string(content, '$.info.dates[*]'),
           lambda d: CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d AS DATE) END)) AS start_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY modified DESC, path DESC) AS rk
  FROM (
    SELECT path, content, modified, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS match_id
    FROM match_files
    WHERE coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END, false)
  )
)
WHERE rk = 1
"""


def header_from_flat(flat: DataFrame) -> DataFrame:
    """The match header rebuilt from the flat bronze layout (one column per leaf path).

    Info columns are chosen by name, stripped of their ``info_`` prefix,
    umpire and team sets spread into two slots each and attached back, the
    season taken from each row's date and repeated rows removed. Because the
    flat layout has exploded every array, the result has one row per match
    and combination of the remaining multi-valued fields, like
    ``match_header_expanded``.
    """
    from crease.operators.columns import drop_columns, fill_defaults, select_matching, strip_prefixes
    from crease.operators.reshape import attach_group_columns, distinct_rows, spread_slots

    info = select_matching(flat, "info_", exclude=("info_registry", "info_players"), keys=["match_id"])
    info = strip_prefixes(info, ["info"])
    slots = spread_slots(
        info, ["match_id"], {"officials_umpires": ["umpire_1", "umpire_2"], "teams": ["team_a", "team_b"]}
    )
    joined = attach_group_columns(info, slots, ["match_id"]).withColumn("season", F.year(iso_date("dates")))
    out = drop_columns(joined, ["officials_umpires", "teams"])
    return distinct_rows(fill_defaults(out, {"event_stage": "League"}))


FOLDER_HEADER_COLUMNS = (
    "path", "match_id", "season", "dates", "team_a", "team_b", "umpire_1", "umpire_2", "officials_reserve_umpires",
    "officials_tv_umpires", "officials_match_referees", "player_of_match", "event_name", "event_match_number",
    "event_stage", "match_type", "gender", "team_type", "venue", "city", "overs", "balls_per_over", "toss_winner",
    "toss_decision", "outcome_winner", "outcome_result", "outcome_eliminator", "outcome_by_runs", "outcome_by_wickets",
)


def folder_header(documents: DataFrame) -> DataFrame:
    """The match header of every file with all columns of its flattened ``info``.

    One row per file and combination of the values of its lists; an empty list
    counts as one null. Teams and umpires take two columns each instead, so
    they multiply nothing, and as each list is made distinct before it is
    exploded, no rows need to be compared and nothing is shuffled.
    """
    from crease.operators.columns import drop_matching, fill_defaults, project, strip_prefixes

    info, values = F.col("info"), header_values()
    slots = [values[c].alias(c) for c in ("team_a", "team_b", "umpire_1", "umpire_2")]
    for name in ("dates", "player_of_match", "officials.reserve_umpires", "officials.tv_umpires", "officials.match_referees"):
        info = info.withField(name, F.array_distinct(F.col(f"info.{name}")))
    single = documents.select("path", "match_id", *slots, info.dropFields("teams", "officials.umpires").alias("info"))
    keys = [c for c in single.columns if c != "info"]
    flat = drop_matching(flatten(single, keep=keys), ["info_players", "info_registry"])
    named = fill_defaults(strip_prefixes(flat, ["info"]), {"event_stage": "League"})
    return project(named.withColumn("season", F.year(iso_date("dates"))), FOLDER_HEADER_COLUMNS)


def match_table(bronze: DataFrame, grain: str = "match") -> DataFrame:
    """The match header from bronze in either layout.

    Nested bronze (one parsed row per file) gives one row per match with
    ``grain="match"`` or the combinations of multi-valued fields with
    ``grain="expanded"``; flat bronze (``info_*`` leaf columns) can only give
    the expanded grain.
    """
    if "info" not in bronze.columns:
        if grain != "expanded":
            raise ValueError("flat bronze has exploded every array; only grain='expanded' is available")
        return header_from_flat(bronze)
    current = current_documents(bronze)
    if grain == "match":
        return match_header(current)
    if grain == "expanded":
        return match_header_expanded(current)
    raise ValueError(f"unknown grain {grain!r}")


def delivery_table(current: DataFrame, expand_wickets: bool = False) -> DataFrame:
    """Balls of the current documents; with ``expand_wickets`` one row per wicket."""
    return delivery_wicket_rows(current) if expand_wickets else delivery_rows(current)


#: DuckDB: every ball of the current documents (no placeholders) with the
#: match context the records use; ``d`` keeps the delivery's JSON.
BALLS_SQL = f"""
WITH cur AS ({CURRENT_DOCUMENTS_SQL}),
inn AS (
  SELECT match_id, content, start_date, innings_no,
         json_extract(content, '$.innings[' || (innings_no - 1) || ']') AS j
  FROM (SELECT *, unnest(range(1, CAST(coalesce(json_array_length(content, '$.innings'), 0) AS BIGINT) + 1))
                  AS innings_no FROM cur)
),
ov AS (
  SELECT *, json_extract(j, '$.overs[' || o_idx || ']') AS o
  FROM (SELECT *, unnest(range(0, CAST(coalesce(json_array_length(j, '$.overs'), 0) AS BIGINT))) AS o_idx FROM inn)
),
dl AS (
  SELECT *, json_extract(o, '$.deliveries[' || (ball_no - 1) || ']') AS d
  FROM (SELECT *, unnest(range(1, CAST(coalesce(json_array_length(o, '$.deliveries'), 0) AS BIGINT) + 1))
                  AS ball_no FROM ov)
)
SELECT match_id, CAST(innings_no AS INTEGER) AS innings_no, json_extract_string(j, '$.team') AS team,
       coalesce(TRY_CAST(json_extract(j, '$.super_over') AS BOOLEAN), false) AS super_over,
       TRY_CAST(json_extract(o, '$.over') AS BIGINT) AS "over", CAST(ball_no AS INTEGER) AS ball_no,
       json_extract_string(d, '$.batter') AS batter, json_extract_string(d, '$.bowler') AS bowler,
       json_extract_string(d, '$.non_striker') AS non_striker, TRY_CAST(json_extract(d, '$.runs') AS BIGINT) AS runs,
       TRY_CAST(json_extract(d, '$.extras.byes') AS BIGINT) AS extras_byes,
       TRY_CAST(json_extract(d, '$.extras.legbyes') AS BIGINT) AS extras_legbyes,
       TRY_CAST(json_extract(d, '$.extras.noballs') AS BIGINT) AS extras_noballs,
       TRY_CAST(json_extract(d, '$.extras.penalty') AS BIGINT) AS extras_penalty,
       TRY_CAST(json_extract(d, '$.extras.wides') AS BIGINT) AS extras_wides,
       CAST(coalesce(json_array_length(d, '$.wickets'), 0) AS INTEGER) AS wicket_count,
       d,
       CAST(year(start_date) AS INTEGER) AS season, start_date,
       json_extract_string(content, '$.info.match_type') AS match_type,
       json_extract_string(content, '$.info.venue') AS venue,
       list_sort(list_distinct(json_extract_string(content, '$.info.teams[*]'))) AS _teams
FROM dl
"""

_EXTRA_NAMES = ("byes", "legbyes", "noballs", "penalty", "wides")

#: DuckDB statement of ``delivery_wicket_rows`` (placeholders included).
DELIVERY_WICKET_ROWS_SQL = f"""
WITH b AS ({BALLS_SQL}),
w AS (
  SELECT *, unnest(CASE WHEN wicket_count > 0 THEN range(0, wicket_count) ELSE [CAST(NULL AS BIGINT)] END) AS pos FROM b
)
SELECT match_id, innings_no, team, "over", ball_no, batter, bowler, non_striker, runs,
       {", ".join(f"extras_{k}" for k in _EXTRA_NAMES)},
       CAST(pos + 1 AS INTEGER) AS wicket_no,
       CASE WHEN pos IS NOT NULL THEN json_extract_string(d, '$.wickets[' || pos || '].kind') END AS kind,
       CASE WHEN pos IS NOT NULL THEN json_extract_string(d, '$.wickets[' || pos || '].player_out') END AS player_out,
       CASE WHEN pos IS NOT NULL THEN json_extract_string(d, '$.wickets[' || pos || '].fielders[0].name') END AS fielder
FROM w
UNION ALL
SELECT match_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER),
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       {", ".join("CAST(NULL AS BIGINT)" for _ in _EXTRA_NAMES)},
       CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM ({CURRENT_DOCUMENTS_SQL}) c
WHERE c.match_id NOT IN (SELECT match_id FROM b)
"""


def _values_sql(path: str, alias: str) -> str:
    values = f"json_extract_string(content, '{path}[*]')"
    return f"CASE WHEN len(coalesce({values}, [])) > 0 THEN {values} ELSE [CAST(NULL AS VARCHAR)] END AS {alias}"


_EXPANDED_LISTS = (
    ("$.info.dates", "date"),
    ("$.info.officials.reserve_umpires", "reserve_umpire"),
    ("$.info.officials.tv_umpires", "tv_umpire"),
    ("$.info.officials.match_referees", "match_referee"),
    ("$.info.player_of_match", "player_of_match"),
)


def _expanded_sql() -> str:
    lists = ", ".join(_values_sql(p, f"_{a}") for p, a in _EXPANDED_LISTS)
    steps, source = [], "c"
    for i, (_p, a) in enumerate(_EXPANDED_LISTS):
        steps.append(f"e{i} AS (SELECT *, unnest(_{a}) AS {a} FROM {source})")
        source = f"e{i}"
    return f"""
WITH c AS (
  SELECT match_id, content,
         list_sort(list_distinct(json_extract_string(content, '$.info.teams[*]'))) AS t,
         list_sort(list_distinct(json_extract_string(content, '$.info.officials.umpires[*]'))) AS u,
         {lists}
  FROM ({CURRENT_DOCUMENTS_SQL})
), {", ".join(steps)}
SELECT DISTINCT match_id, date,
       CAST(year(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(date AS DATE) END)
            AS INTEGER) AS season,
       reserve_umpire, tv_umpire, match_referee, player_of_match, t[1] AS team_a, t[2] AS team_b,
       u[1] AS umpire_1, u[2] AS umpire_2,
       coalesce(json_extract_string(content, '$.info.event.stage'), 'League') AS event_stage,
       json_extract_string(content, '$.info.match_type') AS match_type,
       json_extract_string(content, '$.info.gender') AS gender,
       json_extract_string(content, '$.info.team_type') AS team_type,
       json_extract_string(content, '$.info.venue') AS venue,
       json_extract_string(content, '$.info.city') AS city
FROM {source}
"""


#: DuckDB statement of ``match_header_expanded``.
MATCH_HEADER_EXPANDED_SQL = _expanded_sql()
