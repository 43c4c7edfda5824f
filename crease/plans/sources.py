"""What match documents and ball-by-ball lines say together, and what later files of a match change.

* ``all_balls``: one ball table, each match from one source.
* ``corrections``: values that differ between successive files of a match.
* ``release_gate``: which matches are sound enough to be published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalar import sorted_distinct
from crease.operators.reshape import union_by_name
from crease.plans import balls_csv, quality, teams
from crease.plans.matches import EXTRA_COLUMNS, EXTRA_KINDS, HEADER_COLUMNS, header_values, nested_balls
from crease.plans.records import match_balls

_COPY = r"^(\d+) copy$"

ALL_BALL_COLUMNS = (
    "source", "match_id", "season", "start_date", "innings_no", "over", "ball_no", "team", "batter", "non_striker",
    "bowler", "runs", *EXTRA_COLUMNS, "wicket_count",
)


def document_balls(current: DataFrame) -> DataFrame:
    """The balls of all documents in the columns of ``all_balls``, under their own match keys."""
    balls = match_balls(current).filter(F.col("innings_no").isNotNull())
    extras = {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in EXTRA_COLUMNS}
    return balls.withColumns(extras | {"source": F.lit("json"), "wicket_count": F.size("wickets")}).select(*ALL_BALL_COLUMNS)


def _line_balls(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Typed CSV balls in the columns of ``all_balls``, teams in the spelling of the documents."""
    spelt = header.select(F.explode(F.array("team_a", "team_b")).alias("spelling")).filter("spelling is not null")
    spelt = spelt.groupBy(F.lower("spelling").alias("_team")).agg(F.min("spelling").alias("spelling"))
    typed, _ = balls_csv.ball_csv_typed(lines)
    named = typed.join(spelt, F.lower("batting_team") == F.col("_team"), "left")
    fields = {"extras_noballs": "noballs", "extras_wides": "wides", "extras_byes": "byes", "extras_legbyes": "legbyes", "extras_penalty": "penalty"}
    return named.select(
        F.lit("csv").alias("source"), "match_id", F.year("start_date").alias("season"), "start_date",
        F.col("innings").alias("innings_no"), F.col("over").cast("bigint").alias("over"), F.col("delivery").alias("ball_no"),
        F.coalesce("spelling", "batting_team").alias("team"), F.col("striker").alias("batter"), "non_striker", "bowler",
        F.col("runs_off_bat").alias("runs"), *[F.col(source).alias(c) for c, source in fields.items()],
        sum(F.col(c).isNotNull().cast("int") for c in ("wicket_type", "other_wicket_type")).alias("wicket_count"),
    )


def all_balls(documents: DataFrame, header: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per ball: from the documents where they hold the match, else from the CSV lines.

    ``documents`` are stored ``document_balls``. A document whose key is that of
    another with `` copy`` after it stands in for the match only if the other has no balls.
    """
    keys = documents.select("match_id").distinct()
    copied = F.regexp_extract("match_id", _COPY, 1)
    spare = keys.select(F.col("match_id").alias("_key"), copied.alias("match_id")).filter("match_id != ''").join(keys, "match_id", "left_anti")
    originals = documents.filter(~F.col("match_id").rlike(_COPY))
    copies = documents.withColumnRenamed("match_id", "_key").join(spare, "_key").drop("_key")
    held = keys.select(F.when(copied != "", copied).otherwise(F.col("match_id")).alias("match_id")).distinct()
    rest = _line_balls(lines, header).join(held, "match_id", "left_anti")
    return union_by_name([originals, copies, rest]).select(*ALL_BALL_COLUMNS)


def _texts(values: dict[str, Column]) -> Column:
    """``(field, value)`` for each column, its value as text."""
    return F.array(*[F.struct(F.lit(k).alias("field"), c.cast("string").alias("value")) for k, c in values.items()])


def _joined(values: Column) -> Column:
    """The non-null elements as one text, null if there are none."""
    some = F.filter(values, lambda x: x.isNotNull())
    return F.when(F.size(some) > 0, F.array_join(some, ", "))


def corrections(bronze: DataFrame) -> DataFrame:
    """One row for each value that a file of a match changed against the file before it.

    Each file's values are emitted twice, for itself and for the next file to be
    compared with, so that one grouping on the match key pairs them. Only
    matches with several readable files are taken apart.
    """
    match = Window.partitionBy("match_id")
    order = match.orderBy("modified", "path")
    versions = bronze.filter("is_valid").select("match_id", "path", "modified", "info", "innings").select(
        "*", F.row_number().over(order).alias("version"), F.lead("path").over(order).alias("next_path"), F.count(F.lit(1)).over(match).alias("versions")
    ).filter("versions > 1")

    header = {k: _joined(c) if k in ("dates", "reserve_umpires") else c for k, c in header_values().items() if k in HEADER_COLUMNS}
    place = lambda ball: [F.lit(None).cast(t).alias(c) if ball is None else ball[c].alias(c) for c, t in (("innings_no", "int"), ("over", "bigint"), ("ball_no", "int"))]
    fields = ("team", "batter", "bowler", "non_striker", "runs", *(f"extras_{k}" for k in EXTRA_KINDS))

    def ball_item(ball: Column) -> Column:
        kinds = _joined(F.transform(ball["wickets"], lambda w: w["kind"]))
        return F.struct(*place(ball), _texts({c: ball[c] for c in fields} | {"wicket_kinds": kinds}).alias("texts"))

    items = F.concat(F.array(F.struct(*place(None), _texts(header).alias("texts"))), F.transform(nested_balls(), ball_item))
    sides = F.array(
        F.struct(F.col("version").alias("of"), F.col("path").alias("file"), F.lit(True).alias("is_new")),
        F.struct((F.col("version") + 1).alias("of"), F.col("next_path").alias("file"), F.lit(False).alias("is_new")),
    )
    values = versions.select("match_id", sides.alias("sides"), F.inline(items)).select("*", F.explode("sides").alias("side"))
    paired = values.filter("side.of > 1 and side.file is not null").groupBy(
        "match_id", F.col("side.of").alias("version"), F.col("side.file").alias("path"), "innings_no", "over", "ball_no"
    ).agg(*[F.first(F.when(F.col("side.is_new") == new, F.col("texts")), ignorenulls=True).alias(name) for name, new in (("new", True), ("old", False))])
    both = F.zip_with(
        F.coalesce("new", "old"), F.sequence(F.lit(0), F.size(F.coalesce("new", "old")) - 1),
        lambda x, k: F.struct(x["field"].alias("field"), F.get("old", k)["value"].alias("old_value"), F.get("new", k)["value"].alias("new_value")),
    )
    changed = F.filter(both, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return paired.select("match_id", "version", "path", "innings_no", "over", "ball_no", F.inline(changed))


def release_gate(bronze: DataFrame, current: DataFrame, lines: DataFrame) -> DataFrame:
    """``(match_id, released, reasons, balls)``: whether each match may be published, and why not.

    A match is held back without a date, with a stated result that its totals
    contradict, with players on the field whom no team lists, and when its two
    sources differ although neither a broken line nor a corrected file explains it.
    """
    balls = nested_balls()
    listed = F.flatten(F.map_values(F.col("info.players")))
    fielded = F.flatten(F.transform(balls, lambda b: F.array(b["batter"], b["non_striker"], b["bowler"])))
    strangers = F.array_except(F.array_compact(F.array_distinct(fielded)), F.coalesce(listed, F.array()))
    own = F.array_compact(F.array(
        F.when(header_values()["start_date"].isNull(), F.lit("no_date")), F.when(F.size(strangers) > 0, F.lit("unknown_player")),
    ))
    found = current.select("match_id", F.size(balls).cast("bigint").alias("balls"), own.alias("own"))

    wrong = teams.match_result_check(current).filter("stated_winner is not null and not agrees").select("match_id", F.lit("result").alias("reason"))
    typed, bad = balls_csv.ball_csv_typed(lines)
    counts = current.select("match_id", F.explode(balls).alias("b")).select(
        "match_id", F.col("b.innings_no").alias("innings_no"), F.col("b.runs").alias("runs"), F.col("b.extras_wides").alias("extras_wides"),
        F.size("b.wickets").alias("wicket_count"),
    )
    differ = balls_csv.source_reconciliation(counts, typed).filter("status = 'differ'").select("match_id")
    corrected = quality.document_revisions(bronze).filter("distinct_contents != 1").select("match_id")
    unexplained = reduce(lambda df, other: df.join(other, "match_id", "left_anti"), [bad.select("match_id").distinct(), corrected], differ)
    more = wrong.union(unexplained.select("match_id", F.lit("sources"))).groupBy("match_id").agg(F.collect_set("reason").alias("more"))
    reasons = sorted_distinct(F.concat("own", F.coalesce("more", F.array().cast("array<string>"))))
    return found.join(more, "match_id", "left").select(
        "match_id", (F.size(reasons) == 0).alias("released"), reasons.alias("reasons"), "balls"
    )
