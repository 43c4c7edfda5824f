"""Linking player names on statistics pages to names in match documents."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.runtime import pickle_by_value

pickle_by_value(__name__)


@F.pandas_udf("string")
def normal_name(names: pd.Series) -> pd.Series:
    """NFC, case folded, trimmed, inner white space runs collapsed to one space."""

    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).casefold().split())

    return names.map(one)


def player_name_linkage(clean: DataFrame, players: DataFrame) -> DataFrame:
    """One row per distinct page name with the match-side names sharing its normal form."""
    page = clean.select("Player").filter(F.col("Player").isNotNull()).distinct().withColumn("norm", normal_name("Player"))
    side = players.select(F.col("player").alias("_name")).distinct().withColumn("norm", normal_name("_name"))
    names = side.groupBy("norm").agg(F.array_sort(F.collect_set("_name")).alias("_names"))
    j = page.join(names, "norm", "left")
    match_names = F.coalesce(F.col("_names"), F.array().cast("array<string>"))
    return j.select("Player", "norm", match_names.alias("match_names"), (F.size(match_names) > 0).alias("linked"))


@F.pandas_udf("string")
def loose_name(names: pd.Series) -> pd.Series:
    """Normal form without accents, dots, apostrophes or hyphens (``J.P. Dé`` to ``jp de``)."""

    def one(s):
        if s is None:
            return None
        base = unicodedata.normalize("NFKD", s)
        base = "".join(ch for ch in base if not unicodedata.combining(ch)).casefold()
        for mark in ".'’-":
            base = base.replace(mark, "")
        return " ".join(base.split())

    return names.map(one)


def _one_deletion_keys(col: str):
    """The loose form itself and every string made by deleting one character of it."""
    return F.expr(
        f"array_union(array({col}), transform(sequence(1, length({col})), "
        f"i -> concat(substr({col}, 1, i - 1), substr({col}, i + 1))))"
    )


def name_matches(names: DataFrame, canonical: DataFrame) -> DataFrame:
    """Match ``(source, name)`` rows to canonical names whose spelling differs slightly.

    Levels, best first: the same normal form (case, spacing); the same loose
    form (accents, dots, apostrophes, hyphens removed); loose forms one edit
    apart with the same initials (first word), so that the surname carries
    the edit: ``K Holgu`` does not match ``I Holgu``. Candidates for the last
    level come from joining one-deletion keys, which finds every pair at
    edit distance one without comparing all pairs; ties at the best level
    are all kept and counted.
    """
    ref = canonical.select(F.col("name").alias("matched_name")).filter(F.col("matched_name").isNotNull()).distinct()
    ref = ref.withColumn("_norm", normal_name("matched_name")).withColumn("_loose", loose_name("matched_name"))
    src = names.filter(F.col("name").isNotNull()).select("source", "name").distinct()
    src = src.withColumn("_norm", normal_name("name")).withColumn("_loose", loose_name("name"))

    exact = src.join(ref.select("_norm", "matched_name"), "_norm").select(
        "source", "name", "matched_name", F.lit(0).alias("level"), F.lit(0).alias("distance")
    )
    loose = src.join(ref.select("_loose", "matched_name"), "_loose").select(
        "source", "name", "matched_name", F.lit(1).alias("level"), F.lit(0).alias("distance")
    )
    skeys = src.select("source", "name", "_loose", F.explode(_one_deletion_keys("_loose")).alias("_key"))
    rkeys = ref.select("matched_name", F.col("_loose").alias("_rloose"), F.explode(_one_deletion_keys("_loose")).alias("_key"))
    same_initials = F.split("_loose", " ", 2)[0] == F.split("_rloose", " ", 2)[0]
    two_words = (F.size(F.split("_loose", " ", 2)) == 2) & (F.size(F.split("_rloose", " ", 2)) == 2)
    near = (
        skeys.join(rkeys, "_key")
        .filter(two_words & same_initials)
        .select("source", "name", "matched_name", F.levenshtein("_loose", "_rloose").alias("distance"))
        .filter(F.col("distance") == 1)
        .distinct()
        .select("source", "name", "matched_name", F.lit(2).alias("level"), "distance")
    )
    found = exact.unionByName(loose).unionByName(near)
    best = found.groupBy("source", "name").agg(F.min("level").alias("level"))
    kept = found.join(best, ["source", "name", "level"]).dropDuplicates(["source", "name", "matched_name"])
    counted = kept.withColumn(
        "candidates", F.count(F.lit(1)).over(Window.partitionBy("source", "name"))
    )
    methods = F.element_at(F.array(F.lit("normalised"), F.lit("loose"), F.lit("edit")), F.col("level") + 1)
    matched = counted.select("source", "name", "matched_name", methods.alias("method"), "distance", "candidates")
    unmatched = src.join(best, ["source", "name"], "left_anti").select(
        "source", "name", F.lit(None).cast("string").alias("matched_name"), F.lit("none").alias("method"),
        F.lit(None).cast("int").alias("distance"), F.lit(0).cast("bigint").alias("candidates"),
    )
    return matched.unionByName(unmatched)
