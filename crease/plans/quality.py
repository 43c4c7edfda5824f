"""Data-quality views over the landed match files.

These plans read every file row, not only current documents: corrupt
files, repeated deliveries of a match, late arrivals, schema drift of
``info`` and the row counts the flat bronze layout would produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.scalar import latest_iso_date
from crease.operators.nested import flatten_count
from crease.runtime import shared_dir
from crease.sources.documents import INFO, INNINGS, KEYED_BY_DATA, META, is_one_object


def corrupt_documents(bronze: DataFrame) -> DataFrame:
    """Files whose text is not one JSON object, and whether a good copy supersedes them."""
    good = bronze.filter(F.col("is_valid")).groupBy("match_id").agg(F.max("modified").alias("_good"))
    bad = bronze.filter(~F.col("is_valid")).select("path", "match_id", "modified", "length")
    return bad.join(good, "match_id", "left").select(
        "path", "match_id", "modified", "length",
        F.coalesce(F.col("_good") >= F.col("modified"), F.lit(False)).alias("superseded"),
    )


def document_revisions(bronze: DataFrame) -> DataFrame:
    """Per match key: files, valid files, distinct texts and the current revision."""
    current = F.when(F.col("is_valid"), F.struct("modified", "path", F.col("meta.revision").alias("revision")))
    g = bronze.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("is_valid"), 1).otherwise(0)).cast("bigint").alias("valid_files"),
        F.countDistinct("content_sha").alias("distinct_contents"),
        F.max(current).alias("_cur"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
    )
    return g.select(
        "match_id", "files", "valid_files", "distinct_contents",
        F.col("_cur.path").alias("current_path"),
        F.col("_cur.revision").alias("current_revision"),
        "first_modified", "last_modified",
    )


def file_lateness(bronze: DataFrame) -> DataFrame:
    """Days from a file's last match date to the day it landed."""
    last = latest_iso_date(F.col("info.dates"))
    return (
        bronze.filter(F.col("is_valid"))
        .select("path", "match_id", last.alias("last_date"), "modified")
        .filter(F.col("last_date").isNotNull())
        .withColumn("days_late", F.datediff(F.to_date("modified"), F.col("last_date")).cast("int"))
    )


def late_file_arrivals(bronze: DataFrame, days: int = 30) -> DataFrame:
    """Files that landed more than ``days`` days after the match."""
    return file_lateness(bronze).filter(F.col("days_late") > days)


def flatten_row_counts(bronze: DataFrame) -> DataFrame:
    """Rows the full Cartesian flatten would make per file, by branch."""
    keep = set(KEYED_BY_DATA)
    info_rows = flatten_count(F.col("info"), INFO, keep)
    innings_rows = flatten_count(F.col("innings"), T.ArrayType(INNINGS), keep)
    meta_rows = flatten_count(F.col("meta"), META, keep)
    return bronze.filter(F.col("is_valid")).select(
        "path", "match_id",
        (info_rows * innings_rows * meta_rows).alias("rows"),
        info_rows.alias("info_rows"),
        innings_rows.alias("innings_rows"),
    )


def _json_type(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return (
        F.when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def info_key_profile(files: DataFrame) -> DataFrame:
    """For each key path below ``info``: files carrying it and the JSON types seen.

    Documents are parsed once to variants, so keys outside the declared
    schema show up too. Objects are descended level by level (arrays are
    not, nor the name-keyed players and registry). Each level is
    checkpointed into the shared checkpoint folder with only the small
    nested objects still to descend, so deeper levels never re-read or
    re-parse the documents; the loop ends at the first level without
    objects.
    """
    shared_dir(files.sparkSession)
    stop = {"info.players", "info.registry"}
    docs = files.filter(is_one_object(F.col("content"))).select("path", F.try_parse_json("content").alias("_v"))
    level = docs.select(
        "path", F.lit("info").alias("prefix"),
        F.try_variant_get("_v", "$.info", "map<string,variant>").alias("_m"),
    ).filter(F.col("_m").isNotNull())
    found = []
    while True:
        entries = level.select("path", "prefix", F.explode("_m").alias("_k", "_val")).select(
            "path", F.concat_ws(".", "prefix", "_k").alias("key_path"), "_val", _json_type(F.col("_val")).alias("jtype")
        )
        descend = (F.col("jtype") == "object") & ~F.col("key_path").isin(*stop)
        entries = entries.select("path", "key_path", "jtype", F.when(descend, F.col("_val")).alias("_obj")).checkpoint()
        found.append(entries.select("path", "key_path", "jtype"))
        deeper = entries.filter(F.col("_obj").isNotNull()).select(
            "path", F.col("key_path").alias("prefix"), F.try_variant_get("_obj", "$", "map<string,variant>").alias("_m")
        )
        if deeper.isEmpty():
            break
        level = deeper
    allkeys = found[0]
    for f in found[1:]:
        allkeys = allkeys.unionByName(f)
    return allkeys.groupBy(F.col("key_path").alias("path")).agg(
        F.countDistinct("path").alias("files"),
        F.array_sort(F.collect_set("jtype")).alias("types"),
    )


#: DuckDB: every landed file with its match key and whether it is one JSON object.
FILES_SQL = """
SELECT path, content, modified,
       split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS match_id,
       coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END, false) AS ok
FROM match_files
"""

#: DuckDB statement of ``document_revisions``.
DOCUMENT_REVISIONS_SQL = f"""
WITH f AS ({FILES_SQL})
SELECT match_id, count(*) AS files,
       CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS valid_files,
       count(DISTINCT content) AS distinct_contents,
       max(CASE WHEN ok THEN struct_pack(m := modified, p := path) END).p AS current_path,
       max(CASE WHEN ok THEN struct_pack(m := modified, p := path,
           r := TRY_CAST(json_extract(content, '$.meta.revision') AS BIGINT)) END).r AS current_revision,
       min(modified) AS first_modified, max(modified) AS last_modified
FROM f GROUP BY match_id
"""

#: DuckDB statement of ``corrupt_documents``.
CORRUPT_DOCUMENTS_SQL = f"""
WITH f AS ({FILES_SQL}),
good AS (SELECT match_id, max(modified) AS latest FROM f WHERE ok GROUP BY match_id)
SELECT f.path, f.match_id, f.modified, CAST(length(f.content) AS BIGINT) AS length,
       coalesce(g.latest >= f.modified, false) AS superseded
FROM f LEFT JOIN good g ON f.match_id = g.match_id
WHERE NOT f.ok
"""

#: DuckDB statement of ``late_file_arrivals`` with the default of 30 days.
LATE_FILE_ARRIVALS_SQL = f"""
WITH f AS ({FILES_SQL}),
dated AS (
  SELECT path, match_id, modified,
         list_max(list_transform(json_extract_string(content, '$.info.dates[*]'),
             lambda d: CASE WHEN regexp_matches(d, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(d AS DATE) END))
           AS last_date
  FROM f WHERE ok
)
SELECT path, match_id, last_date, modified, CAST(date_diff('day', last_date, CAST(modified AS DATE)) AS INTEGER) AS days_late
FROM dated
WHERE last_date IS NOT NULL AND date_diff('day', last_date, CAST(modified AS DATE)) > 30
"""
