"""Match documents: the declared schema, the file scan and the JSON parse.

A match arrives as one multi-line JSON file. The landing folder is scanned
with Spark's whole-text reader into ``(path, content, modified)`` rows, the
shape every document job starts from; the text is parsed once, JVM-side,
with a declared schema so that no inference pass runs over the input and
objects keyed by data (players, registry, miscounted overs) stay maps
instead of widening the schema by one column per person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.scalar import match_key
from crease.operators.columns import with_source_key

EXTRAS = T.StructType(
    [T.StructField(k, T.LongType()) for k in ("byes", "legbyes", "noballs", "penalty", "wides")]
)
WICKET = T.StructType(
    [
        T.StructField("player_out", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fielders", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    ]
)
DELIVERY = T.StructType(
    [
        T.StructField("batter", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("non_striker", T.StringType()),
        T.StructField("runs", T.LongType()),
        T.StructField("extras", EXTRAS),
        T.StructField("wickets", T.ArrayType(WICKET)),
        T.StructField("replacements", T.StructType([T.StructField("role", T.ArrayType(T.StringType()))])),
    ]
)
OVER = T.StructType(
    [T.StructField("over", T.LongType()), T.StructField("deliveries", T.ArrayType(DELIVERY))]
)
MISCOUNT = T.StructType([T.StructField("balls", T.LongType()), T.StructField("umpire", T.BooleanType())])
INNINGS = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("super_over", T.BooleanType()),
        T.StructField("miscounted_overs", T.MapType(T.StringType(), MISCOUNT)),
        T.StructField("overs", T.ArrayType(OVER)),
    ]
)
STRINGS = T.ArrayType(T.StringType())
INFO = T.StructType(
    [
        T.StructField("balls_per_over", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("dates", STRINGS),
        T.StructField(
            "event",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("match_number", T.LongType()),
                    T.StructField("stage", T.StringType()),
                ]
            ),
        ),
        T.StructField("gender", T.StringType()),
        T.StructField("match_type", T.StringType()),
        T.StructField(
            "officials",
            T.StructType(
                [
                    T.StructField("umpires", STRINGS),
                    T.StructField("reserve_umpires", STRINGS),
                    T.StructField("tv_umpires", STRINGS),
                    T.StructField("match_referees", STRINGS),
                ]
            ),
        ),
        T.StructField(
            "outcome",
            T.StructType(
                [
                    T.StructField("winner", T.StringType()),
                    T.StructField(
                        "by",
                        T.StructType(
                            [T.StructField("runs", T.LongType()), T.StructField("wickets", T.LongType())]
                        ),
                    ),
                    T.StructField("eliminator", T.StringType()),
                    T.StructField("result", T.StringType()),
                ]
            ),
        ),
        T.StructField("overs", T.LongType()),
        T.StructField("player_of_match", STRINGS),
        T.StructField("players", T.MapType(T.StringType(), STRINGS)),
        # Values are ids, or (when the map nests everything under "people")
        # the nested object's JSON text; see ``registry_entries``.
        T.StructField("registry", T.MapType(T.StringType(), T.StringType())),
        # Written as a number in some files and as text in others.
        T.StructField("season", T.StringType()),
        T.StructField("team_type", T.StringType()),
        T.StructField("teams", STRINGS),
        T.StructField(
            "toss",
            T.StructType([T.StructField("decision", T.StringType()), T.StructField("winner", T.StringType())]),
        ),
        T.StructField("venue", T.StringType()),
    ]
)
META = T.StructType(
    [
        T.StructField("data_version", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField("revision", T.LongType()),
    ]
)
MATCH_SCHEMA = T.StructType(
    [
        T.StructField("meta", META),
        T.StructField("info", INFO),
        T.StructField("innings", T.ArrayType(INNINGS)),
    ]
)

#: Fields of ``info`` whose keys are data (team or person names).
KEYED_BY_DATA = ("players", "registry", "miscounted_overs")

_CORRUPT = "_corrupt_record"


def _scan(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Whole files of a folder as ``value``, with their place below it as ``path``."""
    root = path.rstrip("/")
    # ``DataFrameReader.text`` has its own ``wholetext=False`` argument that
    # would override the option, hence the generic ``format(...).load``.
    df = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
    )
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.withColumn("path", F.substring_index(full, root.split("://")[-1].split(":")[-1] + "/", -1))


def read_match_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Scan a landing folder of match files into ``(path, content, modified)``.

    ``path`` is relative to the scanned folder. Each file is one row (a
    multi-line JSON document cannot be split), so the scan parallelises by
    file; ``spark.sql.files.maxPartitionBytes`` packs small files together.
    """
    return _scan(spark, path, glob).select(
        "path",
        F.col("value").alias("content"),
        F.convert_timezone(None, F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz")).alias("modified"),
    )


def read_documents(spark: SparkSession, path: str, schema: T.StructType = MATCH_SCHEMA) -> DataFrame:
    """The documents of a folder of match files, one row per file: ``path``, ``match_id`` and the fields of ``schema``.

    The match key is the file's name before its first dot. Files that are not
    a single JSON object give no rows. No schema is inferred: that would take a
    further pass over all files and one column per person.
    """
    valid = with_source_key(_scan(spark, path, "*.json")).filter(is_one_object(F.col("value")))
    return valid.select("path", "match_id", F.from_json("value", schema).alias("_document")).select("path", "match_id", "_document.*")


BRANCHES = ("meta", "info", "innings")


def parsed_document(content: Column, branches: tuple[str, ...] = BRANCHES) -> Column:
    """Parse document text with the declared schema, keeping a corrupt-text slot.

    Branches left out of ``branches`` are skipped by the parser rather than
    built (it still reads them, so truncated files are still caught); a
    header-only job parses about twice as fast without ``innings``.
    """
    fields = [MATCH_SCHEMA[b] for b in branches] + [T.StructField(_CORRUPT, T.StringType())]
    return F.from_json(content, T.StructType(fields), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})


def is_one_object(content: Column) -> Column:
    """Whether text is a single JSON object and nothing else.

    A parser that stops at the end of the first value accepts text after it.
    As the only element of an array, the value must end where the text ends.
    """
    alone = F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1
    return F.coalesce(alone & content.rlike(r"^\s*\{"), F.lit(False))


def landed_documents(files: DataFrame) -> DataFrame:
    """One row per landed file: key, file facts and validity, with its text as ``content``.

    ``is_valid`` is true when the text is one JSON object, whatever the types
    of its fields.
    """
    return files.select(
        match_key("path").alias("match_id"),
        "path",
        "modified",
        F.length("content").cast("bigint").alias("length"),
        F.sha2(F.col("content"), 256).alias("content_sha"),
        is_one_object(F.col("content")).alias("is_valid"),
        "content",
    )


def parse_chosen(landed: DataFrame, branches: tuple[str, ...] = BRANCHES) -> DataFrame:
    """``landed_documents`` that were chosen among others, with the text parsed into ``branches``.

    The parse stands in a generator, as filters on parsed fields would
    otherwise be moved below it with a parse of their own.
    """
    facts = [c for c in landed.columns if c != "content"]
    return landed.select(*facts, F.inline(F.array(parsed_document(F.col("content"), tuple(branches))))).select(*facts, *branches)


def bronze_documents(files: DataFrame, branches: tuple[str, ...] = BRANCHES) -> DataFrame:
    """One row per landed file: key, file facts, validity and the parsed document.

    ``is_valid`` is true when the text is one JSON object, whatever the types
    of its fields. ``branches`` chooses which top-level branches are parsed
    into columns.
    """
    landed = landed_documents(files)
    facts = [c for c in landed.columns if c != "content"]
    doc = parsed_document(F.col("content"), tuple(branches))
    return landed.select(*facts, doc.alias("_doc")).select(*facts, *[F.col(f"_doc.{b}").alias(b) for b in branches])


def registry_entries(registry: Column) -> Column:
    """The name-to-id map of a document, flat or nested under ``people``."""
    people = F.from_json(registry.getItem("people"), T.MapType(T.StringType(), T.StringType()))
    nested = registry.getItem("people").startswith("{")
    return F.when(F.coalesce(nested, F.lit(False)), people).otherwise(registry)
