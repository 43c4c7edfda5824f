"""Quality verdicts from the lines that many documents of a host share.

Lines are normalised and hashed, and for each host (``source``) the distinct
texts with each line are counted. Lines in too many texts are template, not
content. A document is rejected when little remains without them, or when it
is too short or repeats itself. Copies of one text count once, so a page that
was crawled often does not turn its own lines into template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import let, stored
from crease.llm.lines import without_lines
from crease.sources.tables import read_table_file

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
LINE_TEXTS = 20
LINE_SHARE = 0.02
MIN_REMAINING = 0.3

#: More words than a text can have.
_PLACES = 1 << 26


def _repeated_words(triples: Column) -> Column:
    """Words that lie in a run of three that occurs twice or more; ``triples`` has the hashes of the runs.

    Sorting numbers made of a hash's high bits and its place brings equal runs
    together; whole hashes are then compared.
    """
    place = lambda number: number.bitwiseAND(_PLACES - 1).cast("int")
    placed = F.sort_array(F.transform(triples, lambda run, k: run.bitwiseAND(-_PLACES).bitwiseOR(k.cast("long"))))
    equal = lambda a, b: (a.bitwiseXOR(b).bitwiseAND(-_PLACES) == 0) & (F.get(triples, place(a)) == F.get(triples, place(b)))
    again = lambda runs: F.filter(
        runs,
        lambda x, k: F.coalesce(equal(x, F.get(runs, k - 1)), F.lit(False)) | F.coalesce(equal(x, F.get(runs, k + 1)), F.lit(False)),
    )
    # Runs that overlap share words: each adds those after the end of the last one.
    return F.aggregate(
        F.sort_array(F.transform(let(placed, again), place)),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last")),
        lambda seen: seen["words"],
    )


def _word_measures(words: Column) -> Column:
    triples = F.slice(
        F.transform(words, lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)),
    )
    repeated = lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), _repeated_words(runs)).otherwise(0)
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        let(triples, repeated).cast("long").alias("n_repeat_words"),
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over the words and the lines of each whole text, and its lines by the hash of their normal form.

    Lines without words have no hash.
    """
    text = F.coalesce("text", F.lit(""))
    lines = lambda of: F.filter(F.split(of, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    normal = F.lower(F.regexp_replace(text, r"[0-9]+", "0"))
    # The lines of the normal form lie at the same places as those of the text.
    hashed = lambda sizes: F.transform(F.split(normal, "\n"), lambda line, k: F.struct(
        F.when(line.rlike(r"[^ \t-\r]"), F.xxhash64(F.trim(line))).alias("line"), F.get(sizes, k).alias("chars")
    ))
    return docs.select(
        F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("text_hash"), F.length(text).alias("chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(F.array_remove(F.split(text, r"[ \t-\r]+"), ""), _word_measures).alias("by_word"),
        let(lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(F.transform(F.split(text, "\n"), F.length), hashed).alias("lines"),
    )


def template_lines(measured: DataFrame) -> DataFrame:
    """``(source, line)`` of lines in more than ``LINE_TEXTS`` texts and ``LINE_SHARE`` of all texts of the source."""
    texts = measured.groupBy("source").agg(F.countDistinct("text_hash").alias("texts"))
    lines = measured.select("source", "text_hash", F.explode("lines.line").alias("line"))
    counted = lines.filter("line is not null").distinct().groupBy("source", "line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > LINE_TEXTS)
    limit = F.greatest(F.lit(LINE_TEXTS), F.col("texts") * LINE_SHARE)
    return counted.join(texts.withColumnRenamed("source", "host"), F.col("source").eqNullSafe(F.col("host"))).filter(
        F.col("n") > limit
    ).select("source", "line")


def _measured(docs: DataFrame) -> DataFrame:
    return stored(text_measures(docs).withColumn("row", F.monotonically_increasing_id()), "line-quality")


def _template_places(measured: DataFrame) -> DataFrame:
    """``(row, doc_id, text_hash, place, chars)`` of every template line in every document."""
    template = stored(template_lines(measured), "template-lines").withColumnsRenamed({"source": "host", "line": "template"})
    lines = measured.select("row", "doc_id", "text_hash", "source", F.posexplode("lines").alias("place", "x"))
    found = lines.join(template, F.col("source").eqNullSafe(F.col("host")) & (F.col("x.line") == F.col("template")))
    return found.select("row", "doc_id", "text_hash", "place", "x.chars")


def without_template_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that many texts of their ``source`` share, and the number deleted as ``removed_lines``.

    Null texts stay null. All columns are kept, as ``without_lines`` says.
    """
    places = _template_places(_measured(docs))
    runs = places.select("doc_id", F.col("text_hash").alias("version"), F.col("place").alias("start"), (F.col("place") + 1).alias("end"))
    return without_lines(docs, runs)


def judge(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs``: its measures, ``template_chars``, ``base_failed`` and ``kept``.

    Every occurrence of a template line counts towards ``template_chars``, so
    the verdict is on what ``without_template_lines`` leaves. A null or empty
    text has no words and fails. Documents with a null source are a host of
    their own.
    """
    measured = _measured(docs)
    found = _template_places(measured).groupBy(F.col("row").alias("of")).agg(F.sum("chars").alias("template_chars"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    template_chars = F.coalesce("template_chars", F.lit(0))
    enough = F.col("chars") - template_chars >= MIN_REMAINING * F.col("chars")
    return measured.select("*", "by_word.*").join(found, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), template_chars.alias("template_chars"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on each of the ``documents``."""
    return judge(read_table_file(spark, tables_dir, "documents"))
