"""Licences recognised by the digest of their canonical text.

A text is made canonical by dropping copyright lines, case, punctuation and
line breaks and by settling on one of two equivalent spellings, so every copy
of a licence has one digest, whoever holds the copyright. Whole documents are
looked up by joining digests; so is each of their lines and paragraphs that
speaks of a licence, which finds notices inside other text. Notices are
compared by the name of the licence, however they lead up to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.licence_texts import KNOWN_TEXTS
from crease.sources.tables import read_table_file

#: Lines that name the holder of a copyright, after comment marks; sentences about copyright are no such lines.
_HOLDER_LINE = (
    r"(?im)^[\s*#/;-]*(copyright|\(c\)|©)"
    r"(?!\s+(notice|holder|owner|licen[cs]e|law|interest|statement|disclaimer|treaty|doctrine|permission|(and|or|on|of|if|are|the|resulting|under|you|representations)\b))"
    r".*$|^[\s*#/;-]*all rights reserved\.?\s*$"
)

#: How a notice leads up to the name of the licence, and what may follow the name, in canonical text.
_LEAD = (
    r"^(spdx license identifier|license|((this|the|all) (\w+ ){1,3}(is|are) )?((dual|made|hereby) )?"
    r"(licensed|released|distributed|available|published|provided) under( the terms( and conditions)? of)?( (the|an?))?) "
)
_TAIL = r" license$"
#: A plus sign after a version stands for later versions.
_PLUS = r"(?<=\d)\+"

_SPEAKS = r"(?i)licen[cs]|under (the )?(terms of )?(the )?(gnu|l?gpl|agpl|cc|creative commons)\b"
_BETWEEN_PARAGRAPHS = r"\n[\s*#/;-]*\n"

#: Spellings with one meaning in licences: the one replaced, and the one kept.
SPELLINGS = [
    ("licence", "license"), ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
    ("favour", "favor"), ("merchantibility", "merchantability"), ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"), ("per cent", "percent"),
]


def canonical(text: Column) -> Column:
    """``text`` without what may differ between copies of one licence."""
    plain = F.regexp_replace(F.regexp_replace(text, _HOLDER_LINE, " "), r"[^\p{L}\p{N}]+", " ")
    plain = F.trim(F.lower(plain))
    for other, kept in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(kept))
    return plain


def notice(text: Column) -> Column:
    """The canonical form of a notice, with one wording around the licence's name."""
    plain = canonical(F.regexp_replace(text, _PLUS, " or later"))
    return F.regexp_replace(F.regexp_replace(plain, _LEAD, "licensed under "), _TAIL, "")


def known_digests(spark: SparkSession, texts: Sequence[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """``(digest, licence)`` of known texts, as whole texts and as notices."""
    known = spark.createDataFrame(list(texts), "licence string, text string")
    forms = F.array(canonical(F.col("text")), notice(F.col("text")))
    return known.select(F.explode(forms).alias("form"), "licence").select(F.sha2("form", 256).alias("digest"), "licence").groupBy("digest").agg(
        F.min("licence").alias("licence")
    )


def licensed_documents(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Each document's ``digest``, the ``licence`` that is its whole text, and the ``notices`` among its lines and paragraphs.

    The digest of a null text is null. Without a match the licence is null and the notices are an empty list.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    whole = docs.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest")).join(known, "digest", "left")
    parts = F.array_union(F.split("text", "\n"), F.split("text", _BETWEEN_PARAGRAPHS))
    lines = docs.filter(F.col("text").rlike(_SPEAKS)).select("doc_id", F.explode(parts).alias("line"))
    notices = (
        lines.filter(F.col("line").rlike(_SPEAKS))
        .select("doc_id", F.sha2(notice(F.col("line")), 256).alias("digest"))
        .join(known, "digest")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    )
    return whole.join(notices, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences and notices in each of the ``documents``."""
    return licensed_documents(read_table_file(spark, tables_dir, "documents"), known_digests(spark))
