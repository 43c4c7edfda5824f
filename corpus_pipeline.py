"""Raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, stored as Parquet,
and returns those it keeps with the same columns; the last returns the pieces
of the packed sequences. ``sf_dir`` is the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import stored
from crease.llm.decontaminate import without_items
from crease.llm.language_id import held_out, predicted_languages, train
from crease.llm.line_dedup import without_repeated_passages
from crease.llm.ngram_join import one_of_each_class
from crease.llm.packing import pack
from crease.sources.tables import read_table_file

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language claims."""
    found = predicted_languages(docs, train(docs.filter(~held_out())))
    unknown = found.filter((F.col("lang_pred") == "und") | (F.col("score") < MIN_LANGUAGE_SCORE)).select("doc_id").distinct()
    return docs.join(unknown, "doc_id", "left_anti").select(docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    kept = without_repeated_passages(docs).filter((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(docs, read_table_file(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences, with the token ids of every piece."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", delete_repeated_passages),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table_file(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
