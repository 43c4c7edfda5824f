"""Language identification with string kernels.

Two texts are alike when they have the same character n-grams: the kernel
counts the n-grams of one to three characters present in both, scaled to 1 for
a text with itself. A sample of labelled texts serves as Nyström landmarks, and
kernel ridge regression learns one score per language against the rest. Kernel
values and scores of a batch of texts are two matrix products.

The sample holds at most ``PER_LANGUAGE`` texts of each language; everything
else covers all documents and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.llm.common import text_slices
from crease.sources.tables import read_table_file

PER_LANGUAGE = 300
LANDMARKS = 256
UNKNOWN = "und"

_LENGTHS = (1, 2, 3)
_BITS = 17
_BUCKETS = 1 << _BITS
_PIECE = 1 << 18
_BATCH = 64


def grams(text: str) -> np.ndarray:
    """The hashed n-grams present in ``text``, sorted; anything but letters counts as a space."""
    present = np.zeros(_BUCKETS, bool)
    for at in range(0, len(text), _PIECE):
        piece = text[max(0, at - max(_LENGTHS) + 1) : at + _PIECE].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_is_letter(codes), codes, np.uint32(32)).astype(np.uint64)
        for n in _LENGTHS:
            h = np.full(max(0, len(codes) - n + 1), n, np.uint64)
            for k in range(n):
                h = h * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - n + 1 + k]
            present[h * np.uint64(0xD1B54A32D192ED03) >> np.uint64(64 - _BITS)] = True
    return np.flatnonzero(present)


def _letters() -> np.ndarray:
    return np.array([chr(k).isalpha() for k in range(0x30000)])


_IS_LETTER = _letters()


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return (codes < len(_IS_LETTER)) & _IS_LETTER[np.minimum(codes, len(_IS_LETTER) - 1)]


class KernelClassifier:
    """One-versus-rest kernel ridge regression on Nyström features."""

    def __init__(self, texts: list[str], languages: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-2):
        self.languages = sorted(set(languages))
        if not texts:
            return  # knows no language, so every text is unknown to it
        sets = [grams(text) for text in texts]
        chosen = np.random.default_rng(7).permutation(len(sets))[:landmarks]
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.int64), *(sets[k] for k in chosen)]))
        self.sides = np.zeros((len(self.vocabulary), len(chosen)), np.float32)
        for column, k in enumerate(chosen):
            self.sides[np.searchsorted(self.vocabulary, sets[k]), column] = 1 / np.sqrt(max(1, len(sets[k])))
        kernel = self.kernel(sets).astype(np.float64)
        values, vectors = np.linalg.eigh(kernel[chosen])
        good = values > 1e-6 * max(values.max(initial=0), 1e-9)
        root = vectors[:, good] / np.sqrt(values[good])
        features = kernel @ root
        targets = np.where(np.array(languages)[:, None] == np.array(self.languages), 1.0, -1.0)
        # Languages count alike, however many texts each has.
        weight = 1 / np.array([languages.count(x) for x in languages])[:, None]
        self.mean = (weight * features).sum(0) / weight.sum()
        centred = features - self.mean
        bias = (weight * targets).sum(0) / weight.sum()
        gram = centred.T @ (weight * centred) + ridge * weight.mean() * np.eye(features.shape[1])
        solved = np.linalg.solve(gram, centred.T @ (weight * (targets - bias)))
        self.weights = (root @ solved).astype(np.float32)
        self.bias = (bias - self.mean @ solved).astype(np.float32)

    def kernel(self, sets: list[np.ndarray]) -> np.ndarray:
        """Kernel values of texts with all landmarks."""
        out = np.empty((len(sets), self.sides.shape[1]), np.float32)
        for at in range(0, len(sets), _BATCH):
            some = sets[at : at + _BATCH]
            present = np.zeros((len(some), len(self.vocabulary)), np.float32)
            for row, found in enumerate(some):
                place = np.searchsorted(self.vocabulary, found)
                place[place == len(self.vocabulary)] = 0
                present[row, place[self.vocabulary[place] == found]] = 1 / np.sqrt(max(1, len(found)))
            out[at : at + _BATCH] = present @ self.sides
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and a score from 0 to 1; ``und`` and 0 without a letter."""
        known = [k for k, text in enumerate(texts) if text and self.languages and any(map(str.isalpha, text))]
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known:
            found = self.kernel([grams(texts[k]) for k in known]) @ self.weights + self.bias
            best = found.argmax(axis=1)
            for k, language in zip(known, best):
                languages[k] = self.languages[language]
            scores[known] = np.clip((found[np.arange(len(known)), best] + 1) / 2, 0, 1)
        return languages, scores


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> KernelClassifier:
    """Fit on ``per_language`` texts of each ``lang``, taken in the order of a hash of their text."""
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("_order"))
    rows = rows.withColumn("_part", F.pmod("_order", F.lit(1 << 30)) / (1 << 30))
    ordered = rows.select("lang", "_order", "_part").distinct()
    # Ranking a fixed number of each language is enough, whatever the number of documents.
    counts = ordered.groupBy(F.col("lang").alias("_lang")).agg((F.lit(4.0 * per_language) / F.count(F.lit(1))).alias("_share"))
    few = ordered.join(counts, F.col("lang") == F.col("_lang")).filter(F.col("_part") < F.col("_share"))
    first = Window.partitionBy("lang").orderBy("_part", "_order")
    chosen = few.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") <= per_language).select("lang", "_order")
    sample = rows.join(F.broadcast(chosen), ["lang", "_order"]).dropDuplicates(["lang", "_order"]).orderBy("_order", "lang")
    sample = sample.select("text", "lang").collect()
    return KernelClassifier([x["text"] for x in sample], [x["lang"] for x in sample])


def _predictor(model: KernelClassifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in text_slices(batch):
                languages, scores = model.predict(docs.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [docs.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)],
                    names=["doc_id", "lang_pred", "score"],
                )

    return run


def predicted_languages(docs: DataFrame, model: KernelClassifier) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _predictor(model), "doc_id long, lang_pred string, score double"
    )


def language_column(model: KernelClassifier) -> Column:
    """The predicted language of ``text`` as a column."""

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(texts.where(texts.notna(), None).tolist())[0])

    return language("text")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each of the ``documents``, learned from those that are not held out."""
    docs = read_table_file(spark, tables_dir, "documents")
    model = train(docs.filter(~held_out()))
    return predicted_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
