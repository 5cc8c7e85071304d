"""Language identification by multinomial naive Bayes over character n-grams.

Runs of one to three letters, lower-cased and with a blank between words, are
hashed into a fixed number of buckets. Training sums bucket counts per language;
the matrix of log probabilities, one row per language, is sent to every task.
A text's score for a language is the sum of its n-grams' entries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.llm.common import limit_text_batches

BUCKETS = 1 << 15
LONGEST = 3

# Texts that training reads at most, about, in equal parts for each language; they are
# a random share of its texts. Letter statistics hardly change beyond a few thousand.
TRAINING_ROWS = 20_000

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")

# Characters that are hashed at once.
PIECE = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their log probabilities of each n-gram bucket."""

    languages: list[str]
    weights: np.ndarray  # buckets x languages


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, in pieces of bounded size. There
    are none if the text has no letter."""
    for start in range(0, len(text), PIECE):
        letters = NOT_LETTERS.sub(" ", text[start:start + PIECE].lower()).strip()
        if not any(map(str.isalpha, letters)):  # other numerals are left
            continue
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), "<u4")
        run = np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST + 1):
            run = run[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
            # The high bits of the product depend on every character.
            yield ((run + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def train(docs: DataFrame, language: str = "lang", text: str = "text", max_rows: int = TRAINING_ROWS,
          seed: int = 11) -> LanguageModel:
    """A model of the languages named in ``docs``, learned from about ``max_rows``
    random rows with a text and a language; rare languages keep all of theirs."""
    limit_text_batches(docs.sparkSession)
    labelled = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    shares = {name: min(1.0, max_rows / len(sizes) / n) for name, n in sizes.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for found in ngram_buckets(value.as_py()):
                    total += np.bincount(found, minlength=BUCKETS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                              pa.array(total[seen])], names=["language", "bucket", "n"])

    counts = (labelled.sampleBy("language", shares, seed).mapInArrow(count, "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("language").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).orderBy("language").collect())
    table = np.ones((BUCKETS, len(counts)))  # add-one smoothing
    for at, row in enumerate(counts):
        bucket, n = np.array([tuple(c) for c in row["counts"]], np.int64).T
        table[bucket, at] += n
    return LanguageModel([row["language"] for row in counts], np.log(table / table.sum(0)).astype(np.float32))


def predict(model: LanguageModel, text: str) -> tuple[str, float]:
    """The most probable language of a text and its probability, given that it
    is one of the model's. Without a letter or a model: ``und`` and 0."""
    total, letters = np.zeros(len(model.languages)), False
    for found in ngram_buckets(text):
        total += model.weights[found].sum(0, dtype=np.float64)
        letters = True
    if not letters or not model.languages:
        return UNKNOWN, 0.0
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def language_column(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of lang_pred and score for each whole text. A null text gives
    ``und``; ties go to the language that sorts first."""
    limit_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def identify(texts: pa.Array) -> pa.Array:
        found = [predict(shared.value, t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang_pred", "score"])

    return identify(F.col(text))
