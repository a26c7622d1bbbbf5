"""Language identification from character n-grams.

Texts become TF-IDF vectors over hashed n-grams of one to three letters. A sparse multinomial
logistic regression learns online with follow-the-regularised-leader updates, whose L1 part
keeps weights at zero until an n-gram has proved useful; a temperature fitted on rows kept
aside then makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from playlytics.llm.characters import letter_pieces

BUCKETS = 1 << 14
#: Labelled documents per language that the classifier is fitted on, on average.
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Occurrences per n-gram bucket over the whole text; None if it has no letter."""
    counts, letters = np.zeros(BUCKETS, np.int64), False
    for codes in letter_pieces(text):
        letters = letters or bool(codes.any())
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
        gram = np.zeros(len(codes), np.uint64)
        for size in (1, 2, 3):
            gram = gram[:len(codes) - size + 1] * np.uint64(0x110000) + codes[size - 1:]
            mixed = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)
            counts += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    return counts if letters else None


@dataclass
class LanguageModel:
    """Weights per n-gram bucket and language, inverse document frequencies and temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Non-empty buckets and their TF-IDF values, of unit length."""
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.rarity[at]
        return at, values / (np.linalg.norm(values) or 1.0)

    def chances(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(values @ self.weights[at] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        chances = self.chances(*self.vector(counts))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4,
                      rate: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Multinomial weights by per-coordinate FTRL-proximal updates with an elastic-net penalty."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            w = weights(z[at], n[at])
            error = softmax(values @ w)
            error[label] -= 1
            step = np.outer(values, error)
            z[at] += step - (np.sqrt(n[at] + step ** 2) - np.sqrt(n[at])) / rate * w
            n[at] += step ** 2
    return weights(z, n)


def _document_frequency(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts, over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["bucket", "n"])

    seen = np.zeros(BUCKETS + 1, np.int64)
    for row in docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(
            F.sum("n")).collect():
        seen[row[0]] = row[1]
    return seen[:-1], int(seen[-1])


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by doc_id, so reruns agree."""
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return labelled
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to ``docs`` (doc_id, text, lang).

    Document frequencies cover every labelled row; the classifier sees a bounded sample of
    them. Null languages and texts without letters teach nothing. Without any usable row the
    model knows no language.
    """
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    seen, total = _document_frequency(labelled)
    model = LanguageModel([], np.log((1 + total) / (1 + seen)) + 0.1, np.zeros((BUCKETS, 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang.as_py(), ngram_counts(text.as_py())) for lang, text in zip(batch.column(1), batch.column(0))]
            rows = [(lang, *model.vector(counts)) for lang, counts in rows if counts is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1].astype(np.int32).tobytes() for r in rows], pa.binary()),
                 pa.array([r[2].astype(np.float32).tobytes() for r in rows], pa.binary())],
                ["lang", "buckets", "tfidf"])

    found = sorted(tuple(r) for r in _sample(labelled, per_language).select("text", "lang").mapInArrow(
        run, "lang string, buckets binary, tfidf binary").collect())
    model.languages = sorted({r[0] for r in found})
    rows = [(np.frombuffer(b, np.int32), np.frombuffer(v, np.float32).astype(float), model.languages.index(lang))
            for lang, b, v in found]
    if not rows:
        return model
    # Every fifth row is kept aside to choose the temperature.
    model.weights = follow_the_leader([r for i, r in enumerate(rows) if i % 5] or rows, len(model.languages))
    aside = rows[::5]
    scores = np.array([values @ model.weights[at] for at, values, _ in aside])
    labels = np.array([r[2] for r in aside])
    tried = np.geomspace(0.05, 20, 60)
    model.temperature = float(min(tried, key=lambda t: -np.log(
        softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()))
    return model


def identify(docs: DataFrame, model: LanguageModel, carry: tuple[str, ...] = ("doc_id",),
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``carry`` columns, language and score of every row of ``docs``, which has a text column.

    The language is one that the model has learned; null texts and texts without a letter get
    ``und`` with score 0. Only the text decides. ``names`` must differ from the carried columns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*carry, *names])

    kept = docs.select(*carry)
    schema = StructType([*kept.schema.fields, StructField(names[0], StringType()),
                         StructField(names[1], DoubleType())])
    return docs.select(F.col("text").alias("_text"), *carry).mapInArrow(run, schema)


def in_fold(fold: int, folds: int) -> Column:
    """Whether a document's id, as text, falls into a fold by its CRC-32 remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
