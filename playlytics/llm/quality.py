"""Quality by co-training: one classifier reads the text, the other only the metadata.

Both start from the labelled documents. In each round either one scores all unlabelled documents
on Spark and labels those it is surest of, and the other learns from them. Labels are given anew
in every round, to a growing share, so early mistakes do not stay. At the end both are calibrated
on labelled rows that neither learned from, and the combined odds score every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.storage import materialize

#: Labelled documents that each classifier is fitted on, on average: given labels, and those that
#: the other classifier chose among all unlabelled documents.
LABELLED, TAUGHT = 10000, 5000
#: Hash buckets for the words of a text.
WORDS = 256
#: Hash buckets for categories such as the source.
CATEGORIES = 32
VIEWS = ("content", "metadata")
#: A classifier only labels documents that it moves this far, in log odds, from the labels' base rate.
SURE = 1.0

_COUNTED = [np.array([test(chr(c)) for c in range(128)] + [False] * 128) for test in (
    str.isupper, str.islower, str.isdigit, lambda c: c in ".,;:?'\"-", lambda c: c in "!#$%&*|<>{}[]\\^~=+@_/")]


def content_view(text: str | None) -> list[float]:
    """What the whole text looks like (characters, words, repeats, lines), and its hashed words."""
    raw = (text or "").encode("utf-8", "replace")
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    lines = [line for line in raw.split(b"\n") if line]
    counts = Counter(words)
    often, distinct = max(counts.values(), default=0), len(counts)
    bucket = np.fromiter((crc32(w.lower()) % WORDS for w in counts), np.int64, distinct)
    named = np.sqrt(np.bincount(bucket, np.fromiter(counts.values(), float, distinct), WORDS) / n)
    signed = sum(w[-1:] in (b"!", b"$", b"%", b"&", b"*", b"#", b"|") for w in words)
    return [*(float(chars[mask].sum()) / size for mask in _COUNTED), float(chars[128:].sum()) / size,
            signed / n, distinct / n ** 0.8, often / n, len(set(lines)) / max(1, len(lines)),
            min(size / n, 40) / 10, np.log1p(n) / 10, np.log1p(n / max(1, len(lines))) / 10, *named]


def metadata_view(source: str | None, lang: str | None, size: int | None) -> list[float]:
    """Hashed source and language, and the size as recorded."""
    out = [0.0] * (2 * CATEGORIES + 2)
    out[crc32((source or "").encode()) % CATEGORIES] = 1.0
    out[CATEGORIES + crc32((lang or "").encode()) % CATEGORIES] = 1.0
    out[-2:] = [np.log1p(max(0, size or 0)) / 10, float(size is None)]
    return out


@dataclass
class Linear:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, alike: int = 0, prior: float = 2.0) -> Linear:
        """Fit with a normal ``prior`` on weights, which counts for less the more rows there are.

        The last ``alike`` columns share one scale, so that rare words do not outweigh common ones.
        """
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        if alike:
            scale[-alike:] = scale[-alike:].max()
        rows = np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))])
        penalty = prior / len(x)
        w = np.zeros(rows.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
            slope = rows.T @ (y - p) / len(x) - penalty * w
            curve = (rows.T * (p * (1 - p))) @ rows / len(x) + penalty * np.eye(len(w))
            step = np.linalg.solve(curve, slope)
            w = w + step
            if np.abs(step).max() < 1e-4:
                break
        return cls(mean, scale, w)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1]


@dataclass
class QualityModel:
    """Two views and the calibration that joins their odds; None where labels were missing."""

    views: tuple[Linear, Linear] | None = None
    joined: Linear | None = None

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        if self.views is None:
            return np.full(len(content), 0.5)
        margins = np.column_stack([v.margin(x) for v, x in zip(self.views, (content, metadata))])
        return 1 / (1 + np.exp(-np.clip(self.joined.margin(margins), -30, 30)))


def _matrix(rows: pa.Table, view: str) -> np.ndarray:
    return rows[view].combine_chunks().flatten().to_numpy().reshape(len(rows), -1 if len(rows) else 0).astype(float)


def _surest(views: DataFrame, known: DataFrame, models: tuple[Linear, Linear], good: float,
            share: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each classifier, rows of its view with the labels that the other is surest of.

    The cuts are taken over all documents without a label, at the ``share`` of them that gets
    labels in the proportion ``good``. Equal margins, common among metadata, are split by chance,
    and a classifier that hardly tells documents apart labels none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                split = batch.column(2).to_numpy() * 4096 % 1 * 1e-6
                margins = [m.margin(np.stack(x.to_numpy(zero_copy_only=False)).astype(float)) + split
                           for m, x in zip(models, batch.columns[3:])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, margins)],
                                                 ["doc_id", "row", "draw", *VIEWS])

    free = materialize(views.select("doc_id", "row", "draw", *VIEWS).mapInArrow(
        run, "doc_id bigint, row bigint, draw double, content double, metadata double").join(
            known, "doc_id", "left_anti"), "quality-margins")
    n, *cuts = free.agg(F.count("*"), *[F.percentile_approx(v, [share * (1 - good), 1 - share * good], 10000).alias(v)
                                        for v in VIEWS]).first()
    if not n:
        return []
    base = float(np.log(good / (1 - good)))
    given = [F.when(F.col(v) <= min(low, base - SURE), 0).when(F.col(v) >= max(high, base + SURE), 1).alias(f"by_{v}")
             for v, (low, high) in zip(VIEWS, cuts)]
    # TAUGHT bounds this sample for each teacher, whatever the number of documents.
    picked = free.where(F.col("draw") < TAUGHT / max(TAUGHT, share * n)).select("row", *given).where(
        "by_content is not null or by_metadata is not null")
    rows = views.join(F.broadcast(picked), "row").select("row", *VIEWS, "by_metadata", "by_content").toArrow().sort_by("row")
    taught = [rows.filter(rows[teacher].is_valid()) for teacher in ("by_metadata", "by_content")]
    return [(_matrix(t, v), t[teacher].to_numpy()) for t, v, teacher in zip(taught, VIEWS, ("by_metadata", "by_content"))]


def co_train(views: DataFrame, known: DataFrame, labelled: pa.Table, rounds: int = 4,
             share: float = 0.03) -> QualityModel:
    """Fit both views on ``labelled`` rows (content, metadata, quality) and on what they teach each other.

    A fifth of the labelled rows is kept for calibration. In every round each view labels the
    documents without a label in ``known`` that it is surest of: ``share`` of all, then twice, and so on.
    """
    labels = labelled["quality"].to_numpy()
    if len(np.unique(labels)) < 2:
        return QualityModel()
    x = [_matrix(labelled, view) for view in VIEWS]
    aside = np.arange(len(labels)) % 5 == 0
    learned = ~aside
    if len(np.unique(labels[aside])) < 2 or len(np.unique(labels[learned])) < 2:
        aside = learned = np.ones(len(labels), bool)  # too few labels to keep some apart

    def fit(taught: list[tuple[np.ndarray, np.ndarray]]) -> tuple[Linear, ...]:
        more = taught or [(v[:0], labels[:0]) for v in x]
        return tuple(Linear.fit(np.vstack([v[learned], extra.reshape(-1, v.shape[1])]), np.concatenate([labels[learned], given]), alike)
                     for v, (extra, given), alike in zip(x, more, (WORDS, 0)))

    models = fit([])
    for n in range(1, rounds + 1):
        models = fit(_surest(views, known, models, float(labels[learned].mean()), n * share))
    margins = np.column_stack([m.margin(v[aside]) for m, v in zip(models, x)])
    return QualityModel(models, Linear.fit(margins, labels[aside]))


def _views(docs: DataFrame) -> DataFrame:
    """Both views of every document, as single-precision arrays, with a row number and a fixed random draw."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, draw, text, source, lang, size = batch.columns
            kind = pa.list_(pa.float32())
            yield pa.RecordBatch.from_arrays(
                [ids, draw, pa.array([content_view(t.as_py()) for t in text], kind),
                 pa.array([metadata_view(*row) for row in zip(*(c.to_pylist() for c in (source, lang, size)))], kind)],
                ["doc_id", "draw", *VIEWS])

    draw = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)).alias("draw")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), draw, "text", "source", "lang", "n_chars").mapInArrow(
        run, "doc_id bigint, draw double, content array<float>, metadata array<float>").withColumn(
            "row", F.monotonically_increasing_id())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document of ``docs``.

    ``docs`` has doc_id, text, source, lang and n_chars; ``labels`` has doc_id and quality
    (0/1) of some of them. Null texts count as empty, null metadata as a category of its own.
    If a label value is missing, every document scores 0.5. Classifiers are fitted on bounded
    samples of labelled rows; what they teach each other is chosen among all documents, and
    scoring covers every row.
    """
    views = materialize(_views(docs), "quality-views")
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("quality")
                          ).where("quality in (0, 1)")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < LABELLED / max(LABELLED, known.count()))
    rows = views.join(F.broadcast(sample), "doc_id").select("row", *VIEWS, "quality").toArrow().sort_by("row")
    model = co_train(views, known, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                content, metadata = (np.stack(c.to_numpy(zero_copy_only=False)).astype(float) for c in batch.columns[1:])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(content, metadata))],
                                                 ["doc_id", "score"])

    return views.select("doc_id", *VIEWS).mapInArrow(run, "doc_id bigint, score double")
