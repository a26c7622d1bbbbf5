"""Toxicity by a subsequence string kernel, with Nyström landmarks and a support vector machine.

Two words are alike if they share subsequences of three letters, the more so the fewer
characters lie between them. So an insult stays near itself with letters added, stretched or
split by signs. The kernel's features are few enough to list (triples of letter classes), so
the machine trained on kernel values to the landmarks collapses into one table of weights per
triple, and scoring a text takes a few array operations instead of a kernel value per word and
landmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.characters import PIECE_CHARS, letter_pieces
from playlytics.llm.storage import materialize

#: Letter classes: 0 between words, a to z, and the other letters by their code's remainder.
CLASSES = 64
#: Characters that may lie between two letters of a subsequence, and the price of each.
MAX_GAP, DECAY = 2, 0.5
#: Labelled documents of each label that are learned from, on average.
SAMPLE_PER_LABEL = 4000
#: Words that stand for each side as landmarks, and clean words that serve as examples.
LANDMARKS, CLEAN_WORDS = 1000, 5000
#: Features of the kernel that are held as a matrix at once.
FEATURE_BLOCK = 4096
#: The share of chance words that is let through among the toxic ones.
CHANCE_SHARE = 0.1
#: Margin from which a word counts as toxic in a text, where clean words are many.
CLEAR_MARGIN = 0.3
_GAPS = [(a, b) for a in range(1, MAX_GAP + 2) for b in range(1, MAX_GAP + 2)]


def _classes(text: str) -> np.ndarray:
    """Letter classes of the words in ``text``, one 0 or more between words.

    Signs and digits within a word are left out, so an insult split by them is whole again.
    """
    codes = next(letter_pieces(text))
    raw = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = codes[(codes > 0) | (raw == 32) | ((raw >= 9) & (raw <= 13))]
    latin = (codes >= 97) & (codes <= 122)
    return np.where(latin, codes - 96, np.where(codes > 0, 27 + codes % (CLASSES - 27), 0)).astype(np.int64)


def _triples(classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """First positions, triples and weight, for each way to leave gaps within a word."""
    word = np.cumsum(classes == 0)
    for first, second in _GAPS:
        span = first + second
        at = np.flatnonzero((classes[:-span] > 0) & (word[:-span] == word[span:]))
        triples = (classes[at] * CLASSES + classes[at + first]) * CLASSES + classes[at + span]
        yield at, triples, DECAY ** (span - 2)


def _length_norm(letters: np.ndarray) -> np.ndarray:
    """The kernel's norm of a word of so many different letters."""
    total = sum(np.maximum(letters - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in _GAPS)
    return np.sqrt(np.maximum(total, 1.0))


def word_features(word: str) -> dict[int, float]:
    """The kernel's features of one word, of about unit length."""
    classes = _classes(word)
    found: dict[int, float] = {}
    for _, triples, weight in _triples(classes):
        for t in triples.tolist():
            found[t] = found.get(t, 0.0) + weight
    norm = float(_length_norm(np.array((classes > 0).sum())))
    return {t: v / norm for t, v in found.items()}


class _Words:
    """Kernel features of a list of words, as triples of (word, feature, value)."""

    def __init__(self, words: list[str]):
        found = [(i, t, v) for i, word in enumerate(words) for t, v in word_features(word).items()]
        self.n = len(words)
        self.word, self.feature, self.value = (np.array(c, kind) for c, kind in zip(
            zip(*found) if found else ((), (), ()), (np.int64, np.int64, np.float32)))

    def block(self, features: np.ndarray) -> np.ndarray:
        """A matrix of the words by some of the features, which are sorted."""
        at = np.minimum(np.searchsorted(features, self.feature), len(features) - 1)
        held = features[at] == self.feature
        out = np.zeros((self.n, len(features)), np.float32)
        out[self.word[held], at[held]] = self.value[held]
        return out


def fit_words(toxic: dict[str, float], clean: list[str], landmarks: int = LANDMARKS,
              penalty: float = 1e-5, steps: int = 800) -> tuple[np.ndarray, float]:
    """Weights per triple and a bias that part ``toxic`` words (with weights) from ``clean`` ones.

    Words are mapped to their kernel values with the landmarks, whitened (Nyström), and a
    linear machine with squared hinge loss is fitted, both sides weighing the same.
    """
    marks = _Words(list(toxic)[:landmarks] + clean[:landmarks])
    words = _Words([*toxic, *clean])
    # Kernel values add up over blocks of features, which bounds memory.
    features = np.unique(marks.feature)
    blocks = np.array_split(features, -(-len(features) // FEATURE_BLOCK))
    kernel, values_with_marks = np.zeros((marks.n, marks.n)), np.zeros((words.n, marks.n))
    for block in blocks:
        base = marks.block(block)
        kernel += base @ base.T
        values_with_marks += words.block(block) @ base.T
    values, vectors = np.linalg.eigh(kernel)
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    x = np.hstack([values_with_marks @ whiten, np.ones((words.n, 1))])
    weights = np.array(list(toxic.values()))
    share = np.concatenate([0.5 * weights / weights.sum(), np.full(len(clean), 0.5 / len(clean))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        short = np.maximum(0, 1 - y * (x @ w)) * share * y
        speed = 0.9 * speed + 2 * short @ x - penalty * w
        w = w + 0.2 * speed
    table = np.zeros(CLASSES ** 3, np.float32)
    for block in blocks:
        table[block] = marks.block(block).T @ (whiten @ w[:-1])
    return table, float(w[-1])


@dataclass
class ToxicityModel:
    """Weights per triple for words, and a logistic layer that sums up a document."""

    table: np.ndarray
    bias: float
    layer: np.ndarray | None = None

    def summary(self, text: str | None) -> np.ndarray:
        """What the words' margins say of a text: the clearest, and how many and dense they are."""
        words, hits, best = 0, 0, -2.0
        text = text or ""
        for start in range(0, len(text), PIECE_CHARS):
            classes = _classes(text[start:start + PIECE_CHARS])
            starts = np.flatnonzero(np.diff(np.concatenate([[0], classes > 0]).astype(np.int8)) == 1)
            if not len(starts):
                continue
            sums = np.zeros(len(classes))
            for at, triples, price in _triples(classes):
                sums[at] += self.table[triples] * price
            letters = np.add.reduceat(classes > 0, starts, dtype=np.int64)
            margins = np.add.reduceat(sums, starts) / _length_norm(letters) + self.bias
            words += len(starts)
            hits += int((margins > CLEAR_MARGIN).sum())
            best = max(best, float(margins.max()))
        return np.array([1.0, min(best, 1.5), np.log1p(hits), np.log1p(1000 * hits / max(words, 1)), float(hits > 0)])

    def score(self, text: str | None) -> float:
        margin = float(self.summary(text) @ self.layer) if self.layer is not None else -20.0
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _fit_layer(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (labels - p) / len(rows) - penalty * w
        curve = (rows.T * (p * (1 - p))) @ rows / len(rows) + penalty * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return w


def _chance(seen: int, expected: float) -> float:
    """How likely a word that is expected so often stands in at least ``seen`` texts (Poisson)."""
    terms = [expected ** k / math.factorial(k) for k in range(min(seen, 150))]
    return max(0.0, 1 - math.exp(-expected) * sum(terms)) if expected < 100 else 0.0


def _telling(counts: dict[str, tuple[int, float]], total: int) -> dict[str, float]:
    """Words seen too often for chance, clearest first, with how far they exceed it.

    ``counts`` has how often each word is seen and expected, out of ``total`` words. The cut is
    set by Benjamini and Hochberg's rule, so words let in by chance stay a small share whether
    there are ten toxic words or thousands.
    """
    chances = sorted(_chance(*c) for c in counts.values())
    cut = max((p for i, p in enumerate(chances, 1) if p * total <= i * CHANCE_SHARE), default=-1.0)
    excess = {w: (seen - usual) / math.sqrt(usual + 1) for w, (seen, usual) in counts.items() if _chance(seen, usual) <= cut}
    return dict(sorted(excess.items(), key=lambda item: (-item[1], item[0])))


def sample_labels(labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> tuple[DataFrame, dict[int, float]]:
    """About ``per_label`` rows of each label of ``labels`` (doc_id, toxic), and the share kept of each.

    Rows are chosen by id, so this can be done before texts are joined.
    """
    labels = labels.withColumn("toxic", F.col("toxic").cast("int")).where("toxic in (0, 1)")
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    kept = {label: min(1.0, per_label / size) for label, size in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, kept.get(1, 1.0)).otherwise(kept.get(0, 1.0))
    return labels.where(draw < share), kept


def train(docs: DataFrame, kept: dict[int, float] | None = None) -> ToxicityModel:
    """Fit a model to ``docs`` (doc_id, text, toxic 0/1).

    If ``docs`` are already a sample, ``kept`` is the share that ``sample_labels`` kept of each
    label; otherwise they are sampled here. Scores are chances among all labelled documents.

    Words that stand far more often in toxic than in clean texts are the toxic examples; the
    clean ones are the words most used in clean texts and others at random. Three quarters of a
    bounded sample give the words, the rest fits the layer over whole texts, so that it sees how
    words unseen in training behave. Null labels are left out. If either label is missing, every text scores
    as clean.
    """
    sample = docs.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    if kept is None:
        sample, kept = sample_labels(sample)
    model = ToxicityModel(np.zeros(CLASSES ** 3, np.float32), -1.0)
    if len(kept) < 2:
        return model
    aside = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0

    # Copies count once, or all their words would seem toxic. Near copies share the least hash of
    # their words under three seeds, which other texts hardly ever do.
    listed = F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))
    least = [F.array_min(F.transform("words", lambda w, i=i: F.xxhash64(w, F.lit(i)))).alias(f"least{i}") for i in range(3)]
    texts = sample.where(~aside).select("toxic", listed.alias("words")).select("*", *least).dropDuplicates(
        ["toxic", "least0", "least1", "least2"])
    texts = materialize(texts.select("toxic", "words"), "toxicity-texts")
    words = materialize(texts.select("toxic", F.explode("words").alias("word")).where(F.length("word") >= 3).groupBy(
        "word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), "toxicity-words")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return model
    expected = (F.col("good") + 0.5) * sizes[1] / sizes[0]
    # The sample's size bounds the words that stand in several of its toxic texts.
    often = words.where((F.col("bad") >= 2) & (F.col("bad") > 4 * expected)).select(
        "word", "bad", expected.alias("expected")).collect()
    toxic = _telling({r["word"]: (r["bad"], r["expected"]) for r in often}, words.count())
    clean = words.where(F.col("bad") <= 2 * expected)
    usual = clean.orderBy(F.desc("good"), "word").limit(CLEAN_WORDS // 4).collect()
    others = clean.orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS - len(usual)).collect()
    if not toxic or not usual:
        return model
    model.table, model.bias = fit_words(toxic, list(dict.fromkeys(r["word"] for r in usual + others)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.summary(text.as_py()).tolist() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)],
                                             ["summary", "toxic"])

    rows = sorted(tuple(r) for r in sample.where(aside).select("text", "toxic").mapInArrow(
        run, "summary array<double>, toxic int").collect())
    if len({r[1] for r in rows}) == 2:
        # Clean rows are drawn more thinly than toxic ones where they are many; weigh them back.
        model.layer = _fit_layer(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float))
        model.layer[0] += np.log(kept[0] / kept[1])
    return model


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document of ``docs`` (doc_id, text); null is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(text.as_py()) for text in batch.column(1)], pa.float64())],
                ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, score double")
