"""Aligning two tokenizers over a corpus: which tokens of one cover which of the other.

Both tokenizers cut the same bytes. Where both end a token, a group ends; tokens of a group
whose bytes overlap are linked. Most groups are one token on either side with the same bytes.
A table made beforehand names that partner for every id of the first vocabulary, so these
links are counted in one vector per task, and only the others are counted as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.storage import materialize
from playlytics.llm.vocabulary import load_byte_bpe

#: The most pairs whose counts are sent to every task; rarer pairs are looked up by a join.
COMMON_PAIRS = 1 << 20

_FACTS = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
          "pairs array<bigint>, times array<int>")


class PieceModel:
    """A sentencepiece vocabulary and the bytes of its ids."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]
        self.lengths = np.array([len(t) for t in self.tokens])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.int64)


@cache
def _load_pieces(path: str) -> PieceModel:
    return PieceModel(path)


@cache
def same_bytes(bpe_path: str, pieces_path: str) -> np.ndarray:
    """For every id of the first vocabulary, the id of the second with the same bytes, or -1."""
    ids = {token: i for i, token in reversed(list(enumerate(_load_pieces(pieces_path).tokens)))}
    return np.array([ids.get(token, -1) for token in load_byte_bpe(bpe_path).tokens], np.int64)


@cache
def _digits(most: int) -> np.ndarray:
    """The decimal digits of the numbers up to ``most``, one row each, padded with zero bytes."""
    return np.array([str(i) for i in range(most + 1)], "S").view(np.uint8).reshape(most + 1, -1)


@dataclass
class Alignment:
    """Ids of both tokenizers for one text, and the group that each id belongs to."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    links: np.ndarray  # per link, the first id times 2**32 plus the second

    def digest(self, most: int) -> str:
        """SHA-256 of the groups as ``a1,a2|b1;a3|b2,b3``; empty without tokens.

        ``most`` is the greatest id of either vocabulary.
        """
        if not len(self.a):
            return ""
        # Before a token stand those of its own side, and those of the other side's earlier groups.
        groups = int(self.a_group[-1]) + 1
        ends_a, ends_b = (np.cumsum(np.bincount(g, minlength=groups)) for g in (self.a_group, self.b_group))
        at_a = np.arange(len(self.a)) + np.append(0, ends_b)[self.a_group]
        at_b = np.arange(len(self.b)) + ends_a[self.b_group]
        digits = _digits(most)
        text = np.empty((len(self.a) + len(self.b), digits.shape[1] + 1), np.uint8)
        text[at_a, :-1], text[at_b, :-1] = digits[self.a], digits[self.b]
        text[:, -1] = ord(",")
        text[at_a[ends_a - 1], -1], text[at_b[ends_b - 1], -1] = ord("|"), ord(";")
        return sha256(text[text > 0][:-1].tobytes()).hexdigest()


def align(raw: bytes | None, bpe_path: str, pieces_path: str) -> Alignment:
    """Align both tokenizers on a UTF-8 text, with a space before it.

    Null and empty texts, and those that either tokenizer changes (or that are no UTF-8), have
    no tokens.
    """
    none = np.zeros(0, np.int64)
    empty = Alignment(none, none, none, none, none)
    if not raw:
        return empty
    text, whole = raw.decode("utf-8", "replace"), b" " + raw
    bpe, pieces = load_byte_bpe(bpe_path), _load_pieces(pieces_path)
    a, b = bpe.encode(" " + text).astype(np.int64), pieces.encode(text)
    ends_a, ends_b = np.cumsum(bpe.lengths[a]), np.cumsum(pieces.lengths[b])
    # Byte-level tokens always add up to the text they encode.
    if text.encode() != raw or b"".join([pieces.tokens[i] for i in b.tolist()]) != whole:
        return empty
    is_end_a, is_end_b = np.zeros((2, len(whole) + 1), bool)
    is_end_a[ends_a], is_end_b[ends_b] = True, True
    group = np.cumsum(is_end_a & is_end_b)
    # Between two neighbouring ends of either tokenizer lies exactly one link.
    cuts = np.flatnonzero(is_end_a | is_end_b)
    at_a, at_b = (np.cumsum(e)[cuts] - e[cuts] for e in (is_end_a, is_end_b))
    return Alignment(a, b, group[ends_a - 1], group[ends_b - 1], (a[at_a] << 32) | b[at_b])


def align_documents(docs: DataFrame, bpe_path: str, pieces_path: str) -> DataFrame:
    """One stored row per document: sizes, digest, and its distinct links with their number.

    ``pairs`` holds the first id times 2**32 plus the second. ``row`` numbers the rows, as ids
    may be null or repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(len(load_byte_bpe(bpe_path).tokens), len(_load_pieces(pieces_path).tokens)) - 1
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2)):
                found = align(text.as_py(), bpe_path, pieces_path)
                pairs, times = np.unique(found.links, return_counts=True)
                groups = int(found.a_group[-1]) + 1 if len(found.a) else 0
                rows.append((row, doc_id, len(found.a), len(found.b), groups, len(found.links), found.digest(most),
                             pairs, times.astype(np.int32)))
            kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [f.split()[0] for f in _FACTS.split(", ")])

    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.col("text").cast("binary"))
    return materialize(docs.mapInArrow(run, _FACTS), "alignment-documents")


def count_pairs(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """pair and n: how many documents link the pair, for every pair that occurs.

    Links to the partner with the same bytes add up in a vector as long as the vocabulary,
    which leaves a task once; other pairs leave it as counts per batch of documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(same), np.int64)
        for batch in batches:
            pairs = batch.column(0).flatten().to_numpy()
            regular = same[pairs >> 32] == (pairs & 0xFFFFFFFF)
            vector += np.bincount(pairs[regular] >> 32, minlength=len(same))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in np.unique(pairs[~regular], return_counts=True)], ["pair", "n"])
        ids = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array((ids << 32) | same[ids]), pa.array(vector[ids])], ["pair", "n"])

    counted = aligned.select("pairs").mapInArrow(run, "pair bigint, n bigint")
    return materialize(counted.groupBy("pair").agg(F.sum("n").alias("n")), "alignment-pairs")


def _common_pairs(counts: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """A count from which on at most ``most`` pairs lie, and these pairs in order with their counts."""
    sizes = {r["bits"]: r["pairs"] for r in counts.groupBy(F.length(F.bin("n")).alias("bits")).agg(
        F.count("*").alias("pairs")).collect()}
    bits = max(sizes, default=0) + 1
    while bits > 0 and sum(n for b, n in sizes.items() if b >= bits - 1) <= most:
        bits -= 1
    least = 1 << max(0, bits - 1)
    common = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    return least, common["pair"].to_numpy(), common["n"].to_numpy()


def align_tokenizers(docs: DataFrame, bpe_path: str, pieces_path: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How well two tokenizers agree on each document of ``docs`` (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256, and over the document's links:
    n_best, those to the partner that the first id has in most documents (ties included), and
    count_sum, the number of documents that hold each linked pair, added up. Counts cover the
    whole corpus. Those of the most common pairs, a bounded number, go to every task; the
    others are joined, and as they are rare no key of that join is hot. Texts without tokens
    have zeros and an empty digest; an empty table gives an empty result.
    """
    aligned = align_documents(docs, bpe_path, pieces_path)
    counts = count_pairs(aligned, same_bytes(bpe_path, pieces_path))
    least, pairs, totals = _common_pairs(counts, common_pairs)
    # One number per id of the first vocabulary.
    first = F.shiftrightunsigned("pair", 32).cast("int")
    tops = counts.groupBy(first.alias("id")).agg(F.max("n").alias("n")).toArrow()
    top = np.zeros(len(load_byte_bpe(bpe_path).tokens), np.int64)
    top[tops["id"].to_numpy()] = tops["n"].to_numpy()

    def known(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(pairs, linked), max(0, len(pairs) - 1))
        common = pairs[at] == linked if len(pairs) else np.zeros(len(linked), bool)
        return common, totals[at] if len(pairs) else np.zeros(len(linked), np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            owner = batch.column(1).value_parent_indices().to_numpy()
            common, n = known(linked)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], owner[common], (times * (n == top[linked >> 32]))[common])
            np.add.at(sums[1], owner[common], (times * n)[common])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            rest = ~known(linked)[0]
            rows = batch.column(0).to_numpy()[batch.column(1).value_parent_indices().to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(x[rest]) for x in (rows, linked, times, top[linked >> 32])],
                                             ["row", "pair", "times", "top"])

    listed = aligned.select("row", "pairs", "times")
    looked_up = listed.mapInArrow(rare, "row bigint, pair bigint, times int, top bigint").join(
        counts.where(F.col("n") < least), "pair").select("row", F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0).cast(
            "bigint").alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    scores = listed.mapInArrow(score, "row bigint, n_best bigint, count_sum bigint").unionByName(looked_up).groupBy(
        "row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(materialize(scores, "alignment-scores"), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
