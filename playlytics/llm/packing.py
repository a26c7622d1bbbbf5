"""Packing documents into training sequences by best-fit decreasing.

Documents of equal length are interchangeable, so packing needs only the number of pieces of
each length. It runs on those few counts, however many documents there are: lengths from long
to short, each into the open sequence with the least room that still holds it, which a segment
tree over the room left finds in logarithmic time. The outcome is a short list of runs, from
which every piece works out its own place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.storage import materialize
from playlytics.llm.vocabulary import load_byte_bpe

_PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, part int, place bigint"
_RUNS = "length int, first bigint, n bigint, each int, sequence bigint, room int"


class OpenSequences:
    """Open sequences by the room left in them, with a segment tree to find the tightest."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._open = [False] * (2 * self._leaves)
        self._ranges: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int) -> None:
        node = self._leaves + room
        self._open[node] = bool(self._ranges.get(room))
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]

    def add(self, room: int, first: int, n: int) -> None:
        """``n`` sequences numbered from ``first`` have this much room."""
        if n > 0 and room > 0:
            self._ranges.setdefault(room, []).append((first, n))
            self._mark(room)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (room, first, n) of sequences with the least room for ``length``."""
        node = self._leaves + length
        while not self._open[node]:
            while node & 1:  # a right child has nothing more to its right below the same parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._leaves
        first, n = self._ranges[room].pop()
        self._mark(room)
        return room, first, n


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts`` (pieces per length, 1 to ``size``) into sequences of ``size``.

    Returns runs (length, first, n, each, sequence, room): of the pieces of this length, those
    ranked from ``first`` on fill ``n`` places, ``each`` per sequence from ``sequence`` on, in
    the last ``room`` tokens. The outcome is that of packing the pieces one by one.
    """
    runs, sequences, opened = [], OpenSequences(size), 0
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            # A sequence stays the tightest until it can take no more pieces of this length.
            room, first, n = sequences.take_tightest(length) or (size, opened, -(-left // (size // length)))
            opened = max(opened, first + n)
            each = room // length
            placed = min(left, n * each)
            full, rest = divmod(placed, each)
            runs.append((length, done, placed, each, first, room))
            sequences.add(room - each * length, first, full)
            if rest:
                sequences.add(room - rest * length, first + full, 1)
            used = full + (rest > 0)
            sequences.add(room, first + used, n - used)
            done, left = done + placed, left - placed
    return runs


def cut_documents(docs: DataFrame, vocabulary: str, end: int, size: int) -> DataFrame:
    """Pieces of at most ``size`` ids of every document, each ended by the id ``end``.

    ``ids`` holds little-endian unsigned 32-bit ids. Only longer documents are cut, and only
    the first piece of one may then be shorter. ``part`` and ``place`` number the pieces of
    each length within their task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part = load_byte_bpe(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = text.as_py() or b""
                ids = np.append(bpe.encode(raw.decode("utf-8", "replace"), special=True), end).astype("<u4")
                start, stop = 0, (len(ids) - 1) % size + 1
                for piece in range(-(-len(ids) // size)):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, ids[start:stop].tobytes(), part, int(seen[length])))
                    seen[length] += 1
                    start, stop = stop, stop + size
            columns = zip(*rows) if rows else [[]] * 7
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary")).mapInArrow(
        run, _PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, end: int = 2, size: int = 1024) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    One row per piece: doc_id, piece, start, length, ids, sequence_id and offset, its place in
    the sequence. ``vocabulary`` is the path of a byte-level BPE file; special tokens written
    in a text count as such. Null and empty texts are just the ``end`` id. Every row is a
    document of its own, also where ids are null or repeated; no documents give no pieces.
    """
    pieces = materialize(cut_documents(docs, vocabulary, end, size), "packing-pieces")
    tally = materialize(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "packing-tally")
    counts = {row["length"]: row["n"] for row in tally.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # Runs depend on the lengths that occur, not on the number of documents, so they stay small.
    runs = docs.sparkSession.createDataFrame(best_fit(counts, size), _RUNS)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tally = tally.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(materialize(tally, "packing-ranks"), ["part", "length"]).withColumn(
        "rank", F.col("before") + F.col("place"))
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n"))
    placed = ranked.join(F.broadcast(runs.withColumnRenamed("length", "_length")),
                         (F.col("length") == F.col("_length")) & inside)
    at = F.col("rank") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids",
        (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.lit(size) - F.col("room") + F.pmod(at, F.col("each")) * F.col("length")).cast("bigint").alias("offset"))


def join_sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and ids of every sequence, from the pieces that ``pack_documents`` returns."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda all, piece: F.concat(all, piece["ids"])).alias("ids"))
