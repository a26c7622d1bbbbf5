"""Benchmark decontamination: test phrases searched in an FM-index of each training shard.

A shard is a batch of documents. Words that no test item uses can't be part of a phrase, so a
shard's index holds only runs of test words that are long enough for one. All phrases are then
searched backwards at once, located, and merged into spans to remove. No text is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlytics.llm.fm_index import FmIndex

#: Test text sent to all tasks at once; larger benchmarks are searched in several passes.
BLOCK_BYTES = 16 << 20
#: Text indexed at once.
SHARD_BYTES = 8 << 20

# ASCII letters in lower case and digits stay, other ASCII separates words, the rest stays.
_WORD_BYTES = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() and c < 128 else 32 for c in range(128)
                    ) + bytes(range(128, 256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class Phrases:
    """Windows of ``window`` words from test items, as word numbers; short items stay whole."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for name, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words(text)]
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                found[tuple(numbers[i:i + window])].update([name] if name is not None else [])
        by_length = defaultdict(list)
        for phrase, names in found.items():
            by_length[len(phrase)].append((phrase, sorted(names)))
        self.tables = [(np.array([p for p, _ in rows], np.int64), [names for _, names in rows])
                       for rows in by_length.values()]
        self.shortest = min(by_length, default=0)

    def matches(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, list[str]]]:
        """(text, first word, end word, items) of every occurrence in a shard of split texts."""
        if not self.tables:
            return
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        # 0 is a word of no test item, or the end of a text.
        numbers = np.fromiter(map(self.vocabulary.get, chain.from_iterable(chain(t, [b""]) for t in texts),
                                  repeat(0)), np.int64, starts[-1])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers > 0, [0]]).astype(np.int8)))
        runs = edges.reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= self.shortest]
        if not len(runs):
            return
        keep = np.zeros(len(numbers) + 1, np.int8)
        keep[runs[:, 0]] += 1
        keep[runs[:, 1] + 1] -= 1  # with the 0 that ends the run
        places = np.flatnonzero(np.cumsum(keep[:-1]) > 0)
        index = FmIndex(np.maximum(numbers[places], 1))
        for phrases, names in self.tables:
            low, high = index.search(phrases)
            hit = np.flatnonzero(high > low)
            count = high[hit] - low[hit]
            rows = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = places[index.locate(rows)]
            text = np.searchsorted(starts, at, "right") - 1
            for t, first, which in zip(text, at - starts[text], np.repeat(hit, count)):
                yield int(t), int(first), int(first) + phrases.shape[1], names[which]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``SHARD_BYTES`` of text; one longer document is a shard of its own."""
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")], np.int64)
    shard = np.cumsum(sizes) // SHARD_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


_FOUND = "doc_id bigint, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"


def _search(docs: DataFrame, phrases: Phrases, keep_text: bool) -> DataFrame:
    """Add one block's spans and items to those that ``docs`` has; ``carried`` stays as it is."""
    kept = [name for name in ("text", "carried") if name in docs.columns and (keep_text or name != "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(map(_shards, batches)):
            texts = [words(t) for t in shard.column("text").to_pylist()]
            spans = [[(s["start"], s["end"]) for s in old] for old in shard.column("spans").to_pylist()]
            items = [set(old) for old in shard.column("items").to_pylist()]
            for text, start, end, names in phrases.matches(texts):
                spans[text].append((start, end))
                items[text].update(names)
            out = [shard.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                   pa.array([[{"start": a, "end": b} for a, b in merge_spans(s)] for s in spans],
                            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                   pa.array(map(sorted, items), pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*out, *map(shard.column, kept)],
                                             ["doc_id", "n_words", "spans", "items", *kept])

    return docs.mapInArrow(run, StructType([*StructType.fromDDL(_FOUND).fields, *[docs.schema[name] for name in kept]]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat ``benchmark`` (item_id, text) items.

    Returns one row per document: doc_id, n_words, spans (word offsets of merged occurrences,
    end exclusive) and items (sorted ids of the items found). An occurrence is any ``window``
    consecutive words of an item, or all words of a shorter item. Null and empty texts have no
    words and match nothing; items without an id still mark words. Empty tables are allowed on
    both sides. Benchmarks beyond ``BLOCK_BYTES`` of text are searched block by block.
    """
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(0).alias("n_words"),
                        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"), F.col("text").cast("binary"),
                        *([F.struct(*carry).alias("carried")] if carry else []))
    for i in range(blocks):
        items = [tuple(row) for row in tests.where(block == i).collect()]
        found = _search(found, Phrases(items, window), keep_text=i + 1 < blocks)
    return found


def words_hit() -> Column:
    """Words inside the spans that ``find_contamination`` returns."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` is a repeated test word."""
    return (words_hit() > 0) & (words_hit() * share >= F.col("n_words"))
