"""A Katz backoff bigram model over a whole corpus, held in tables partitioned by key.

Bigram counts up to five are discounted by Good-Turing estimates. The mass this frees after a
word goes to the words never seen after it, in proportion to their add-one unigram
probability, with a backoff weight that makes every word's successors sum to one exactly.

A row per word pair would take many times the room of the texts. So documents travel in blocks
of about a million tokens: a block sends each distinct word and pair once, as sorted and packed
keys, to the partition that counts them, and gets the counts back in the same order. A word
that fills a third of the corpus is still one key per block. Keys are 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.storage import bucketed, materialize

#: Counts up to this are discounted by Good-Turing estimates.
LAST_DISCOUNTED = 5
#: What larger counts give up, so that every word leaves some mass for new successors.
LEAST_DISCOUNT = 0.1
#: Tokens from which a block is full. A task holds about one block in memory.
BLOCK_TOKENS = 1 << 20
#: Mixes the hashes of two words into that of their pair.
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Packed arrays that a block sends to, or gets from, one partition of a table.
_PARCEL = "block bigint, kind int, bucket int, parts array<binary>"
_WORDS, _PAIRS, _RESULTS = 0, 1, 2
#: Stands for a missing doc_id while ids travel as plain numbers.
_NO_ID = -(1 << 63)


def _pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Eight-byte numbers, compressed byte plane by byte plane; ascending ones as differences."""
    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    return zlib.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes, kind: type = np.int64, ascending: bool = False) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8)
    values = np.ascontiguousarray(planes.reshape(8, len(planes) // 8).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ascending else values


def _parcels(rows: list[tuple]) -> pa.RecordBatch:
    block, kind, bucket, parts = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(block, pa.int64()), pa.array(kind, pa.int32()), pa.array(bucket, pa.int32()),
         pa.array(parts, pa.list_(pa.binary()))], ["block", "kind", "bucket", "parts"])


def _split(keys: np.ndarray, buckets: int) -> list[slice]:
    """Where each bucket's keys lie among ascending ``keys``; buckets are equal ranges of hashes."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _blocks(docs: DataFrame, learned: Column) -> DataFrame:
    """Documents in blocks: ids, whether to learn from each, word hashes, and tokens.

    Tokens are positions among the block's words. Position 0 ends every text, and so stands
    before the first word of the next one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            words = np.fromiter(map(xxhash.xxh64_intdigest, named), np.uint64, len(named))
            parts = [np.array(ids, np.int64), np.array(learn, np.int64), words, np.concatenate(tokens)]
            return pa.RecordBatch.from_arrays([pa.array([[_pack(p) for p in parts]], pa.list_(pa.binary()))], ["texts"])

        def start() -> tuple:
            named = defaultdict(lambda: len(named), {b"": 0})
            return named, [], [], [], 0

        named, ids, learn, tokens, size = start()
        for batch in batches:
            for doc, text, flag in zip(*batch.columns):
                words = (text.as_py() or b"").lower().split()  # on bytes, both know ASCII only
                words.append(b"")
                tokens.append(np.fromiter(map(named.__getitem__, words), np.int64, len(words)))
                ids.append(doc.as_py())
                learn.append(bool(flag.as_py()))
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield block()
                    named, ids, learn, tokens, size = start()
        if ids:
            yield block()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)), F.col("text").cast("binary"), learned).mapInArrow(
        run, "texts array<binary>")
    return rows.select(F.monotonically_increasing_id().alias("block"), "texts")


class _Block:
    """A block's texts with its distinct words and pairs, each in the order of their keys."""

    def __init__(self, texts: list[bytes]):
        self.docs, learn, self.words, self.tokens = (
            _unpack(part, kind) for part, kind in zip(texts, (np.int64, np.int64, np.uint64, np.int64)))
        ends = self.tokens == 0
        self.doc = np.cumsum(ends) - ends
        before = np.concatenate([[0], self.tokens[:-1]])
        codes, self.pair = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.before, self.after = codes // len(self.words), codes % len(self.words)
        pairs = self.words[self.before] * _PAIR + self.words[self.after]
        learned = learn[self.doc].astype(float)
        self.tables = []
        for keys, position in ((self.words, self.tokens), (pairs, self.pair)):
            order = np.argsort(keys, kind="stable")
            counts = np.bincount(position, learned, len(keys)).astype(np.int64)
            self.tables.append((keys[order], counts[order], order))

    def answered(self, kind: int, answers: list) -> np.ndarray:
        """What the partitions of a table said of each key, in the block's own order."""
        order = self.tables[kind][2]
        out = np.zeros(len(order), np.int64)
        parts = [_unpack(a["parts"][0]) for a in sorted(answers, key=lambda a: a["bucket"]) if a["kind"] == kind]
        out[order] = np.concatenate(parts)
        return out


def _count_keys(group: pa.Table) -> pa.Table:
    """Total count of every key in a partition, for each block that asked.

    One block per key gets the total with a minus sign: it is the one to speak for the key in
    later sums. The first row also carries how many keys have each low count, how many there
    are, and the sum of all counts.
    """
    rows = group.to_pylist()
    keys = [_unpack(r["parts"][0], np.uint64, True) for r in rows]
    _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(place, np.concatenate([_unpack(r["parts"][1]) for r in rows]), len(first)).astype(np.int64)
    known = totals[totals > 0]
    stats = np.append(np.bincount(np.minimum(known, LAST_DISCOUNTED + 2), minlength=LAST_DISCOUNTED + 3)[1:-1],
                      [len(known), known.sum()])
    answers = totals[place]
    answers[first] *= -1
    answers = np.split(answers, np.cumsum([len(k) for k in keys])[:-1])
    table = pa.Table.from_batches([_parcels([(r["block"], r["kind"], r["bucket"], [_pack(a)])
                                             for r, a in zip(rows, answers)])])
    return table.append_column("stats", pa.array([stats.tolist()] + [None] * (len(rows) - 1), pa.list_(pa.int64())))


def good_turing(frequencies: dict[int, int]) -> dict[int, float]:
    """The discount per count from how many bigrams have each count (Katz's formula).

    Where too few bigrams make the estimates useless, half a count is taken off instead.
    """
    k, n = LAST_DISCOUNTED, frequencies
    out = {}
    for r in range(1, k + 1):
        discount = None
        if n.get(r) and n.get(1):
            beyond = (k + 1) * n.get(k + 1, 0) / n[1]
            if beyond < 1:
                discount = ((r + 1) * n.get(r + 1, 0) / (r * n[r]) - beyond) / (1 - beyond)
        out[r] = discount if discount is not None and 0 < discount < 1 else (r - 0.5) / r
    return out


def _with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks beside all answers they got."""
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "bucket", "parts")).alias("answers"))
    return blocks.join(gathered, "block")


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Learn from the documents where ``learned`` holds, and score every one of ``docs`` (doc_id, text).

    Words are runs of other than ASCII white space, with ASCII letters in lower case; every text
    ends with one more token, so null and empty texts have that one. Returns one row per row of
    ``docs``: doc_id, n_tokens, n_known (tokens seen in training), train_tokens (all tokens
    learned from), base_score (log10 probability by unigrams alone) and score, the text's log10
    probability: of each token after the one before it where the pair was seen, else the backoff
    weight times the token's own probability. A word never seen in training passes its whole
    mass on. Rows with a null doc_id are scored like any other.
    """
    with bucketed(_blocks(docs, learned), "block", "token_blocks") as blocks:
        return _score_blocks(blocks)


def _score_blocks(blocks: DataFrame) -> DataFrame:
    """Count and score; what is returned no longer reads ``blocks``."""
    buckets = max(1, blocks.count())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, texts in zip(*batch.columns):
                for kind, (keys, counts, _) in enumerate(_Block(texts.as_py()).tables):
                    yield _parcels([(number.as_py(), kind, i, [_pack(keys[s], True), _pack(counts[s])])
                                    for i, s in enumerate(_split(keys, buckets))])

    counted = materialize(blocks.mapInArrow(ask, _PARCEL).groupBy("kind", "bucket").applyInArrow(
        _count_keys, _PARCEL + ", stats array<bigint>"), "ngram-counts")
    stats = {r[0]: r[1:] for r in counted.where("stats is not null").groupBy("kind").agg(
        *[F.sum(F.col("stats")[i]) for i in range(LAST_DISCOUNTED + 3)]).collect()}
    vocabulary, tokens = stats[_WORDS][-2:] if stats else (0, 0)
    whole = tokens + vocabulary + 1
    discounts = good_turing({r + 1: n for r, n in enumerate(stats[_PAIRS][:-2])}) if stats else {}
    low = np.array([0.0, *(r * (1 - d) for r, d in discounts.items()), LEAST_DISCOUNT])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores but for the backoff weights, and what each word's weight is made of."""
        for batch in batches:
            for number, texts, answers in zip(*batch.columns):
                block, answers = _Block(texts.as_py()), answers.as_py()
                words, pairs = np.abs(block.answered(_WORDS, answers)), block.answered(_PAIRS, answers)
                speaks, pairs = pairs < 0, np.abs(pairs)
                taken = low[np.minimum(pairs, LAST_DISCOUNTED + 1)]
                alone = np.log10((words + 1) / whole)
                seen = pairs > 0
                chance = alone[block.after]
                chance[seen] = np.log10((pairs - taken)[seen] / words[block.before[seen]])
                per_doc = [np.bincount(block.doc, w, len(block.docs)) for w in (
                    None, words[block.tokens] > 0, alone[block.tokens], chance[block.pair])]

                # Per word: mass freed after it, weight of its known successors, whether it is asked for.
                size = len(words)
                freed = np.bincount(block.before[speaks], taken[speaks], size)
                followed = np.bincount(block.before[speaks], words[block.after[speaks]] + 1, size).astype(np.int64)
                back = ~seen[block.pair] & (words[block.before[block.pair]] > 0)
                asks, n = np.unique(block.doc[back] * size + block.before[block.pair[back]], return_counts=True)
                wanted = np.bincount(asks % size, minlength=size) > 0
                keys, _, order = block.tables[_WORDS]
                order = order[(followed[order] > 0) | wanted[order]]
                keys = block.words[order]
                place = np.zeros(size, np.int64)
                place[order[wanted[order]]] = np.arange(wanted.sum())
                per_doc[3] -= np.bincount(asks // size, n * np.log10(np.maximum(words, 1))[asks % size], len(block.docs))
                results = [block.docs, *(p.astype(float) for p in per_doc), asks // size, place[asks % size], n]
                yield _parcels([(number.as_py(), _RESULTS, -1, [_pack(p) for p in results])] + [
                    (number.as_py(), _WORDS, i, [_pack(keys[s], True), _pack(freed[order[s]]), _pack(followed[order[s]]),
                                                 _pack(wanted[order[s]].astype(np.int64))])
                    for i, s in enumerate(_split(keys, buckets))])

    def weigh(group: pa.Table) -> pa.Table:
        """Log10 of freed mass over that of all words not seen next, for the words each block wants."""
        rows = group.to_pylist()
        keys = [_unpack(r["parts"][0], np.uint64, True) for r in rows]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        freed, followed = (np.bincount(place, np.concatenate([_unpack(r["parts"][i], kind) for r in rows]))
                           for i, kind in ((1, np.float64), (2, np.int64)))
        weights = np.log10(freed / (1 - followed / whole))[place]
        weights = np.split(weights, np.cumsum([len(k) for k in keys])[:-1])
        return pa.Table.from_batches([_parcels([
            (r["block"], r["kind"], r["bucket"], [_pack(w[_unpack(r["parts"][3]) > 0])]) for r, w in zip(rows, weights)])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts, answers in zip(*batch.columns[1:]):
                kinds = [np.int64] + [np.float64] * 4 + [np.int64] * 3
                ids, size, known, base, total, doc, place, n = map(_unpack, parts.as_py(), kinds)
                weights = np.concatenate([_unpack(a["parts"][0], np.float64) for a in sorted(
                    answers.as_py(), key=lambda a: a["bucket"])])
                total = total + np.bincount(doc, n * weights[place], len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == _NO_ID), pa.array(size.astype(np.int64)), pa.array(known.astype(np.int64)),
                     pa.array(np.full(len(ids), tokens, np.int64)), pa.array(base), pa.array(total)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = materialize(_with_answers(blocks, counted).mapInArrow(score, _PARCEL), "ngram-scores")
    weights = scored.where(F.col("kind") == _WORDS).groupBy("bucket").applyInArrow(weigh, _PARCEL)
    return _with_answers(scored.where(F.col("kind") == _RESULTS).select("block", "parts"), weights).mapInArrow(
        finish, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
