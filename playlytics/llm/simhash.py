"""SimHash near-duplicates: fingerprints of word shingles, linked by a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.components import connected_components
from playlytics.llm.storage import materialize

#: Hashes whose bits are counted at once, which bounds memory for very long texts.
_HASH_BLOCK = 1 << 16
#: Levels of the trie that one step descends: a node has at most 2 to this power children.
_STEP_BITS = 8
_BITS = 64


def text_fingerprint(text: bytes | None, shingle: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer; 0 for no words."""
    words = (text or b"").lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    if len(words) < shingle:
        grams = iter([b" ".join(words)])
        n = 1
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), np.uint64, n)
    ones = np.zeros(_BITS, np.int64)
    for i in range(0, n, _HASH_BLOCK):
        block = hashes[i:i + _HASH_BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (bigint) of every document; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [text_fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())],
                                             ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary"))
    return docs.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _turned(mark: Column, by: Column) -> Column:
    """The bits of ``mark`` rotated to the left."""
    return F.when(by == 0, mark).otherwise(F.call_function("shiftleft", mark, by).bitwiseOR(
        F.call_function("shiftrightunsigned", mark, F.lit(_BITS) - by)))


def close_fingerprints(marks: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of different ``fingerprint`` values at most ``distance`` bits apart.

    With one block of bits more than differing bits, one block is the same in both. So there
    is one trie for each block, with the bits turned to put that block first, and the join
    starts at pairs of equal nodes below it. Each step takes the children of both nodes of a
    pair together, adds the bits in which they differ, and drops pairs over the budget. Nodes
    with one fingerprint are compared in full at once. A node never has more than a few
    children, so no task collects a group however many fingerprints share a prefix. A pair may
    be found in more than one trie.
    """
    blocks = distance + 1
    depth = _BITS // blocks
    turns = F.array(*[F.lit(i * depth) for i in range(blocks)])
    leaves = marks.select("fingerprint").distinct().withColumn("turn", F.explode(turns)).select(
        "turn", "fingerprint", _turned(F.col("fingerprint"), F.col("turn")).alias("bits"))
    leaves = materialize(leaves, "trie-leaves")

    def nodes(at: int) -> DataFrame:
        """Nodes ``at`` this depth: how many fingerprints lie below, and one of them."""
        prefix = F.call_function("shiftrightunsigned", F.col("bits"), F.lit(_BITS - at))
        return leaves.groupBy("turn", prefix.alias("node")).agg(
            F.count("*").alias("n"), F.min("fingerprint").alias("leaf"))

    pairs = nodes(depth).where("n > 1").select(
        "turn", F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).alias("bits"))
    pairs = materialize(pairs, "trie-pairs")
    found = []
    while depth < _BITS and not pairs.isEmpty():
        step = min(_STEP_BITS, _BITS - depth)
        below = nodes(depth + step)
        depth += step
        side = lambda x: below.select("turn", F.call_function("shiftrightunsigned", F.col("node"), F.lit(step)).alias(x),
                                      F.col("node").alias(f"{x}_node"), F.col("n").alias(f"{x}_n"),
                                      F.col("leaf").alias(f"{x}_leaf"))
        pairs = pairs.join(side("a"), ["turn", "a"]).join(side("b"), ["turn", "b"])
        new_bits = F.col("a_node").bitwiseXOR(F.col("b_node")).bitwiseAND(F.lit((1 << step) - 1))
        bits = F.col("bits") + F.bit_count(new_bits)
        pairs = pairs.withColumn("bits", bits).where(
            (F.col("bits") <= distance) & ((F.col("a") != F.col("b")) | (F.col("a_node") <= F.col("b_node"))))
        single = (F.col("a_n") == 1) & (F.col("b_n") == 1)
        apart = F.bit_count(F.col("a_leaf").bitwiseXOR(F.col("b_leaf")))
        pairs = materialize(pairs.where(~single | apart.between(1, distance)).select(
            "turn", F.col("a_node").alias("a"), F.col("b_node").alias("b"), "bits",
            single.alias("single"), "a_leaf", "b_leaf"), "trie-pairs")
        found.append(pairs.where("single").select(F.col("a_leaf").alias("a"), F.col("b_leaf").alias("b")))
        pairs = pairs.where("not single").select("turn", "a", "b", "bits")
    none = marks.sparkSession.createDataFrame([], "a bigint, b bigint")
    for links in found:
        none = none.unionByName(links)
    return none


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id for every document of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable by links. ASCII letters count without
    case; texts of fewer words than ``shingle`` are hashed whole; null and empty texts have
    fingerprint 0 and are linked like any other. An empty table gives an empty result.
    """
    marks = materialize(fingerprints(docs, shingle), "fingerprints")
    first = materialize(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-first")
    links = close_fingerprints(marks, distance)
    named = links.join(first.select(F.col("fingerprint").alias("a"), F.col("first").alias("x")), "a").join(
        first.select(F.col("fingerprint").alias("b"), F.col("first").alias("y")), "b")
    groups = connected_components(named.select(F.col("x").alias("a"), F.col("y").alias("b")))
    classes = first.join(groups, first["first"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marks.join(materialize(classes, "fingerprint-classes"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
