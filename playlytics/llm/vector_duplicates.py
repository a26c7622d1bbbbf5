"""Near-duplicate embeddings by p-stable hashing, followed by exact cosine checks.

A vector's projection on a random Gaussian direction, cut into slices, stays in one slice with
a near neighbour's more often than with a stranger's. Several projections make a bucket key and
several keys make tables enough that a pair at the threshold meets in at least one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.components import connected_components
from playlytics.llm.storage import materialize

#: Width of a slice, against vectors of length 1.
WIDTH = 1.5
#: Strangers that may share a vector's bucket on average, and the chance to miss a pair at the
#: threshold.
STRANGERS, MISS = 16, 0.01
#: Vectors compared at once: larger buckets are cut into blocks, and all pairs of blocks meet.
BLOCK = 1000


def same_slice(distance: float) -> float:
    """The chance that two points at this distance fall into one slice of a random projection."""
    t = WIDTH / distance
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def plan_tables(vectors: int, cosine: float) -> tuple[int, int]:
    """Projections per key and number of tables for so many vectors."""
    keys = max(1, math.ceil(math.log(max(vectors, 2) / STRANGERS) / -math.log(same_slice(math.sqrt(2)))))
    meet = same_slice(math.sqrt(2 - 2 * cosine)) ** keys
    return keys, max(1, math.ceil(math.log(MISS) / math.log(1 - meet)))


def _hashed(vectors: DataFrame, keys: int, tables: int, seed: int = 11) -> DataFrame:
    """Each vector at unit length in double precision, with its bucket in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, unit = batch.column(0).to_numpy(), [], []
            for vector in batch.column(1):
                x = np.array(vector.as_py(), np.float64)
                x /= np.linalg.norm(x)
                rng = directions.get(len(x))
                if rng is None:
                    fresh = np.random.default_rng([seed, len(x)])
                    rng = directions[len(x)] = (fresh.normal(size=(tables * keys, len(x))),
                                                fresh.uniform(0, WIDTH, tables * keys), fresh.integers(1, 1 << 62, keys))
                slices = np.floor((rng[0] @ x + rng[1]) / WIDTH).astype(np.int64).reshape(tables, keys)
                marks.append(slices @ rng[2] + len(x))  # vectors of other lengths never compare
                unit.append(x.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids), batch.column(2), pa.array(unit, pa.binary()),
                                              pa.array(marks, pa.list_(pa.int64()))], ["id", "copies", "unit", "buckets"])

    directions: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    return vectors.mapInArrow(run, "id bigint, copies bigint, unit binary, buckets array<bigint>")


def _compare(rows: list[tuple], cosine: float) -> Iterator[tuple[int, int, int]]:
    """(id, linked vectors, a vector of its group) for the linked vectors of one pair of blocks."""
    table, (one, other) = rows[0][0], rows[0][2:4]
    ids, copies = np.array([r[4] for r in rows]), np.array([r[5] for r in rows])
    unit = np.stack([np.frombuffer(r[6], np.float64) for r in rows])
    buckets = np.array([r[7] for r in rows])
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    if one != other:  # within a block, vectors meet where the block meets itself
        block = np.array([r[8] for r in rows])
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    # A pair counts in the first table where it meets.
    first = (buckets[a] == buckets[b]).argmax(axis=1) == table
    a, b = a[first], b[first]
    if not len(a):
        return
    links = np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
    group = np.arange(len(ids))
    while True:
        least = group.copy()
        np.minimum.at(least, a, group[b])
        least = least[least]
        if (least == group).all():
            break
        group = least
    for i in np.flatnonzero(links):
        yield int(ids[i]), int(links[i]), int(ids[group[i]])


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``cosine``; ``component_id`` is the
    smallest vec_id reachable by links. Equal vectors are searched once and counted as often as
    they occur. Vectors that are null, empty or zero, or hold null or non-finite values, link
    with nothing. No pair below the threshold is linked; one at the threshold is missed with a
    chance of ``MISS``, closer ones far less often.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = materialize(vectors.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    keys, tables = plan_tables(distinct.count(), cosine)
    hashed = materialize(_hashed(distinct.select("id", "embedding", "copies"), keys, tables), "hashed-vectors")

    # Only buckets with company are compared; a large one meets itself block by block.
    placed = materialize(hashed.select("id", F.posexplode("buckets").alias("table", "bucket")), "vector-buckets")
    sizes = materialize(placed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"),
                                                              F.count("*").alias("n")).where("n > 1").drop("n"), "bucket-sizes")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = placed.join(sizes, ["table", "bucket"]).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "table", "bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "id", "block")
    met = met.join(hashed, "id").select("table", "bucket", "one", "two", "id", "copies", "unit", "buckets", "block")
    order = ["table", "bucket", "one", "two"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[list[tuple]]:
            rows: list[tuple] = []
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if rows and rows[0][:4] != row[:4]:
                        yield rows
                        rows = []
                    rows.append(row)
            if rows:
                yield rows

        found: list[tuple[int, int, int]] = []
        for rows in groups():
            found.extend(_compare(rows, cosine) if len(rows) > 1 else ())
            if len(found) > 10000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "links", "peer"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "links", "peer"])

    found = materialize(met.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        run, "id bigint, links bigint, peer bigint"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    facts = distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("embedding").alias("same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    facts = materialize(facts, "vector-facts")
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(facts, usable & (F.col("embedding") == F.col("same")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
