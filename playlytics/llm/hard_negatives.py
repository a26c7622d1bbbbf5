"""Hard negatives: for an anchor and a positive, other labels' items that score nearly as high.

Anchors form a spanning tree of short edges. A candidate's score with an anchor differs from
its score with the parent anchor by at most the edge's length times the candidate's norm. So
scores found at the parent bound those of the child, and only candidates whose bounds reach
into a score window that is still open are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.storage import materialize

#: Anchors of one tree on average, and candidates that one task compares with a tree.
TREE_ANCHORS, PART_ITEMS = 4096, 1 << 18
#: The most pivots that anchors are first gathered around.
MOST_PIVOTS = 1024
#: Scores held at once, which bounds the memory of a task.
_SCORES = 1 << 20
_TREE = "tree bigint, place int, parent int, depth int, edge double, row bigint, label bigint, vector array<bigint>"
_FOUND = "anchor bigint, span int, item_id bigint, row bigint, score bigint"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _edges(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parents (-1 for the first) and edge lengths of a minimum spanning tree."""
    points = vectors.astype(float)
    parent, near = np.full(len(points), -1), np.full(len(points), np.inf)
    open_, at = np.ones(len(points), bool), 0
    for _ in range(len(points) - 1):
        open_[at] = False
        far = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = open_ & (far < near)
        parent[closer], near[closer] = at, far[closer]
        at = int(np.argmin(np.where(open_, near, np.inf)))
    near[0] = 0.0
    return parent, near


def _plant(group: pa.Table) -> pa.Table:
    """Order one tree's anchors by depth, each with its parent's place and the edge between."""
    group = group.combine_chunks()
    parent, edge = _edges(_matrix(group["vector"].combine_chunks()))
    depth = np.full(len(parent), -1)
    depth[parent < 0] = 0
    while (depth < 0).any():
        ready = (depth < 0) & (depth[parent] >= 0)
        depth[ready] = depth[parent[ready]] + 1
    order = np.argsort(depth, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    parents = np.where(parent < 0, -1, place[parent])
    columns = {"place": pa.array(place, pa.int32()), "parent": pa.array(parents, pa.int32()),
               "depth": pa.array(depth, pa.int32()), "edge": pa.array(edge, pa.float64())}
    return pa.table({name: columns.get(name, group[name] if name in group.column_names else None)
                     for name in (f.split()[0] for f in _TREE.split(", "))})


def plant_trees(anchors: DataFrame, tree_anchors: int = TREE_ANCHORS) -> DataFrame:
    """Spanning trees over ``anchors`` (row, label, vector), each of about ``tree_anchors`` at most.

    Anchors gather around the nearest of a bounded number of pivots; what gathers in one place
    is split at random into as many trees as it needs. Vectors of different length never meet.
    """
    wanted = min(MOST_PIVOTS, -(-anchors.count() // tree_anchors))
    drawn = anchors.orderBy(F.xxhash64("row"), "row").limit(wanted).select("vector").collect() if wanted > 1 else []
    pivots = [np.array(r["vector"], float) for r in drawn]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = [[((p - v) ** 2).sum() if len(p) == len(v) else np.inf for p in pivots] for v in (
                np.array(x, float) for x in batch.column(2).to_pylist())] if len(pivots) > 1 else []
            place = np.argmin(far, axis=1) if far else np.zeros(batch.num_rows, np.int64)
            yield batch.append_column("pivot", pa.array(place, pa.int64()))

    near = materialize(anchors.select("row", "label", "vector").mapInArrow(
        nearest, "row bigint, label bigint, vector array<bigint>, pivot bigint").withColumn("size", F.size("vector")), "negatives-pivots")
    groups = near.groupBy("pivot", "size").agg(F.ceil(F.count("*") / tree_anchors).alias("trees"))
    tree = F.xxhash64("pivot", "size", F.pmod(F.xxhash64("row"), F.col("trees"))).alias("tree")
    planted = near.join(groups, ["pivot", "size"]).select(tree, "row", "label", "vector")
    return materialize(planted.groupBy("tree").applyInArrow(_plant, _TREE), "negatives-trees")


class _Search:
    """One tree's anchors, compared with candidates as they come; keeps the best of each window."""

    def __init__(self, anchors: pa.RecordBatch | pa.Table, best: int, same_label: bool):
        anchors = anchors.sort_by("place")
        column = lambda name: anchors[name].combine_chunks()
        self.rows, self.labels, self.parent, self.edge, depth = (column(n).to_numpy() for n in (
            "row", "label", "parent", "edge", "depth"))
        self.vectors = _matrix(column("vector"))
        self.levels = np.split(np.arange(len(depth)), np.flatnonzero(np.diff(depth)) + 1)
        self.low, self.high = (_matrix(column(n)) for n in ("low", "high"))
        self.reach = self.low.astype(float)  # rises to the worst score kept, once enough are kept
        self.best, self.same_label = best, same_label
        self.kept = np.zeros((0, 4), np.int64)  # window, score, item, row

    def compare(self, items: pa.RecordBatch) -> None:
        size = max(1, _SCORES // len(self.rows))
        for start in range(0, items.num_rows, size):
            part = items.slice(start, size)
            self._compare(*(part.column(n).to_numpy(zero_copy_only=False) for n in ("item_id", "row", "label")),
                          _matrix(part.column("vector")))

    def _compare(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        least, most = (np.empty((len(self.rows), len(ids))) for _ in range(2))
        found = [self.kept]
        for level in self.levels:
            root = self.parent[level[0]] < 0
            if root:
                least[level], most[level] = -np.inf, np.inf
            else:
                # A little more than the bound, for rounding.
                slack = self.edge[level, None] * norms * (1 + 1e-9) + 1e-3
                above = self.parent[level]
                least[level], most[level] = least[above] - slack, most[above] + slack
            open_ = np.zeros((len(level), len(ids)), bool)
            for low, high in zip(self.reach[level].T, self.high[level].T):
                open_ |= (most[level] >= low[:, None]) & (least[level] <= high[:, None])
            open_ &= (self.labels[level, None] == labels) == self.same_label
            open_ &= self.rows[level, None] != rows
            i, j = np.nonzero(open_ | root)
            scores = np.einsum("ij,ij->i", self.vectors[level[i]], vectors[j])
            least[level[i], j] = most[level[i], j] = scores
            if root:
                i, j, scores = i[open_[i, j]], j[open_[i, j]], scores[open_[i, j]]
            for span, (low, reach, high) in enumerate(zip(self.low[level].T, self.reach[level].T, self.high[level].T)):
                hit = (scores >= low[i]) & (scores >= reach[i]) & (scores <= high[i])
                found.append(np.column_stack([level[i[hit]] * self.low.shape[1] + span, scores[hit], ids[j[hit]], rows[j[hit]]]))
        kept = np.vstack(found)
        kept = kept[np.lexsort((kept[:, 3], kept[:, 2], -kept[:, 1], kept[:, 0]))]
        first = np.flatnonzero(np.append(True, kept[1:, 0] != kept[:-1, 0])) if len(kept) else np.zeros(0, np.int64)
        rank = np.arange(len(kept)) - np.repeat(first, np.diff(np.append(first, len(kept))))
        self.kept = kept[rank < self.best]
        full = kept[rank == self.best - 1]
        self.reach.reshape(-1)[full[:, 0]] = np.nextafter(full[:, 1].astype(float), -np.inf)

    def result(self) -> pa.RecordBatch:
        spans = self.low.shape[1]
        window, score, item, row = self.kept.T
        return pa.RecordBatch.from_arrays(
            [pa.array(self.rows[window // spans]), pa.array(window % spans, pa.int32()), pa.array(item), pa.array(row),
             pa.array(score)], [f.split()[0] for f in _FOUND.split(", ")])


def _best_in_windows(items: DataFrame, trees: DataFrame, windows: DataFrame, best: int, same_label: bool) -> DataFrame:
    """For every anchor's score windows, the ``best`` items in each, of the same label or of others.

    ``windows`` has row, and arrays low and high of equal length for every anchor. Items are
    dealt into parts, and every tree meets every part in a task of its own, anchors first and
    items as a stream.
    """
    spark = items.sparkSession
    n_trees = max(1, trees.select("tree").distinct().count())
    parts = max(-(-items.count() // PART_ITEMS), -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // n_trees))
    sides = trees.join(windows, "row").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    sizes = materialize(trees.select("tree", F.size("vector").alias("size")).distinct(), "negatives-sizes")
    met = items.join(sizes, F.size("vector") == F.col("size")).withColumn(
        "part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")).drop("size")
    cells = sides.withColumn("item_id", F.lit(None).cast("bigint")).unionByName(met, allowMissingColumns=True)
    cells = cells.repartition("tree", "part").sortWithinPartitions("tree", "part", F.col("place").asc_nulls_last())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, anchors, search = None, [], None
        for batch in batches:
            tree, part = (batch.column(n).to_numpy() for n in ("tree", "part"))
            item = batch.column("place").is_null().to_numpy(zero_copy_only=False)
            new = (np.diff(tree) != 0) | (np.diff(part) != 0) | np.diff(item)
            for start, stop in zip([0, *np.flatnonzero(new) + 1], [*np.flatnonzero(new) + 1, len(tree)]):
                if start == stop:
                    continue
                piece = batch.slice(start, stop - start)
                if cell != (tree[start], part[start]):
                    if search:
                        yield search.result()
                    cell, anchors, search = (tree[start], part[start]), [], None
                if not item[start]:
                    anchors.append(piece)
                elif anchors:
                    search = search or _Search(pa.Table.from_batches(anchors), best, same_label)
                    search.compare(piece)
        if search:
            yield search.result()

    order = Window.partitionBy("anchor", "span").orderBy(F.desc("score"), "item_id", "row")
    found = cells.mapInArrow(run, _FOUND).withColumn("rank", F.row_number().over(order))
    return materialize(found.where(F.col("rank") <= best), "negatives-found")


def _floor_share(score: Column, percent: int) -> Column:
    """The greatest integer up to ``percent`` of ``score``."""
    return F.floor(score.cast("decimal(20,0)") * F.lit(Decimal(percent) / 100)).cast("bigint")


def mine_hard_negatives(items: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50,
                        most: int = 95) -> DataFrame:
    """Hard negatives from ``items`` (item_id, label, vector of integers, is_anchor).

    An anchor's positives are its ``positives`` best other items of the same label. For each,
    the ``negatives`` best items of other labels are returned whose score is between ``least``
    and ``most`` percent of the positive's. Scores are inner products; ties go to the smaller
    item_id. Returns anchor_id, positive_id, rank, negative_id and both scores.

    Rows with a null in item_id, label or vector take no part. Repeated ids are items of their
    own. Vectors of different length are never compared. Without anchors, or without items of
    other labels, there are no rows. Scores are exact while they fit into 64 bits.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    items = items.select(
        F.monotonically_increasing_id().alias("row"), F.col("item_id").cast("bigint").alias("item_id"),
        F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"),
        "is_anchor").where(F.col("item_id").isNotNull() & F.col("label").isNotNull() & whole)
    items = materialize(items, "negatives-items")
    anchors = items.where("is_anchor")
    trees = plant_trees(anchors)
    ends = (1 << 63) - 1
    all_scores = anchors.select("row", F.array(F.lit(-ends)).alias("low"), F.array(F.lit(ends)).alias("high"))
    items = items.drop("is_anchor")
    near = _best_in_windows(items, trees, all_scores, positives, True)

    # Windows by rank of the positive; an anchor with fewer positives gets empty ones.
    by_rank = near.groupBy(F.col("anchor").alias("row")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    bound = lambda edge, none: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(
        edge(F.get("found", i - 1)["score"]), F.lit(none)))
    windows = materialize(anchors.select("row").join(by_rank, "row", "left").select(
        "row", bound(lambda s: -_floor_share(-s, least), ends).alias("low"),
        bound(lambda s: _floor_share(s, most), -ends).alias("high")), "negatives-windows")
    hard = _best_in_windows(items, trees, windows, negatives, False)

    names = items.select(F.col("row").alias("anchor"), F.col("item_id").alias("anchor_id"))
    pairs = near.select("anchor", (F.col("rank") - 1).alias("span"), F.col("item_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor", "span"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("item_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
