"""Hard negatives: rows of another label that score almost as high as an anchor's best matches.

The candidates lie in cover trees of a few thousand vectors. One more component gives all vectors
of a tree the same norm, so a high inner product is a short distance. Every node stores its
covering radius, the greatest distance of its vectors from its centre; distance and radius bound
the inner products of the whole node. A search goes to the most promising node first, leaves out
nodes outside all of its score windows, and scores the vectors of a leaf in whole numbers.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationkit.sizing import written


# Vectors in a tree, and in a leaf.
TREE = 8192
LEAF = 1024
# The centres of a node's children cover it with balls smaller than its own by this factor.
SHRINK = 1.1
# Anchors handled in one sweep over the trees; they are sent to every task.
ANCHOR_BLOCK = 2048

NODE = np.dtype([
    ("centre", "<i4"), ("begin", "<i4"), ("end", "<i4"), ("first_child", "<i4"), ("last_child", "<i4"), ("radius", "<f8"),
])
TREE_SCHEMA = "ids binary, labels binary, vectors binary, nodes binary"


def labelled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows of `vectors` (vec_id, label, embedding) with floor(scale * x) of every component x.

    Leaves out rows with a null id or label, or a vector that is null or empty or has a null or
    non-finite component. Exactly repeated rows count once. Shorter vectors are filled up with
    zeros to the length of the longest.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    width = sound.agg(F.max(F.size("embedding"))).first()[0] or 0
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    filled = F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding")))
    return sound.select("vec_id", F.col("label").cast("long").alias("label"), filled.alias("vector")).distinct()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def grow_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cover tree of integer vectors: their order in it, and its nodes.

    A node covers the vectors from `begin` to `end` in that order, all within `radius` of the
    vector `centre`. A node without children is a leaf; identical vectors share a leaf.
    """
    points = vectors.astype(float)
    squares = (points ** 2).sum(axis=1)
    points = np.column_stack([points, np.sqrt(squares.max() - squares)])

    def distances(members: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((points[members] - points[centre]) ** 2).sum(axis=1))

    order = np.arange(len(points))
    nodes = [(0, 0, len(points), 0, 0, distances(order, 0).max())]
    at = 0
    while at < len(nodes):
        centre, begin, end, _, _, radius = nodes[at]
        left = order[begin:end].copy()
        if len(left) > LEAF and radius > 0:
            first = len(nodes)
            while len(left):
                away = distances(left, centre)
                near = (away <= radius / SHRINK) | (len(left) <= LEAF // 4)  # the last few stay together
                size = int(near.sum())
                order[begin: begin + size] = left[near]
                nodes.append((centre, begin, begin + size, 0, 0, away[near].max()))
                begin, left = begin + size, left[~near]
                centre = left[0] if len(left) else centre
            nodes[at] = (*nodes[at][:3], first, len(nodes), radius)
        at += 1
    nodes = np.array(nodes, NODE)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    nodes["centre"] = place[nodes["centre"]]
    return order, nodes


def cover_trees(candidates: DataFrame) -> DataFrame:
    """Write the rows of `labelled_vectors` as a table of cover trees of up to `TREE` vectors."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tree(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            vectors = _matrix(rows["vector"].chunk(0))
            order, nodes = grow_tree(vectors)
            columns = [rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order], vectors[order], nodes]
            return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "labels", "vectors", "nodes"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                room = TREE - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if held[-1].num_rows == room:
                    yield tree(pa.Table.from_batches(held))
                    held = []
        if held:
            yield tree(pa.Table.from_batches(held))

    return written(candidates.mapInArrow(build, TREE_SCHEMA), "cover-trees")


class Search:
    """The best rows found so far for one anchor in each of its score windows."""

    def __init__(self, anchor: int, label: int, windows: list[tuple[int, float, float]], same_label: bool, k: int) -> None:
        self.anchor, self.label, self.windows, self.same_label, self.k = anchor, label, windows, same_label, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in windows]  # (-score, id), best first
        self.highest = max(high for _, _, high in windows)

    def lowest(self) -> float:
        """The least score that can still enter one of the windows."""
        return min(max(low, -best[-1][0]) if len(best) == self.k else low for (_, low, _), best in zip(self.windows, self.best))

    def offer(self, score: int, row: int) -> None:
        for (_, low, high), best in zip(self.windows, self.best):
            if low <= score <= high and (len(best) < self.k or (-score, row) < best[-1]):
                insort(best, (-score, row))
                del best[self.k:]

    def descend(self, tree: Tree, vector: np.ndarray, lower: list[float], upper: list[float]) -> None:
        """Search `tree`, given the bounds of every node's scores."""
        waiting = [(-upper[0], 0)]
        lowest = self.lowest()
        while waiting:
            bound, at = heappop(waiting)
            if -bound < lowest:
                return
            _, begin, end, first_child, last_child, _ = tree.nodes[at]
            for child in range(first_child, last_child):
                if upper[child] >= lowest and lower[child] <= self.highest:
                    heappush(waiting, (-upper[child], child))
            if first_child == last_child:
                scores = tree.vectors[begin:end] @ vector
                fits = (scores >= lowest) & (scores <= self.highest) & ((tree.labels[begin:end] == self.label) == self.same_label)
                for i in np.flatnonzero(fits):
                    if tree.ids[begin + i] != self.anchor:
                        self.offer(int(scores[i]), int(tree.ids[begin + i]))
                lowest = self.lowest()


class Tree:
    def __init__(self, ids: bytes, labels: bytes, vectors: bytes, nodes: bytes) -> None:
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.vectors = np.frombuffer(vectors, np.int64).reshape(len(self.ids), -1).astype(float)
        records = np.frombuffer(nodes, NODE)
        self.nodes = records.tolist()
        self.centres, self.radius = self.vectors[records["centre"]], records["radius"]
        self.norm = (self.vectors ** 2).sum(axis=1).max()

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that each node can hold for each anchor."""
        both = (anchors ** 2).sum(axis=1)[:, None] + self.norm  # squared norms; distance^2 = both - 2 * product
        away = np.sqrt(np.maximum(both - 2 * (anchors @ self.centres.T), 0))
        spare = 1 + 1e-7 * both  # more than rounding can take from a bound
        return (both - (away + self.radius) ** 2) / 2 - spare, (both - np.maximum(away - self.radius, 0) ** 2) / 2 + spare


def best_in_windows(trees: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The `k` highest-scoring rows of the trees in every score window of the anchors.

    `anchors` has vec_id, label, vector and windows, an array of (window_id, low, high) with
    inclusive doubles; all of it is held by the driver and sent to every task. Rows have the
    anchor's label, or another if not `same_label`; the anchor's own id is no candidate. Returns
    anchor_id, window_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    """
    rows = anchors.select("vec_id", "label", "vector", "windows").collect()
    shared = trees.sparkSession.sparkContext.broadcast([tuple(r[:3]) + ([tuple(w) for w in r[3]],) for r in rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(anchor, label, windows, same_label, k) for anchor, label, _, windows in shared.value]
        vectors = np.array([vector for _, _, vector, _ in shared.value], float)
        for batch in batches:
            for row in zip(*batch.columns):
                tree = Tree(*[x.as_py() for x in row])
                for search, vector, lower, upper in zip(searches, vectors, *tree.bounds(vectors)):
                    search.descend(tree, vector, lower.tolist(), upper.tolist())
        found = [
            (s.anchor, window[0], row, -score) for s in searches for window, best in zip(s.windows, s.best) for score, row in best
        ]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["anchor_id", "window_id", "vec_id", "score"])

    schema = "anchor_id long, window_id long, vec_id long, score long"
    if not rows:
        return trees.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(1))
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return trees.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for the anchors among `vectors` (vec_id, label, embedding).

    An anchor's positives are the rows of its label with the highest inner products. For each of
    them, its negatives are the highest-scoring rows of other labels that reach `percent` of the
    positive's score and don't exceed it. Ties go to the smaller vec_id. Scores are whole numbers,
    as components become floor(scale * x); they must stay below 2^53, where doubles are exact. See `labelled_vectors` for
    rows that are left out; other columns are ignored. Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score; a positive without negatives has no row.
    """
    candidates = written(labelled_vectors(vectors, scale), "labelled-vectors")
    trees = cover_trees(candidates)
    anchors = candidates.where(is_anchor).dropDuplicates(["vec_id"])
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    result = None
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        everything = F.expr("array(named_struct('id', 0L, 'low', double('-infinity'), 'high', double('infinity')))")
        matches = written(best_in_windows(trees, part.withColumn("windows", everything), True, positives), "positives")
        window = F.struct(F.col("vec_id").alias("id"), F.ceil(F.col("score") * percent / 100).cast("double"), F.col("score").cast("double"))
        windows = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
        found = best_in_windows(trees, part.join(windows, "vec_id"), False, negatives)
        pairs = matches.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).join(
            found.withColumnRenamed("window_id", "positive_id"), ["anchor_id", "positive_id"]
        )
        pairs = written(pairs.select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ), "hard-negatives")
        result = pairs if result is None else result.unionByName(pairs)
    return result
