"""Ranked search: the documents that score highest for the terms of each item, exactly.

A document is a sparse vector of its saturated term frequencies, an item one of term weights, and a
score their inner product, in whole numbers. Tasks hold the vectors in ball trees of a few thousand
documents. With centre c and radius r of a ball, no document in it scores above
<item, c> + |item| r. A search opens the ball with the highest bound first, stops when no bound
reaches the item's worst result so far, and scores the documents of a leaf exactly.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.sizing import written


# Documents in a tree, and in a leaf.
TREE = 4096
LEAF = 64
# Numbers in the centres of a tree; with more terms it has fewer and larger leaves.
CENTRE_CELLS = 4_000_000
# Items handled in one sweep over the documents; their terms are sent to every task.
ITEM_BLOCK = 1024

# Terms are runs of ASCII letters, digits and characters beyond ASCII. In UTF-8 these are the bytes
# that this table keeps (A-Z in lower case); all others become spaces.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text, with A-Z in lower case; null has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class Vectors:
    """Sparse vectors, one after another: `first` is the place of each one's first entry."""

    ids: np.ndarray
    first: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, chosen: np.ndarray) -> Vectors:
        lengths = np.diff(self.first, append=len(self.term))
        entries = np.repeat(chosen, lengths)
        kept = lengths[chosen]
        return Vectors(self.ids[chosen], np.cumsum(kept) - kept, self.term[entries], self.value[entries])

    def times(self, other: np.ndarray) -> np.ndarray:
        """Inner product of every vector with a dense one."""
        return np.add.reduceat(self.value * other[self.term], self.first)


class BallTree:
    """A ball tree of at least one vector over `width` terms; none of the vectors is empty."""

    def __init__(self, vectors: Vectors, width: int) -> None:
        leaf = max(LEAF, 2 * len(vectors.ids) * width // CENTRE_CELLS)
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, Vectors] = {}
        centres, radii = [], []
        waiting = [vectors]
        for members in waiting:  # grows while it is read
            n = len(members.ids)
            centre = np.bincount(members.term, members.value, width) / n
            squares = np.add.reduceat(members.value.astype(float) ** 2, members.first)

            def distances(point: np.ndarray, members=members, squares=squares) -> np.ndarray:
                return np.sqrt(np.maximum(squares - 2 * members.times(point) + (point ** 2).sum(), 0))

            def dense(i: int, members=members) -> np.ndarray:
                one = members.take(np.arange(len(members.ids)) == i)
                return np.bincount(one.term, one.value, width)

            away = distances(centre)
            centres.append(centre)
            radii.append(away.max() + 1e-6 * math.sqrt(squares.max()) + 1e-6)  # more than rounding can take
            if n > leaf:
                one = dense(int(away.argmax()))
                from_one = distances(one)
                near = from_one <= distances(dense(int(from_one.argmax())))
                if 0 < near.sum() < n:
                    self.children.append((len(waiting), len(waiting) + 1))
                    waiting += [members.take(near), members.take(~near)]
                    continue
            self.leaves[len(self.children)] = members
            self.children.append(None)
        self.centres, self.radii = np.stack(centres), np.array(radii)

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """For every row of `weights` and every ball, a score that no document in it exceeds."""
        reach = np.sqrt((weights ** 2).sum(axis=1))[:, None] * self.radii
        return (weights @ self.centres.T + reach) * (1 + 1e-9)

    def search(self, weights: np.ndarray, bounds: list[float], best: list[tuple[int, int]], k: int) -> None:
        """Put the documents that belong there into `best`, the k best (-score, id) so far."""
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, at = heappop(waiting)
            least = -best[-1][0] if len(best) == k else 1
            if -bound < least:
                return
            if self.children[at]:
                for child in self.children[at]:
                    heappush(waiting, (-bounds[child], child))
                continue
            leaf = self.leaves[at]
            scores = leaf.times(weights)
            for i in np.flatnonzero(scores >= least):
                found = (-int(scores[i]), int(leaf.ids[i]))
                if len(best) < k or found < best[-1]:
                    insort(best, found)
                    del best[k:]


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Write doc_id, n_terms, and numbers and frequencies of the terms in `vocabulary`, for all documents with a term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms(text.as_py())
                if words:
                    term, frequency = np.unique([number[w] for w in words if w in number], return_counts=True)
                    out.append((doc_id, len(words), term.astype(np.int32), frequency))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["doc_id", "n_terms", "terms", "counts"])

    schema = "doc_id long, n_terms long, terms array<int>, counts array<long>"
    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema), "term-vectors")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents of `docs` (doc_id, text) that score highest for each of `items` (item_id, text).

    A term's weight falls with the number of documents that hold it, and its frequency in a
    document counts less the more there are and the longer the document is. Documents that share
    no term with an item, or score 0, are not returned. Rows of one item_id count as one item.
    Every row of `docs` counts as a document; rows without an id count for the statistics, but are
    not returned. Returns item_id, rank (from 1), doc_id and score; ties go to the smaller doc_id.
    """
    total = items.count()
    blocks = max(1, -(-total // ITEM_BLOCK))
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found = _rank_block(docs, part, k)
        result = found if result is None else result.unionByName(found)
    return result


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    wanted: dict = {}
    for item, text in items.select("item_id", "text").collect():
        wanted.setdefault(item, set()).update(terms(text))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    names = list(wanted)
    width = len(vocabulary)
    vectors = term_vectors(docs, vocabulary)
    documents, length = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    holding = np.zeros(width)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    weights = np.zeros((len(names), width), np.int64)
    for i, name in enumerate(names):
        own = [vocabulary[term] for term in wanted[name]]
        weights[i, own] = weight[own]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in weights]

        def sweep(rows: pa.Table) -> None:
            lengths = rows["terms"].combine_chunks().value_lengths().to_numpy()
            damping = np.array([10 + 90 * n * documents // length for n in rows["n_terms"].to_pylist()], np.int64)
            frequency = rows["counts"].combine_chunks().flatten().to_numpy()
            value = 1_000_000_000 * frequency // (1000 * frequency + 8 * np.repeat(damping, lengths))
            tree = BallTree(Vectors(
                rows["doc_id"].to_numpy(), np.cumsum(lengths) - lengths, rows["terms"].combine_chunks().flatten().to_numpy(), value
            ), width)
            for own, bounds, found in zip(weights, tree.bounds(weights.astype(float)), best):
                tree.search(own, bounds.tolist(), found, k)

        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, TREE):
                held.append(batch.slice(start, TREE))
                size += held[-1].num_rows
                if size >= TREE:
                    sweep(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            sweep(pa.Table.from_batches(held))
        out = [(item, doc_id, -score) for item, found in enumerate(best) for score, doc_id in found]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["item", "doc_id", "score"])

    matching = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    found = matching.mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "ranked")
    named = docs.sparkSession.createDataFrame(
        [(i, name) for i, name in enumerate(names)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}"
    )
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(docs, items)
