"""Exact search for the vectors with the highest inner products.

Every candidate is scored against every query, in blocks, but scores never leave the tasks as
rows. A histogram of each query's scores over all candidates shows which bin holds its k-th
best score; that bin is refined until it is a single score. Only candidates at or above that
score are returned by the last pass, at most k for each task and query, with ties cut in the
order of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.sizing import written


# Queries handled in one sweep over the candidates; they are sent to every task.
QUERY_BLOCK = 4096
# Scores held at a time in a task.
SCORES = 2_000_000
BINS = 256


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch of equally long integer vectors, as exact doubles."""
    vectors = batch.column("vector")
    width = len(vectors[0]) if len(vectors) else 0
    return batch.column("vec_id").to_numpy(zero_copy_only=False), vectors.flatten().to_numpy().reshape(-1, width).astype(float)


def _scores(batches: Iterator[pa.RecordBatch], queries: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidate ids and their scores, a row for each candidate; a query's own row is -inf."""
    at_once = max(1, SCORES // max(1, len(ids)))
    for batch in batches:
        for begin in range(0, batch.num_rows, at_once):
            found, vectors = _vectors(batch.slice(begin, at_once))
            scores = vectors @ queries.T
            scores[found[:, None] == ids[None, :]] = -np.inf
            yield found, scores


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows of `vectors` (vec_id, embedding) with floor(scale * x) of every component x.

    Leaves out rows whose id or vector is null or empty, or has a null or non-finite component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def nearest(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The `k` candidates with the highest inner products for every query.

    Both tables have vec_id and vector (array of long, equally long everywhere, inner products
    below 2^53). A query's own vec_id is no candidate. Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller vec_id, and a query gets fewer rows if there are fewer
    candidates. Queries are taken in blocks of `QUERY_BLOCK`, each with its own sweeps.
    """
    spark = candidates.sparkSession
    total = queries.count()
    blocks = max(1, -(-total // QUERY_BLOCK))
    result = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        batches = part.to_batches()
        if not batches:
            continue
        ids, vectors = _vectors(batches[0])
        shared = spark.sparkContext.broadcast((ids, vectors))
        cut = _kth_scores(candidates, shared, k)
        best = written(_at_least(candidates, shared, cut, k), "nearest")
        result = best if result is None else result.unionByName(best)
    if result is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _kth_scores(candidates: DataFrame, shared, k: int) -> np.ndarray:
    """The k-th highest score of every query, or its lowest if it has fewer candidates."""
    queries = len(shared.value[0])
    # |a b| <= |a| |b|: no score lies beyond the product of the largest norms.
    largest = candidates.select(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("m")).first()["m"] or 0.0
    reach = np.ceil(np.sqrt(largest) * np.sqrt((shared.value[1] ** 2).sum(axis=1))) + 1
    low = -reach
    span = 2 * reach + 1  # scores from low to below low + span are in view
    width = np.ceil(span / BINS)
    above = np.zeros(queries, np.int64)  # candidates known to score higher than the bins in view
    while True:
        view = candidates.sparkSession.sparkContext.broadcast((low, span, width))

        def count(batches: Iterator[pa.RecordBatch], view=view) -> Iterator[pa.RecordBatch]:
            ids, vectors = shared.value
            low, span, width = view.value
            seen = np.zeros(len(ids) * BINS, np.int64)
            for _, scores in _scores(batches, vectors, ids):
                inside = (scores >= low) & (scores < low + span)
                numbers = np.floor((scores - low) / width) + np.arange(len(ids)) * BINS
                seen += np.bincount(numbers[inside].astype(np.int64), minlength=len(seen))
            filled = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"bin": filled, "n": seen[filled]})

        found = candidates.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(queries * BINS, np.int64)
        counts[found["bin"].to_numpy()] = found["n"].to_numpy()
        counts = counts.reshape(queries, BINS)
        from_top = above[:, None] + counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        enough = from_top >= k
        chosen = np.where(enough.any(axis=1), BINS - 1 - enough[:, ::-1].argmax(axis=1), (counts > 0).argmax(axis=1))
        rows = np.arange(queries)
        above = from_top[rows, chosen] - counts[rows, chosen]
        low = low + chosen * width
        if (width <= 1).all():
            return low
        span, width = width, np.ceil(width / BINS)


def _at_least(candidates: DataFrame, shared, cut: np.ndarray, k: int) -> DataFrame:
    """Candidates that score at least `cut`, at most the best k of each task and query."""
    cut_for_all = candidates.sparkSession.sparkContext.broadcast(cut)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shared.value
        query, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for candidate, scores in _scores(batches, vectors, ids):
            row, column = np.nonzero((scores >= cut_for_all.value) & np.isfinite(scores))
            query = np.concatenate([query, column])
            found = np.concatenate([found, candidate[row]])
            score = np.concatenate([score, scores[row, column].astype(np.int64)])
            order = np.lexsort((found, -score, query))
            query, found, score = query[order], found[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            query, found, score = query[rank < k], found[rank < k], score[rank < k]
        yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": found, "score": score})

    return candidates.mapInArrow(pick, "query_id long, vec_id long, score long")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 256)
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
