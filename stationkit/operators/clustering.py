"""Station clustering with MLlib k-means: geographic clusters and one-dimensional zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 20_220_101
FIT_PARTITIONS = 32


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an unscaled feature vector; rows with a null feature are dropped."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df.where(cond))


def kmeans_assign(
    df: DataFrame,
    cols: Sequence[str],
    k: int,
    seed: int = DEFAULT_SEED,
    max_iter: int = 20,
    tol: float = 1e-4,
    must_converge: bool = False,
) -> tuple[DataFrame, list]:
    """Fit k-means on `cols` and add `cluster`; returns the labelled rows and the centres.

    The input is persisted for the iterations and released after the fit. With fewer
    distinct points than k, fewer clusters come back. Clusters are numbered by their centres, in
    ascending order. Rows are dealt by their values and sorted, so the same points give the same
    clusters whatever the partitions of `df`.
    """
    points = df.select(*cols).repartition(FIT_PARTITIONS, *cols).sortWithinPartitions(*cols)
    feats = assemble_features(points, cols).persist()
    try:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster"
        ).fit(feats)
    finally:
        feats.unpersist()
    if model.summary.numIter >= max_iter and must_converge:
        raise RuntimeError(f"k-means on {list(cols)} did not converge in {max_iter} iterations")
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=centres.__getitem__)
    number = [0] * len(order)
    for rank, i in enumerate(order):
        number[i] = rank
    labelled = model.transform(assemble_features(df, cols)).drop("features")
    numbers = F.array(*map(F.lit, number))
    return labelled.withColumn("cluster", numbers[F.col("cluster")].cast("int")), [centres[i] for i in order]


def geo_clusters(stations: DataFrame, k: int = 2000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster stations on (lat, lon) in plain degrees: station rows plus `cluster`."""
    labelled, _ = kmeans_assign(stations, ["lat", "lon"], k, seed)
    return labelled


def value_zones(
    df: DataFrame, col: str, k: int = 10, seed: int = DEFAULT_SEED, max_iter: int = 500, tol: float = 1e-10
) -> DataFrame:
    """One-dimensional k-means zones of `col`, run to convergence, numbered 0, 1, … by
    ascending centre; adds `cluster` (zone number) and `n_stations` (zone size)."""
    zoned, _ = kmeans_assign(df, [col], k, seed, max_iter, tol, must_converge=True)
    return zoned.join(F.broadcast(cluster_sizes(zoned)), "cluster")  # one row for each of k zones


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Stations per cluster."""
    return assignments.groupBy("cluster").agg(F.count("*").alias("n_stations"))
