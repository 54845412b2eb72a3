"""Size checks for broadcast joins and the shared folder for materialised tables."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows, that a join broadcasts. Station catalogues hold about 10^5
# stations and cluster or fit tables fewer rows still; at about 60 bytes per catalogue
# row this keeps a broadcast near 60 MB per executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Rows that a task groups at a time; their hash tables take about 200 MB.
TASK_ROWS = 500_000
# Partitions of a table that a task writes at once; if it has more, it sorts the rest.
OPEN_PARTITIONS = 100


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast when a count proves it has at most `max_rows` rows.

    The count runs one cheap job on the (small) side. Above the bound the frame is
    returned unhinted, so Spark falls back to a shuffled join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *keys: str, rows: int = TASK_ROWS) -> DataFrame:
    """Deal `df` to tasks by `keys`, about `rows` rows to each, however large the table is.

    For grouping by keys that hardly repeat: grouping within the tasks that read the table would
    hold all their rows and merge few. What follows and groups by `keys`, with or without more
    columns, needs no other shuffle.
    """
    return df.repartition(max(1, math.ceil(df.count() / rows)), *keys)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, a task that writes a partitioned table keeps a file open for each partition.

    Without it, Spark sorts all rows of a task by partition before it writes the first.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS))


def skippable_times(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Parquet files are written with the least and greatest of their timestamps.

    A filter on a time then skips files and row groups of other times. Spark's default timestamp
    format has no such statistics, so that every row is read.
    """
    return _setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def adaptive(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Spark fits the tasks after a shuffle to the size of its data.

    A streaming query turns that off for its session. Jobs on a micro-batch then run as many
    tasks as there are shuffle partitions, however few rows there are, and ignore "rebalance".
    """
    return _setting(spark, "spark.sql.adaptive.enabled", "true")


def shared_folder(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that every executor can reach.

    Taken from the session's `spark.checkpoint.dir`. When it is unset and Spark runs in
    local mode, a fresh folder under the system temporary directory is created and
    registered as the checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="stationkit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder for a materialised table."""
    return f"{shared_folder(spark)}/stationkit/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` as a new Parquet table in the shared folder and read it back.

    What follows reads the table, so a lost executor costs only the tasks that it ran, and a
    result used twice is computed once.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a `file:` scheme so plain-file helpers can use the path."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark resolves it on."""
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself, such as a staging copy, through Hadoop's
    file system so it works for any scheme. Never call it on a path given by a user."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)
