"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. `run` applies them in order to
the table of documents and writes every result before the next stage reads it, so a stage works
on what its predecessor kept and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.llm.columns import with_only_text
from stationkit.llm.near_copies import keep_one_of_each
from stationkit.llm.packing import pack, tokenised_pieces
from stationkit.llm.personal_data import sanitise
from stationkit.llm.quality_rules import good_documents
from stationkit.llm.repeated_passages import remove_repeats
from stationkit.sizing import written


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that came before, and drop documents of which nothing is left."""
    return with_only_text(
        docs, lambda texts: remove_repeats(texts).where((F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0))
    )


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by the name of their kind."""
    return with_only_text(docs, sanitise)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack(written(tokenised_pieces(docs), "token-pieces"))


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
