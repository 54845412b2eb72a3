"""A quality classifier: logistic regression over hashed word n-grams.

Features are the hashes of words and word pairs, and of the same after each word is replaced
by its shape (length, capitals, symbols, whether it repeats the word before). Shapes let the
model judge words that no labelled text has. Weights are trained with follow-the-regularised-
leader updates, one document at a time, on a bounded sample of labelled documents; scoring is
a sparse dot product over the whole of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.text import Words, hash_windows, mix, split_words, sums, text_slices

# Feature numbers are hashes of this many bits; the last number is the intercept.
FEATURE_BITS = 18
# Labelled documents that a model is trained on, about. More labels are sampled by hash.
TRAINING_DOCUMENTS = 12_000


def _any_in(words: Words, chars: str) -> np.ndarray:
    wanted = np.zeros(256, bool)
    wanted[list(chars.encode())] = True
    total = np.append(0, np.cumsum(wanted[words.data]))
    return total[words.end] - total[words.start]


def features(words: Words) -> np.ndarray:
    """Feature numbers, four for each word: word, pair, shape, pair of shapes.

    The last word of a document has no pair; its two pair features are the intercept's number.
    """
    n = len(words.start)
    if not n:
        return np.zeros((0, 4), np.int64)
    hashes = words.hashes(lower=True)
    document = words.document
    repeats = np.zeros(n, bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
    length = np.minimum(words.end - words.start, 15) // 3
    capitals = np.minimum(_any_in(words, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 2)
    symbols = np.minimum(_any_in(words, "#*$%&|<>{}[]=_~^\\"), 2)
    ends = np.minimum(_any_in(words, ".,;:!?"), 2)
    shape = mix((((length * 3 + capitals) * 3 + symbols) * 3 + ends) * 2 + repeats + 1)
    out = np.full((n, 4), 1 << FEATURE_BITS, np.int64)
    shift = np.uint64(64 - FEATURE_BITS)
    for column, values in ((0, hashes), (2, shape)):
        out[:, column] = values >> shift
        begin, pairs = hash_windows(values, 2, words.first)
        out[begin, column + 1] = mix(pairs + np.uint64(column)) >> shift
    return out


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each labelled text with their shares of its words."""
    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            found = features(words)
            numbers, shares = [], []
            for begin, end in zip(words.first[:-1], words.first[1:]):
                number, count = np.unique(found[begin:end], return_counts=True)
                numbers.append(number.astype(np.int32).tobytes())
                shares.append((count / max(end - begin, 1)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_pydict({
                "label": part.column("label"), "numbers": pa.array(numbers, pa.binary()), "shares": pa.array(shares, pa.binary()),
            })


def train(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    epochs: int = 3,
    rate: float = 0.5,
    smooth: float = 1.0,
    l1: float = 1e-4,
    l2: float = 1e-3,
) -> np.ndarray:
    """Weights from follow-the-regularised-leader updates over (numbers, shares, label)."""
    size = (1 << FEATURE_BITS) + 1
    z, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = z[at]
        step = (smooth + np.sqrt(squares[at])) / rate + l2
        return np.where(np.abs(pull) <= l1, 0.0, -(pull - np.sign(pull) * l1) / step)

    for _ in range(epochs):
        for numbers, shares, label in examples:
            now = weights(numbers)
            gradient = (1 / (1 + np.exp(-np.clip(now @ shares, -30, 30))) - label) * shares
            grown = squares[numbers] + gradient**2
            z[numbers] += gradient - (np.sqrt(grown) - np.sqrt(squares[numbers])) / rate * now
            squares[numbers] = grown
    return weights(slice(None))


def train_classifier(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Train on whole texts of about `most` rows of `labelled` (doc_id, text, label of 0 or 1).

    If there are more, rows are sampled by the hash of doc_id, so the sample doesn't depend on
    their order. Rows with a null label are ignored; without any row all weights are 0.
    """
    labelled = labelled.where("label is not null")
    share = most / max(most, labelled.count())
    rows = (
        labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
        .select("text", F.col("label").cast("int").alias("label"))
        .mapInArrow(_sample_features, "label int, numbers binary, shares binary").toLocalIterator()
    )
    examples = [
        (np.frombuffer(r["numbers"], np.int32), np.frombuffer(r["shares"], np.float32), r["label"]) for r in rows
    ]
    return train(examples).astype(np.float32)


def classify(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score every row of `docs` (doc_id, text): the probability of label 1.

    Returns doc_id and score. A null or empty text gets the score of the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shared.value
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                total = sums(weight[features(words)].sum(axis=1), words.first) / np.maximum(words.counts, 1)
                total[words.counts == 0] = weight[-1]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(total, -30, 30))),
                })

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    labelled = docs.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return classify(docs, train_classifier(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
