"""Packing tokenised documents into training sequences of fixed capacity.

Pieces are dealt to groups of bounded size, and each group is packed by best-fit decreasing.
Dual feasible functions then give a lower bound on the sequences that a group needs. A group
that meets its bound is certified and final; the others exchange their pieces and are packed
again, as long as that saves sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.text import text_slices
from stationkit.llm.tokens import TextEncoder
from stationkit.sizing import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
END_ID = 0
# Most pieces packed in one task; a group needs about 100 bytes for each.
GROUP_PIECES = 200_000


def tokenised_pieces(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut every document of `docs` (doc_id, text) into pieces of at most `capacity` tokens.

    A document is its token ids and an end id. Longer ones are cut from the end, so only the
    first piece may be shorter. Returns doc_id, piece (from 0), start (ids before it), length
    and the CRC-32 of its ids as little-endian unsigned 32-bit numbers. A null or empty text
    is the end id alone; repeated rows give repeated pieces. `tokenizer_dir` must exist on all
    executors and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(folder)
        for batch in batches:
            for part in text_slices(batch):
                ids, first = encoder.encode(part.column("text"))
                ids = np.insert(ids, first[1:], END_ID).astype("<u4")
                first = first + np.arange(len(first))
                rows = []
                for row, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    edges = [*range(end, begin, -capacity), begin][::-1]
                    rows += [
                        (row, i, a - begin, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))
                    ]
                row, piece, start, length, crc = map(np.array, zip(*rows))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "piece": piece.astype(np.int32),
                    "start": start, "length": length, "ids_crc32": crc,
                })

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: the longest first, each into the fullest bin that has room for it."""
    bins = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit i: some bin has room for exactly i more
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
        bins[item] = chosen
    return bins


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for `lengths`, from a family of dual feasible functions.

    For every limit up to half the capacity, items longer than the capacity less the limit
    count as full, items shorter than the limit as nothing, and the others as they are.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    number = np.append(0, np.cumsum(counts))
    total = np.append(0, np.cumsum(counts * np.arange(capacity + 1)))
    limit = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - limit + 1]
    between = total[capacity - limit + 1] - total[limit]
    return int((full + -(-between // capacity)).max())


def _filler(capacity: int, number: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group of pieces; `gap` is what it uses beyond its lower bound."""

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins = best_fit(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        rows, bins, lengths = rows.iloc[order], bins[order], lengths[order]
        before = np.cumsum(lengths) - lengths
        opens = np.flatnonzero(np.diff(bins, prepend=-1))
        first_id = (number << 58) + (int(rows["_group"].iloc[0]) << 32)
        return rows.drop(columns="_group").assign(
            sequence_id=first_id + bins,
            offset=before - before[opens][bins],
            gap=int(bins[-1]) + 1 - fewest_bins(lengths, capacity),
        )

    return fill


def pack(pieces: DataFrame, capacity: int = 2048, rounds: int = 4) -> DataFrame:
    """Assign every row of `pieces` (with `length` from 1 to `capacity`) to a sequence.

    Adds sequence_id (any distinct numbers) and offset, the piece's place in its sequence;
    pieces lie there without gaps from 0. Other columns are kept, an empty table stays empty.
    """
    columns = pieces.columns
    packed_schema = pieces.select("*", *[F.lit(0).cast("long").alias(c) for c in ("sequence_id", "offset", "gap")]).schema
    final, waiting, saved_from = None, pieces, None
    for number in range(rounds):
        groups = max(1, -(-waiting.count() // GROUP_PIECES))

        dealt = waiting.withColumn("_group", F.pmod(F.xxhash64(F.lit(number), *columns), F.lit(groups)))
        packed = written(dealt.groupBy("_group").applyInPandas(_filler(capacity, number), packed_schema), "packed")
        used = packed.select("sequence_id").distinct().count()
        if saved_from is not None and used >= saved_from[1]:
            packed, used = saved_from  # no sequence saved: the earlier packing stands
            return final.unionByName(packed).drop("gap") if final else packed.drop("gap")
        certified, open_ = packed.where("gap = 0"), packed.where("gap > 0")
        left = open_.select("sequence_id").distinct().count()
        if not left or groups == 1 or number == rounds - 1:
            return (final.unionByName(packed) if final else packed).drop("gap")
        final = final.unionByName(certified) if final else certified
        saved_from, waiting = (open_, left), open_.select(*columns)
    return final.drop("gap")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(written(tokenised_pieces(docs), "token-pieces"))
