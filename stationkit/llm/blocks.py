"""Corpus-wide counts of word sequences without a row for each word.

Documents are written once as blocks of a few megabytes. Each block asks for the corpus totals
of its distinct keys (hashes of words or word sequences) with one row for each range of keys;
each range adds up what all blocks sent and answers them in the same order. So a key that
fills a third of the corpus costs no more than any other, and no table of all keys is ever
held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.text import Words, return_freed_memory, split_words, text_slices
from stationkit.sizing import written

# Bytes of text in a block.
BLOCK_BYTES = 8 << 20

Counted = tuple[np.ndarray, np.ndarray]


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array of 64-bit integers; small numbers take little room."""
    planes = np.ascontiguousarray(values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(-1)


def text_blocks(docs: DataFrame) -> DataFrame:
    """Write the rows of `docs` (with a column text) as a table of blocks: block, rows.

    `rows` is a compressed Arrow stream with all columns; `read_block` gives it back.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_freed_memory()
        number = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for part in held:
                    stream.write_batch(part)
            return pa.RecordBatch.from_pydict({"block": [number], "rows": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            for part in text_slices(batch, limit=BLOCK_BYTES // 4):
                held.append(part)
                size += part.column("text").nbytes
                if size >= BLOCK_BYTES:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    return written(docs.mapInArrow(pack, "block long, rows binary"), "text-blocks", compression="none")


def read_block(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all().combine_chunks()


def block_words(table: pa.Table) -> Words:
    return split_words(pa.concat_arrays([pa.array([], pa.string()), *table["text"].chunks]))


def corpus_counts(blocks: DataFrame, count: Callable[[pa.Table], list[Counted]]) -> DataFrame:
    """Corpus totals of the keys of every block.

    `count` gives for a block one or more kinds of keys, each as sorted distinct unsigned keys
    and their counts. The result has rows (block, kind, bucket, totals, found, seen):
    `block_totals` puts those of a block together again, in the order of its keys. Summed over
    the rows of a kind, `found` is the number of keys with a total above 0 and `seen` the sum
    of their totals.
    """
    buckets = max(1, blocks.count() // 2)
    edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64((2**64 - 1) // buckets)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_freed_memory()
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                out = []
                for kind, (keys, counts) in enumerate(count(read_block(rows.as_py()))):
                    steps = np.diff(keys, prepend=np.uint64(0)).view(np.int64)
                    for bucket, (a, b) in enumerate(pairwise([0, *np.searchsorted(keys, edges).tolist(), len(keys)])):
                        if a < b:
                            steps[a] = keys[a].view(np.int64)
                            out.append((bucket, block, kind, squeeze(steps[a:b]), squeeze(counts[a:b])))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["bucket", "block", "kind", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        out = []
        for kind in set(table["kind"].to_pylist()):
            rows = table.filter(pa.compute.equal(table["kind"], kind))
            keys = [np.cumsum(expand(x.as_py()).view(np.uint64)) for x in rows["keys"]]
            ends = np.cumsum([len(x) for x in keys])
            distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(which, np.concatenate([expand(x.as_py()) for x in rows["counts"]])).astype(np.int64)
            answers = np.split(totals[which], ends[:-1])
            found, seen = int((totals > 0).sum()), int(totals.sum())
            for i, (block, own) in enumerate(zip(rows["block"].to_pylist(), answers)):
                out.append((block, kind, rows["bucket"][i].as_py(), squeeze(own), 0 if i else found, 0 if i else seen))
        return pa.table([pa.array(x) for x in zip(*out)], ["block", "kind", "bucket", "totals", "found", "seen"])

    asked = blocks.mapInArrow(ask, "bucket long, block long, kind long, keys binary, counts binary")
    return asked.groupBy("bucket").applyInArrow(answer, "block long, kind long, bucket long, totals binary, found long, seen long")


def block_totals(answers: pa.Table, kind: int) -> np.ndarray:
    """The totals that a block got for its keys of one kind, in the order of the keys."""
    rows = sorted(
        (bucket, totals)
        for k, bucket, totals in zip(*(answers[c].to_pylist() for c in ("kind", "bucket", "totals"))) if k == kind
    )
    return np.concatenate([np.zeros(0, np.int64), *(expand(totals) for _, totals in rows)])


def with_answers(blocks: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run `work` on the rows of every block and the rows of `answers` that belong to it."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)
