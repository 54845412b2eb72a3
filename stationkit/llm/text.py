"""Words and hashes of whole Arrow text columns, computed with numpy array operations.

Every function treats a column of texts as one UTF-8 buffer with document offsets, so the
cost per document is a few array operations, not a Python loop over its words. Words are
maximal runs of characters other than space, tab and the ASCII line breaks.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time. A document is never cut, so a longer one is a slice alone.
SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def return_freed_memory() -> None:
    """Give freed memory back to the system now, and that of large arrays from now on.

    Python workers serve one task after another. By default the C library keeps what is freed, so
    a worker would hold the most that any of its tasks needed.
    """
    library = ctypes.CDLL(None)
    if hasattr(library, "mallopt"):
        library.mallopt(-3, 1 << 20)  # M_MMAP_THRESHOLD: larger arrays get pages of their own
        library.malloc_trim(0)
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser), so that any of them can
    serve as a key, a bucket number or a random draw."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def draws(n: int, stream: int = 0) -> np.ndarray:
    """`n` fixed odd 64-bit multipliers; another `stream` gives others."""
    counter = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(counter + np.uint64(stream * 0x632BE59BD9B4E019 % 2**64)) | np.uint64(1)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices of about `limit` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin = 0
    total = np.cumsum(sizes, dtype=np.int64)
    while begin < batch.num_rows:
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of several documents: byte spans in `data`, and for each document the number of
    its first word (`first` has one entry more than there are documents)."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """Number of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return hash_spans(LOWER[self.data] if lower else self.data, self.start, self.end)


def split_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    inside = ~IS_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = False
    after[filled[1:] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, at_once: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of each non-empty span of `data`: a sum of values times position multipliers."""
    out = np.zeros(len(start), np.uint64)
    for i in range(0, len(start), at_once):
        begin, length = start[i: i + at_once], (end - start)[i: i + at_once]
        begins = np.cumsum(length) - length
        position = np.arange(begins[-1] + length[-1]) - np.repeat(begins, length)
        values = data[position + np.repeat(begin, length)].astype(np.uint64) + np.uint64(1)
        values *= draws(int(length.max()))[position]
        out[i: i + at_once] = mix(np.add.reduceat(values, begins) + length.astype(np.uint64))
    return out


def hash_windows(hashes: np.ndarray, size: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `size` consecutive words that lies within one document.

    Returns the number of each run's first word and its hash.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(draws(size, stream=1)):
        total += hashes[i: n + i] * factor
    last = np.repeat(first[1:], np.diff(first))[:n] - size
    begin = np.flatnonzero(np.arange(n) <= last)
    return begin, mix(total[begin])


def covered(begin: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of `n` words lie in one of the runs of `size` words that start at `begin`."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, begin, 1)
    np.add.at(edge, begin + size, -1)
    return np.cumsum(edge[:-1]) > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of `values` between each two neighbouring entries of `first`."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[first[1:]] - total[first[:-1]]
