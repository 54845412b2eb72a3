"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a word into pieces form a lattice. Forward filtering sums the probability of
all cuts up to each place, backward sampling then draws a cut from the end with its exact
probability. Each distinct word is filtered once; all its occurrences are sampled together, each
with random numbers from the row's key and its place, so a text is always cut the same way.
Every byte is a piece of its own as a last resort, and decoding restores every text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.text import draws, hash_spans, mix, text_bytes, text_slices
from stationkit.llm.tokens import gather

SPACE = "▁"  # stands for a space in the vocabulary


class PieceSampler:
    """Samples segmentations with a byte-pair vocabulary with a piece for every byte.

    Such a vocabulary ranks its pieces by frequency but has no probabilities; the one of rank r
    is taken to have a share of 1 / (r + 1), by Zipf's law, to the power `sharpness`.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.bytes: list[bytes] = [b""] * model.get_piece_size()
        self.byte_ids = np.zeros(256, np.int64)
        whole = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes[i] = piece.replace(SPACE, " ").encode()
                whole.append(i)
        self.sizes = np.array([len(b) for b in self.bytes])
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(self.bytes), np.uint8)
        whole = np.array(whole)
        self.byte_score = -sharpness * 2 * np.log(len(self.bytes))

        # Pieces and their beginnings by hash: a place is followed only while a piece may match.
        hashes = hash_spans(self.data, self.begin[whole], self.begin[whole] + self.sizes[whole])
        order = np.argsort(hashes)
        self.known, self.ids = hashes[order], whole[order]
        self.scores = -sharpness * np.log1p(-np.array([model.get_score(int(i)) for i in self.ids]))
        begin = np.repeat(self.begin[whole], self.sizes[whole])
        size = np.concatenate([np.arange(1, n + 1) for n in self.sizes[whole]])
        self.beginnings = np.unique(hash_spans(self.data, begin, begin + size))
        self.filters = [np.bincount((h >> np.uint64(44)).astype(np.int64), minlength=1 << 20) > 0 for h in (self.known, self.beginnings)]

    def _edges(self, data: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces found in `data` as (begin, end, id, score); none goes beyond `last`."""
        at = np.arange(len(data))
        edges = [(at, at + 1, self.byte_ids[data], np.full(len(data), self.byte_score))]
        total = np.zeros(len(data), np.uint64)
        factors = draws(int(self.sizes.max()))
        for size, factor in enumerate(factors, 1):
            at = at[at + size <= last[at]]
            total[at] += (data[at + size - 1].astype(np.uint64) + np.uint64(1)) * factor
            hashes = mix(total[at] + np.uint64(size))
            short = (hashes >> np.uint64(44)).astype(np.int64)  # most misses end here
            hit, begins = (np.flatnonzero(f[short]) for f in self.filters)
            place = np.minimum(np.searchsorted(self.known, hashes[hit]), len(self.known) - 1)
            same = self.known[place] == hashes[hit]
            hit, place = hit[same], place[same]
            edges.append((at[hit], at[hit] + size, self.ids[place], self.scores[place]))
            at = at[begins]
            if not len(at):
                break
        return tuple(map(np.concatenate, zip(*edges)))

    def encode(self, column: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row and the number of each text's first; `keys` seed them.

        As usual for such vocabularies, a space is put before each text that isn't empty.
        """
        data, offsets = text_bytes(column)
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)
        offsets = offsets + np.append(0, np.cumsum(filled))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        space = data == 32
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[offsets[:-1][filled]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(data))
        _, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        size = (end - start)[first]
        words = gather(data, start[first], size)
        word_end = np.cumsum(size)
        word_begin = word_end - size

        # Forward: the log probability of all cuts of a word up to each place within it.
        a, b, piece, score = self._edges(words, np.repeat(word_end, size))
        node = np.arange(len(words)) - np.repeat(word_begin, size) + 1  # place within its word
        order = np.argsort(node[b - 1] * (len(words) + 1) + b, kind="stable")
        a, b, piece, score = a[order], b[order], piece[order], score[order]
        total = np.zeros(len(words) + 1)
        level = np.flatnonzero(np.diff(node[b - 1], prepend=0))
        opening = np.zeros(len(words) + 1, bool)
        opening[word_begin] = True
        chance = np.empty(len(a))
        for i, j in zip(level, np.append(level[1:], len(a))):
            value = np.where(opening[a[i:j]], 0.0, total[a[i:j]]) + score[i:j]
            nodes = np.flatnonzero(np.diff(b[i:j], prepend=-1))
            summed = np.logaddexp.reduceat(value, nodes)
            total[b[i:j][nodes]] = summed
            chance[i:j] = np.exp(value - np.repeat(summed, np.diff(np.append(nodes, j - i))))

        # Backward: from the end of each occurrence, draw the piece that ends there.
        order = np.argsort(b - chance / 2, kind="stable")
        a, b, piece = a[order], b[order], piece[order]
        upto = np.cumsum(chance[order])
        ends_at = np.searchsorted(b, np.arange(len(words) + 2))
        upto -= np.append(0.0, upto)[ends_at[b]]
        upto[ends_at[b + 1] - 1] = 2.0  # the last one takes what rounding leaves
        row_key = np.repeat(mix(keys.astype(np.uint64)), np.diff(offsets))
        begins = np.repeat(offsets[:-1], np.diff(offsets))
        found = np.full(len(data), -1, np.int32)
        at, shift = word_end[which], start - word_begin[which]
        while len(at):
            place = at + shift - 1
            random = mix(row_key[place] + (place - begins[place]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            random = (random >> np.uint64(11)) / 2.0**53
            drawn = ends_at[at]
            later = np.flatnonzero(upto[drawn] <= random)
            while len(later):  # few: the likeliest pieces come first
                drawn[later] += 1
                later = later[upto[drawn[later]] <= random[later]]
            found[place] = piece[drawn]
            at = a[drawn]
            left = ~opening[at]
            at, shift = at[left], shift[left]
        return found[found >= 0], np.append(0, np.cumsum(found >= 0))[offsets]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts and the offset of each; undoes `encode`."""
        data = gather(self.data, self.begin[ids], self.sizes[ids])
        offsets = np.append(0, np.cumsum(self.sizes[ids]))[first]
        filled = np.diff(offsets) > 0
        return np.delete(data, offsets[:-1][filled]), offsets - np.append(0, np.cumsum(filled))


def _path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, seed: int = 0, sharpness: float = 1.0, model: str | None = None) -> DataFrame:
    """Cut every text of `docs` (doc_id, text) into pieces, sampled by `seed` and doc_id.

    Returns doc_id, pieces (array of int) and lossless: whether the pieces decode to exactly this
    text. A null text has null for both, an empty one no pieces; repeated rows are cut alike.
    `model` is a vocabulary file that all executors can read and defaults to
    `piece_bpe_32k.model` in the folder TOKENIZER_DIR.
    """
    path = _path(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(path, sharpness)
        for batch in batches:
            for part in text_slices(batch):
                text = part.column("text")
                ids, first = sampler.encode(text, part.column("key").to_numpy().view(np.uint64))
                pieces = pa.ListArray.from_arrays(
                    pa.array(first, pa.int32()), pa.array(ids, pa.int32()), mask=text.is_null()
                )
                data, offsets = text_bytes(text)
                decoded, ends = sampler.decode(ids, first)
                same = [decoded[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "pieces": pieces,
                    "lossless": pa.array(same, pa.bool_(), mask=text.is_null().to_numpy(zero_copy_only=False)),
                })

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    return keyed.mapInArrow(run, "doc_id long, pieces array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Texts of the rows of `encoded` (doc_id, pieces), as doc_id and text; null stays null."""
    path = _path(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(path)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                pieces = part.column("pieces")
                counts = pa.compute.fill_null(pa.compute.list_value_length(pieces), 0).to_numpy()
                data, offsets = sampler.decode(pieces.flatten().to_numpy(), np.append(0, np.cumsum(counts)))
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "text": pa.array(texts, pa.string(), mask=pieces.is_null().to_numpy(False)),
                })

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_pieces(docs).withColumn("n_pieces", F.size("pieces"))
