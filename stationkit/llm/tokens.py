"""Byte-level BPE token ids of whole text columns.

Tokens never cross from a word into the white space after it, so a text's ids are those of
its words, each with the white space before it. Each distinct word is therefore encoded
once and then looked up. Texts for which that doesn't hold (other white space than the ASCII
characters, the names of special tokens) are encoded whole.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa

from stationkit.llm.text import IS_SPACE, hash_spans, text_bytes

# How the vocabulary's texts are cut before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Distinct words whose ids are remembered from slice to slice, at about 50 bytes each.
KEPT_WORDS = 1_500_000


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate the runs of `values` that begin at `start` and have `length` entries."""
    begins = np.cumsum(length) - length
    return values[np.repeat(start - begins, length) + np.arange(length.sum())]


class TextEncoder:
    """Encodes text columns with the vocabulary files `byte_bpe_50k.*` of a folder."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's first id; null is empty."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        space = IS_SPACE[data]
        begins = np.zeros(len(data), bool)
        begins[1:] = space[1:] & ~space[:-1]
        whole = _irregular(data, offsets)
        for i in np.flatnonzero(whole):
            begins[offsets[i]: offsets[i + 1]] = False
        filled = np.diff(offsets) > 0
        begins[offsets[:-1][filled]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))

        hashes, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[place] != hashes
        if new.any():
            first = first[new]
            in_whole = whole[np.searchsorted(offsets, start[first], side="right") - 1]
            self._learn(hashes[new], data, start[first], end[first] - start[first], in_whole)
            place = np.searchsorted(self.known, hashes)
        place = place[which]
        out = gather(self.ids, self.begin[place], self.count[place])
        totals = np.append(0, np.cumsum(self.count[place]))
        first = totals[np.searchsorted(start, offsets)]
        if len(self.known) > KEPT_WORDS:
            self._forget()
        return out, first

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray, whole: np.ndarray) -> None:
        """Encode new words (or whole irregular texts) and remember their ids by hash."""
        space = IS_SPACE[data]
        alone = whole | ~space[start] | space[start + size - 1]
        ids = [self.ids]
        done = len(self.ids)
        begin, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        joined = np.flatnonzero(~alone)
        if len(joined):
            text = gather(data, start[joined], size[joined]).tobytes().decode()
            ids.append(np.array(self.words.encode_ordinary(text), np.uint32))
            ends = np.searchsorted(np.cumsum(self.sizes[ids[-1]]), np.cumsum(size[joined])) + 1
            begin[joined] = np.append(0, ends[:-1]) + done
            count[joined] = np.diff(ends, prepend=0)
            done += len(ids[-1])
        separate = np.flatnonzero(alone)
        texts = [data[start[i]: start[i] + size[i]].tobytes().decode() for i in separate]
        for i, found in zip(separate, self.whole.encode_batch_fast(texts, add_special_tokens=False)):
            ids.append(np.array(found.ids, np.uint32))
            begin[i], count[i] = done, len(ids[-1])
            done += len(ids[-1])
        order = np.argsort(np.concatenate([self.known, hashes]), kind="stable")
        self.known = np.concatenate([self.known, hashes])[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.ids = np.concatenate(ids)


def _irregular(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have white space beyond ASCII or may name a special token ("<|")."""
    a = data[:-1]
    b = data[1:]
    c = np.append(data[2:], np.uint8(0))[: len(b)]
    found = (a == 0x3C) & (b == 0x7C)
    found |= (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
    found |= (a == 0xE1) & (b == 0x9A) & (c == 0x80)
    found |= (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    found |= (a == 0xE2) & (b == 0x81) & (c == 0x9F)
    found |= (a == 0xE3) & (b == 0x80) & (c == 0x80)
    out = np.zeros(len(offsets) - 1, bool)
    out[np.searchsorted(offsets, np.flatnonzero(found), side="right") - 1] = True
    return out
