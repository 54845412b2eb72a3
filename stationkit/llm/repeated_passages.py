"""Removing passages that repeat earlier text of the corpus.

A passage is a run of at least `window` words. Its shards of reference text are found by their
content: every run of words has an anchor, the shorter run within it with the smallest hash,
and equal runs have equal anchors. Text whose anchors occur once is done with. The rest is sent
to the shard of its anchor, where a suffix automaton of the earlier text gives the matching
statistics of the later: how long a run ending at each word has been seen before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.blocks import block_totals, block_words, corpus_counts, read_block, text_blocks, with_answers
from stationkit.llm.text import Words, hash_spans, hash_windows, mix
from stationkit.llm.tokens import gather

# Anchors that occur more often don't make a shard of their own. Each run of words that has one
# goes to a shard by its whole content, so no shard holds all neighbours of a frequent phrase.
FREQUENT = 500


class SuffixAutomaton:
    """All runs of words of the texts added so far, with the place where each first ended."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first_end = [-1]
        self.last = 0
        self.size = 0

    def _extend(self, word: object) -> None:
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[self.last] + 1)
        self.first_end.append(self.size)
        self.link.append(0)
        self.size += 1
        at, self.last = self.last, new
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return
        found = self.next[at][word]
        if self.length[found] > self.length[at] + 1:
            split = len(self.next)
            self.next.append(self.next[found].copy())
            self.length.append(self.length[at] + 1)
            self.first_end.append(self.first_end[found])
            self.link.append(self.link[found])
            self.link[found] = split
            while at >= 0 and self.next[at].get(word) == found:
                self.next[at][word] = split
                at = self.link[at]
            found = split
        self.link[new] = found

    def add(self, words: list[bytes]) -> int:
        """Add a text; returns the place of its first word."""
        self._extend(self.size)  # a number ends the text before: no run goes across
        begin = self.size
        for word in words:
            self._extend(word)
        return begin

    def seen(self, words: list[bytes], window: int) -> Iterator[tuple[int, int]]:
        """For each run of `window` words that was added: its last word, and where it first ended."""
        at = matched = 0
        for end, word in enumerate(words):
            while at and word not in self.next[at]:
                at = self.link[at]
                matched = self.length[at]
            if word not in self.next[at]:
                continue
            at = self.next[at][word]
            matched += 1
            if matched >= window:
                while self.length[self.link[at]] >= window:
                    at = self.link[at]
                matched = window
                yield end, self.first_end[at]


def repeats(texts: Iterator[list[bytes]], window: int) -> Iterator[list[tuple[int, int]]]:
    """For each text, the spans of words in runs of `window` words that also start earlier.

    Earlier means in a text before it, or before in the same text.
    """
    automaton = SuffixAutomaton()
    for words in texts:
        ends = [end for end, _ in automaton.seen(words, window)]
        if len(ends) < len(words) - window + 1:
            begin = automaton.add(words)
            if len(set(words)) <= len(words) - window:  # else no run can repeat within the text
                ends = [end for end, first in automaton.seen(words, window) if first < begin + end]
        spans: list[tuple[int, int]] = []
        for end in ends:
            if spans and end - window < spans[-1][1]:
                spans[-1] = (spans[-1][0], end + 1)
            else:
                spans.append((end - window + 1, end + 1))
        yield spans


def _anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and anchor of every run of `window` words; and all hashes anchors are among."""
    size = max(1, 2 * window // 5)
    begin, short = hash_windows(hashes, size, words.first)
    least = np.full(len(hashes), np.uint64(2**64 - 1))
    least[begin] = short
    reach, wanted = 1, window - size + 1
    while reach < wanted:  # least[i] is the smallest of the `reach` hashes from i on
        step = min(reach, wanted - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    last = np.repeat(words.first[1:], words.counts) - window
    run = np.flatnonzero(np.arange(len(hashes)) <= last)
    return run, least[run], short


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Cut words from every text that lie in a run of `window` words which also starts earlier.

    Earlier is in a row with a smaller doc_id (null last; equal ones in any order), or before in
    the same text. Runs are judged on the input, not on what is left of it. Keeps all rows and
    columns of `docs` (doc_id, text, others), with n_words (before) and n_removed added in place
    of any such columns. Null and empty texts stay as they are.
    """
    docs = docs.drop("n_words", "n_removed")
    blocks = text_blocks(docs)

    def count(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        words = block_words(table)
        _, anchor, short = _anchors(words, words.hashes(), window)
        keys, counts = np.unique(short, return_counts=True)
        anchor = np.unique(anchor)
        return [(anchor, counts[np.searchsorted(keys, anchor)])]

    def route(block: pa.Table, answers: pa.Table) -> pa.Table:
        """Runs of words with a repeated anchor, each text once for a block.

        Its later copies in the block are repeats for certain and come without words.
        """
        table = read_block(block["rows"][0].as_py())
        words = block_words(table)
        hashes = words.hashes()
        run, anchor, _ = _anchors(words, hashes, window)
        total = block_totals(answers, 0)[np.unique(anchor, return_inverse=True)[1]]
        run, anchor, total = run[total > 1], anchor[total > 1], total[total > 1]
        opens = np.ones(len(run), bool)
        opens[1:] = (np.diff(run) != 1) | (anchor[1:] != anchor[:-1]) | (total[1:] > FREQUENT)
        at = np.flatnonzero(opens)
        begin, end = run[at], run[np.append(at[1:], len(run))[: len(at)] - 1] + window
        content = hash_spans(hashes, begin, end)
        shard = np.where(total[at] > FREQUENT, content, anchor[at])
        row = np.searchsorted(words.first, begin, side="right") - 1
        ids = table["doc_id"].to_numpy() if not table["doc_id"].null_count else np.array(
            [2**63 - 1 if i is None else i for i in table["doc_id"].to_pylist()], np.int64
        )
        order = np.lexsort((begin, row, ids[row]))
        row, begin, end, shard, content = row[order], begin[order], end[order], shard[order], content[order]
        new = np.zeros(len(order), bool)
        new[np.unique(content + shard, return_index=True)[1]] = True
        shard[~new] = mix(shard[~new] + np.arange((~new).sum(), dtype=np.uint64))  # they need no company
        start = words.start[begin]
        length = np.where(new, words.end[end - 1] - start, 0)
        offsets = pa.array(np.append(0, np.cumsum(length)), pa.int32())
        texts = pa.Array.from_buffers(
            pa.binary(), len(order), [None, offsets.buffers()[1], pa.py_buffer(gather(words.data, start, length).tobytes())]
        )
        return pa.table({
            "shard": shard.view(np.int64), "doc_id": ids[row], "block": np.repeat(block["block"].to_numpy(), len(row)),
            "row": row, "begin": begin - words.first[row], "size": end - begin, "words": texts,
        })

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("shard", "block", "row", "begin", "size", "words")))

        out = []
        for _, shard in groupby(rows(), itemgetter(0)):
            texts = []  # bounded: a text of a shard comes at most once from each block
            for row in shard:
                if row[5]:
                    texts.append(row)
                else:
                    out.append((row[1], row[2], row[3], row[3] + row[4]))
            if len(texts) > 1 or texts and texts[0][4] > window:
                for row, spans in zip(texts, repeats((row[5].split() for row in texts), window)):
                    out += [(row[1], row[2], row[3] + a, row[3] + b) for a, b in spans]
            if len(out) > 50_000:
                yield _spans(out)
                out = []
        yield _spans(out)

    def cut(block: pa.Table, spans: pa.Table) -> pa.Table:
        table = read_block(block["rows"][0].as_py())
        words = block_words(table)
        edge = np.zeros(len(words.start) + 1, np.int64)
        first = words.first[spans["row"].to_numpy()]
        np.add.at(edge, first + spans["begin"].to_numpy(), 1)
        np.add.at(edge, first + spans["end"].to_numpy(), -1)
        gone = np.cumsum(edge[:-1]) > 0
        removed = np.bincount(words.document[gone], minlength=table.num_rows)
        texts = table["text"].to_pylist()
        for row in np.flatnonzero(removed):
            a, b = words.first[row], words.first[row + 1]
            starts = np.append(words.start[a:b], words.offsets[row + 1])
            turns = np.flatnonzero(np.diff(gone[a:b], prepend=True, append=True))
            texts[row] = b"".join(
                words.data[starts[i]: starts[j]].tobytes() for i, j in turns.reshape(-1, 2)
            ).decode()
        table = table.set_column(table.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        return table.append_column("n_words", pa.array(words.counts)).append_column("n_removed", pa.array(removed))

    counts = corpus_counts(blocks, count)
    routed = with_answers(
        blocks, counts, route, "shard long, doc_id long, block long, row long, begin long, size long, words binary"
    )
    spans = routed.repartition("shard").sortWithinPartitions("shard", "doc_id", "block", "row", "begin").mapInArrow(
        match, "block long, row long, begin long, end long"
    )
    zero = F.lit(0).cast("long")
    return with_answers(blocks, spans, cut, docs.select("*", zero.alias("n_words"), zero.alias("n_removed")).schema)


def _spans(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "row", "begin", "end"])


def without_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that came before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
