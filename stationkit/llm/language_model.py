"""Scoring documents by an n-gram language model of the corpus itself.

A word's probability mixes its relative frequency after the word before it, its relative
frequency anywhere and a uniform share. The more often the word before was seen, the more the
first deserves trust, so there are separate mixture weights for each range of that frequency.
They are learned by expectation-maximisation from all counted documents, each of whose words is
deleted from the counts that predict it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.blocks import block_totals, block_words, corpus_counts, read_block, text_blocks, with_answers
from stationkit.llm.text import draws, mix
from stationkit.sizing import written

END = np.uint64(0xE0D)
LEVELS = 40  # ranges of context frequency, each twice as high as the one before
STEP = 4  # cells of the weights' statistics for each doubling of a probability
CELLS = 512


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each document, pair hashes, and documents' first tokens."""
    words = block_words(table)
    tokens = np.insert(words.hashes(lower=True), words.first[1:], END)
    first = words.first + np.arange(len(words.first))
    before = np.full(len(tokens), END)
    before[1:] = tokens[:-1]  # the token before a document's first is the last one's end
    a, b = draws(2, stream=2)
    return tokens, mix(before * a + mix(tokens) * b), first


def _count(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    tokens, pairs, first = _tokens(table)
    counted = np.repeat(table["counted"].to_numpy(zero_copy_only=False), np.diff(first))
    out = []
    for keys in (tokens, pairs):
        keys, which = np.unique(keys, return_inverse=True)
        out.append((keys, np.bincount(which[counted], minlength=len(keys))))
    return out


def _frequencies(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token its count, its count after the token before, that token's count; first tokens."""
    tokens, pairs, first = _tokens(table)
    single = block_totals(answers, 0)[np.unique(tokens, return_inverse=True)[1]]
    double = block_totals(answers, 1)[np.unique(pairs, return_inverse=True)[1]]
    context = np.zeros(len(tokens), np.int64)
    context[1:] = single[:-1]
    if len(tokens):
        context[0] = single[first[1] - 1]
    return single, double, context, first


def _level(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(np.maximum(context, 0) + 1)), LEVELS - 1).astype(np.int64)


def _cell(ratio: np.ndarray) -> np.ndarray:
    """A probability as a multiple of the uniform one, in steps of 1/STEP doubling; 0 for none."""
    steps = np.round(np.log2(np.maximum(ratio, 2.0**-40)) * STEP) + CELLS // 2
    return np.where(ratio > 0, np.clip(steps, 1, CELLS - 1), 0).astype(np.int64)


def learn_weights(cells: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights [level, (pair, word, uniform)] by expectation-maximisation.

    `cells` are numbers made of a level and the `_cell` of the pair's and the word's relative
    frequency, `counts` their tokens. A level without tokens trusts words by nine tenths.
    """
    level, pair, word = cells // CELLS**2, cells // CELLS % CELLS, cells % CELLS
    ratios = [np.where(c > 0, 2.0 ** ((c - CELLS // 2) / STEP), 0.0) for c in (pair, word)]
    ratios = np.stack([*ratios, np.ones(len(cells))], axis=1)
    weights = np.full((LEVELS, 3), 1 / 3)
    for _ in range(rounds):
        shares = weights[level] * ratios
        shares *= (counts / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(level, s, LEVELS) for s in shares.T], axis=1) + np.array([0, 0.9, 0.1])
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every row of `docs` (doc_id, text, counted).

    The model learns from the documents with `counted` true; null is false. Returns doc_id,
    counted, n_tokens (words and an end), n_known (tokens seen in counted documents),
    train_tokens, base_score (add-one unigram model) and score. A null or empty text is an end
    alone; repeated rows count each time.
    """
    blocks = text_blocks(docs.select("doc_id", "text", F.coalesce("counted", F.lit(False)).alias("counted")))
    answers = written(corpus_counts(blocks, _count), "corpus-counts")
    known = answers.where("kind = 0").agg(F.sum("found"), F.sum("seen")).first()
    distinct, total = known[0] or 0, known[1] or 0
    uniform = 1 / (distinct + 1)

    def gather(block: pa.Table, own: pa.Table) -> pa.Table:
        table = read_block(block["rows"][0].as_py())
        single, double, context, first = _frequencies(table, own)
        used = np.repeat(table["counted"].to_numpy(zero_copy_only=False), np.diff(first))
        single, double, context = single[used] - 1, double[used] - 1, context[used] - 1
        pair, word = (_cell(x / uniform) for x in (double / np.maximum(context, 1), single / max(total - 1, 1)))
        cells, counts = np.unique((_level(context) * CELLS + pair) * CELLS + word, return_counts=True)
        return pa.table({"cell": cells, "n": counts})

    cells = with_answers(blocks, answers, gather, "cell long, n long")
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # bounded by LEVELS and CELLS
    weights = learn_weights(found["cell"].to_numpy(np.int64), found["n"].to_numpy(float))

    def score(block: pa.Table, own: pa.Table) -> pa.Table:
        table = read_block(block["rows"][0].as_py())
        single, double, context, first = _frequencies(table, own)
        of_pair, of_word, of_any = weights[_level(context)].T
        p = of_pair * double / np.maximum(context, 1) + of_word * single / max(total, 1) + of_any * uniform
        base = np.log10((single + 1) / (total + distinct + 1))
        add = lambda x: np.add.reduceat(x, first[:-1])
        return pa.table({
            "doc_id": table["doc_id"], "counted": table["counted"], "n_tokens": np.diff(first),
            "n_known": add((single > 0).astype(np.int64)), "train_tokens": np.full(table.num_rows, total),
            "base_score": add(base), "score": add(np.log10(p)),
        })

    schema = "doc_id long, counted boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_answers(blocks, answers, score, schema)


def document_scores(spark, data_dir: str) -> DataFrame:
    """Score of every document under a model of six sevenths of them."""
    counted = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", counted.alias("counted"))
    return score_documents(docs).select(
        "doc_id", (~F.col("counted")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
