"""Quality filtering by weak supervision.

Heuristic rules look at simple measures of a text and vote that it is good (1) or bad (-1),
or abstain (0). No rule decides alone: expectation-maximisation over the counts of all vote
combinations in the corpus estimates how often each rule errs, and a document is kept when its
posterior probability of being good is high enough. So a rule that others keep contradicting
loses its say. There are at most 3^8 vote
combinations whatever the size of the corpus, so only their counts reach the driver.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationkit.llm.text import IS_SPACE, Words, covered, hash_spans, hash_windows, mix, split_words, sums, text_slices
from stationkit.sizing import written

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_letters long, n_stops long, n_odd_ends long"
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Rule name, measure, and when it votes bad and good; between the two it abstains.
RULES = [
    ("length", "n_words", "value < 10", "value >= 30"),
    ("repetition", "n_repeat_words / n_words", "value > 0.2", "value < 0.1"),
    ("duplicate_lines", "n_dup_lines / n_lines", "value > 0.3", "value < 0.1"),
    ("symbols", "n_symbols / n_words", "value > 0.1", "value < 0.03"),
    ("capitals", "n_capitals / n_letters", "value > 0.4", "value < 0.2"),
    ("word_length", "word_chars / n_words", "value < 2.5 or value > 12", "value between 3.5 and 9"),
    ("sentence_ends", "n_stops / n_words", "value > 0.5", "value between 0.01 and 0.3 or value = 0 and n_words < 30"),
    ("word_ends", "n_odd_ends / n_words", "value > 0.1", "value < 0.03"),
]


def _count(data: np.ndarray, chars: str) -> np.ndarray:
    wanted = np.zeros(256, bool)
    wanted[list(chars.encode())] = True
    return wanted[data]


def _measures(batches: Iterator[pa.RecordBatch], carried: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            data, offsets, n = words.data, words.offsets, len(words.start)
            in_word = ((data & 0xC0) != 0x80) & ~IS_SPACE[data]  # one byte of each character

            begin, window = hash_windows(words.hashes(), REPEAT_WINDOW, words.first)
            key = window + mix(words.document[begin].astype(np.uint64))
            _, which, times = np.unique(key, return_inverse=True, return_counts=True)
            repeated = covered(begin[times[which] > 1], REPEAT_WINDOW, n)

            lines, duplicate = _lines(words)
            letters = (data | 0x20) - 97 < 26
            yield pa.RecordBatch.from_pydict({
                **{name: part.column(name) for name in carried},
                "n_words": words.counts,
                "word_chars": sums(in_word, offsets),
                "n_symbols": sums(_count(data, SYMBOLS), offsets),
                "n_dup_lines": duplicate,
                "n_repeat_words": sums(repeated, words.first),
                "n_lines": lines,
                "n_capitals": sums(letters & (data < 97), offsets),
                "n_letters": sums(letters, offsets),
                "n_stops": sums(_count(data[words.end - 1], ".!?"), words.first),
                "n_odd_ends": sums(_odd_ends(words), words.first),
            })


def _odd_ends(words: Words) -> np.ndarray:
    """Which words end in two or more signs, or are a sign alone."""
    sign = _count(words.data, string.punctuation)
    return sign[words.end - 1] & sign[np.maximum(words.end - 2, words.start)]


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per document, the lines that have a word and those among them that equal an earlier one."""
    documents = len(words.first) - 1
    if not len(words.start):
        return np.zeros(documents, np.int64), np.zeros(documents, np.int64)
    breaks = np.flatnonzero(words.data == 10)
    start = np.concatenate([words.offsets[:-1], breaks + 1])
    end = np.concatenate([words.offsets[1:], breaks])
    start.sort()
    end.sort()
    with_word = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[with_word], end[with_word]
    document = np.searchsorted(words.offsets, start, side="right") - 1
    key = hash_spans(words.data, start, end) + mix(document.astype(np.uint64))
    _, earliest = np.unique(key, return_index=True)
    lines = np.bincount(document, minlength=documents)
    return lines, lines - np.bincount(document[earliest], minlength=documents)


def _measured(rows: DataFrame, *carried: str) -> DataFrame:
    """The measures of the column text of each of `rows`, beside its `carried` columns."""
    schema = StructType(rows.select(*carried).schema.fields + StructType.fromDDL(MEASURES).fields)
    return rows.mapInArrow(lambda batches: _measures(batches, carried), schema)


def measure(docs: DataFrame) -> DataFrame:
    """Counts behind the rules for every row of `docs` (doc_id, text).

    `n_repeat_words` counts the words in five-word runs that occur at least twice in the
    text, the first occurrence included; `n_dup_lines` the lines that repeat an earlier one;
    `n_odd_ends` the words that end in two or more signs, as `what?!`, or are a sign alone.
    A null or empty text has zeros throughout, a repeated row is measured again, and columns
    other than doc_id and text are ignored.
    """
    return _measured(docs.select("doc_id", "text"), "doc_id")


def votes() -> F.Column:
    """The vote of each rule as an array of -1, 0 and 1. On a text without words only `length` votes."""
    out = []
    for _, value, bad, good in RULES:
        top, _, below = value.partition(" / ")
        value = f"({top} / nullif({below}, 0))" if below else value
        bad, good = bad.replace("value", value), good.replace("value", value)
        out.append(F.expr(f"cast(case when {bad} then -1 when {good} then 1 else 0 end as int)"))
    return F.array(*out)


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Learn from vote combinations how far to trust each rule, by expectation-maximisation.

    `patterns` has a row of votes for each combination and `counts` its number of documents.
    Returns the posterior probability of a good document for each combination, and for each rule
    the share of its bad votes that went to bad documents (0 without such votes).

    Documents are good or bad in one of as many ways as there are rules, since shouting and
    broken tables hardly occur together. Each of these classes has its own rate of bad votes for
    every rule; abstaining says nothing. At first a bad vote moves a document a little towards the
    way of its rule. It moves on if other rules tend to object to the same documents, and otherwise
    stays good. Every rate starts with the credit of ten votes, or of one where nothing is expected
    of the rule, which the corpus outweighs. Ends when no posterior moves by more than 1e-6, or
    after `rounds` rounds.
    """
    rules = patterns.shape[1]
    says = np.stack([patterns < 0, patterns > 0]).astype(float)  # [vote, combination, rule]
    bad = says[0] / (says.sum(axis=(0, 2)) + 1)[:, None]
    classes = np.vstack([1 - bad.sum(axis=1), bad.T])  # good, then a way of being bad for each rule
    credit = np.ones((rules + 1, 2, rules))
    credit[0] = [[2.0], [8.0]]
    credit[np.arange(rules) + 1, :, np.arange(rules)] = 8.0, 2.0
    for _ in range(rounds):
        weight = classes * counts
        rates = np.einsum("cp,vpr->cvr", weight, says) + credit
        rates /= rates.sum(axis=1, keepdims=True)
        score = np.log(weight.sum(axis=1) + 1)[:, None] + np.einsum("vpr,cvr->cp", says, np.log(rates))
        new = np.exp(score - score.max(axis=0))
        new /= new.sum(axis=0)
        moved, classes = np.abs(new - classes).max(initial=0), new
        if moved < 1e-6:
            break
    objections = counts @ says[0]
    return classes[0], ((1 - classes[0]) * counts) @ says[0] / np.maximum(objections, 1)


def score_quality(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """Measures, votes and posterior quality probability of every document.

    Adds to `measure` the columns `votes` (array of int, in the order of `RULES`),
    `p_good` (double) and `good` (`p_good` at least `keep_from`). An empty table gives no rows.
    """
    return _scored(measure(docs), keep_from)


def _scored(measured: DataFrame, keep_from: float = 0.5) -> DataFrame:
    spark = measured.sparkSession
    voted = written(measured.withColumn("votes", votes()), "quality-votes")
    seen = voted.groupBy("votes").count().collect()  # at most 3^len(RULES) rows
    if not seen:
        return voted.withColumns({"p_good": F.lit(0.0), "good": F.lit(False)})
    good, _ = fit_rules(np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen], float))
    table = spark.createDataFrame(
        [(r["votes"], float(p)) for r, p in zip(seen, good)], "votes array<int>, p_good double"
    )
    return voted.join(F.broadcast(table), "votes").withColumn("good", F.col("p_good") >= keep_from)


def _failed() -> F.Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text, others) with a good verdict, in all their columns.

    Each row is judged by its own text, also where its doc_id is null or shared with others.
    """
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    scored = _scored(_measured(docs.select("text", others), "text", "others"))
    columns = [F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns]
    return scored.where(~_failed() & F.col("good")).select(columns)


def quality_verdicts(spark, data_dir: str) -> DataFrame:
    """Quality verdict on every document: hard limits on length and repetition, then the
    posterior of the voting rules."""
    scored = score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return scored.withColumn("base_failed", _failed()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("good")).alias("kept"), "p_good", "votes",
    )
