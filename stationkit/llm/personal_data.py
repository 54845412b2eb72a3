"""Finding and removing personal data, and the words that give it away.

Patterns find e-mail addresses, network addresses, card numbers and phone numbers. Words that
share several documents with the same such value may reveal it even when it is removed. How
much a word says about a value is their pointwise mutual information over the documents of the
corpus, as a share of the value's own information; words above a threshold are removed wherever
they stand, also in documents without the value.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.text import LOWER, draws, hash_spans, hash_windows, mix, split_words, text_slices
from stationkit.operators.components import connected_components
from stationkit.sizing import broadcast_if_small, written

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Characters at the ends of a word that don't belong to the term.
PUNCTUATION = ".,;:!?()[]\"'"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats keep the time linear in the text: none of them could match by giving back.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Terms that may be found by chance alone, if the corpus has about as many terms as documents.
FALSE_TERMS = 0.05
# Marks by which near copies are told from independent texts, and hashes in a mark. Texts that share
# 80 % of their runs of words share a mark with a probability of 98 %, those that share 20 % with 1 %.
MARKS = 8
MARK_HASHES = 4
# Bits for each revealing term in the filter that picks out their likely places.
FILTER_BITS = 512
MOST_FILTER_BITS = 1 << 29
# Terms of several slices that a task holds before it adds up their counts.
HELD_TERMS = 4_000_000

SPAN = "struct<start: bigint, kind: int, end: bigint>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            after = domain.end()
            yield start, after
        at = text.find("@", max(after, at + 1))


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_values(text: str) -> list[tuple[int, int, int]]:
    """Personal data in a text as (start, number of the kind in KINDS, end), in that order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = (part.lstrip("0") for part in m[0].split("."))
            if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    for batch in batches:
        for part in text_slices(batch):
            spans, held = [], []
            for text in part.column("text").to_pylist():
                values = find_values(text or "")
                spans.append([dict(zip(("start", "kind", "end"), value)) for value in values])
                held.append(sorted({text[start:end].lower() for start, _, end in values}))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "text_key": part.column("text_key"),
                "spans": pa.array(spans, pa.list_(span)), "held": pa.array(held, pa.list_(pa.string())),
            })


@dataclass
class Terms:
    """Words of several texts without the punctuation at their ends: hashes with A-Z taken as
    a-z, numbers of their texts, and places in characters from the start of the text."""

    key: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def once(self) -> np.ndarray:
        """One place of each distinct term of each text."""
        return np.unique(self.key + mix(self.document.astype(np.uint64)), return_index=True)[1]


def _split_terms(column: pa.Array) -> Terms:
    inner = np.zeros(256, bool)
    inner[list(PUNCTUATION.encode())] = True
    words = split_words(column)
    start, end = words.start.copy(), words.end.copy()
    for edge, step, at in ((start, 1, 0), (end, -1, -1)):
        open_ = np.arange(len(start))
        while len(open_ := open_[(start[open_] < end[open_])]) and len(
            open_ := open_[inner[words.data[edge[open_] + at]]]
        ):
            edge[open_] += step
    filled = start < end
    start, end, document = start[filled], end[filled], words.document[filled]
    characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    before = characters[words.offsets[document]]
    return Terms(hash_spans(LOWER[words.data], start, end), document, characters[start] - before, characters[end] - before)


def _text_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text."""
    for batch in batches:
        for part in text_slices(batch):
            terms = _split_terms(part.column("text"))
            one = terms.once()
            keys = part.column("text_key").to_numpy()[terms.document[one]]
            yield pa.RecordBatch.from_pydict({"text_key": keys, "term": terms.key[one].view(np.int64)})


def _text_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of each text, of which near copies share at least one and other texts hardly any.

    A mark combines the smallest of each of several hashes of the text's runs of five words.
    """
    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            begin, runs = hash_windows(words.hashes(lower=True), 5, words.first)
            first = np.searchsorted(begin, words.first)
            filled = np.flatnonzero(np.diff(first))
            marks = np.zeros((MARKS, len(filled)), np.uint64)
            if len(filled):
                for i, step in enumerate(draws(MARKS * MARK_HASHES, stream=8)):
                    marks[i % MARKS] = mix(marks[i % MARKS] + np.minimum.reduceat(mix(runs + step), first[:-1][filled]) + step)
            yield pa.RecordBatch.from_pydict({
                "text_key": np.tile(part.column("text_key").to_numpy()[filled], MARKS), "mark": marks.reshape(-1).view(np.int64),
            })


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bitmap with the bit of each of `terms` set, by the lowest bits of its hash."""
    bits = min(max(1 << (FILTER_BITS * terms.count()).bit_length(), 1 << 20), MOST_FILTER_BITS)
    place = F.col("term").bitwiseAND(F.lit(bits - 1)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        out[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _likely(bitmap: np.ndarray, terms: Terms) -> np.ndarray:
    """Which of `terms` have their bit set in a bitmap of `_term_filter`."""
    bit = (terms.key & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool)


def _term_counts(bitmap: np.ndarray):
    """How many documents contain each term whose bit is set, added up over a task's slices."""
    def total(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        term, which = np.unique(np.concatenate([t for t, _ in held]), return_inverse=True)
        count = np.bincount(which, np.concatenate([n for _, n in held]), len(term)).astype(np.int64)
        return pa.RecordBatch.from_pydict({"term": term.view(np.int64), "n": count})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in text_slices(batch):
                terms = _split_terms(part.column("text"))
                one = terms.once()
                held.append(np.unique(terms.key[one[_likely(bitmap, terms)[one]]], return_counts=True))
                size += len(held[-1][0])
                if size > HELD_TERMS:
                    yield total(held)
                    held, size = [], 0
        if held:
            yield total(held)

    return run


def _likely_places(bitmap: np.ndarray):
    """Places of the terms whose bit is set, other than in personal data itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                terms = _split_terms(part.column("text"))
                found = np.flatnonzero(_likely(bitmap, terms))
                free = np.ones(len(found), bool)
                documents, first = np.unique(terms.document[found], return_index=True)
                for document, a, b in zip(documents.tolist(), first, [*first[1:], len(found)]):
                    values = find_values(part.column("text")[document].as_py())
                    if values:
                        starts, _, ends = np.array(values).T
                        reach = np.append(0, np.maximum.accumulate(ends))  # end of all values up to each
                        own = found[a:b]
                        free[a:b] = reach[np.searchsorted(starts, terms.end[own])] <= terms.start[own]
                found = found[free]
                rows = pa.array(terms.document[found])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(rows), "text_key": part.column("text_key").take(rows),
                    "term": terms.key[found].view(np.int64), "start": terms.start[found], "end": terms.end[found],
                })

    return run


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def scan_values(docs: DataFrame) -> DataFrame:
    """The values in every text of `docs` (doc_id, text).

    Returns doc_id, text_key, spans (start, kind, end in characters, end exclusive) and held, the
    distinct values in lower case. A null or empty text has none; repeated rows are scanned again.
    """
    return _keyed(docs).mapInArrow(_scan, f"doc_id long, text_key long, spans array<{SPAN}>, held array<string>")


def revealing_terms(
    docs: DataFrame, scanned: DataFrame, threshold: float = 0.8, least_texts: int = 3
) -> DataFrame:
    """Places of words that reveal a value, as doc_id, text_key and terms (array of spans).

    A word counts when it shares at least `least_texts` independent texts with the value, at any
    distance (near copies count as one) and not by chance, and tells at least the share `threshold` of the value's information,
    log(documents / documents with the value). All its places in all documents are returned,
    however many words reveal the same value, as those of a passage that its texts share do.
    Documents without such words have no row.
    """
    total = docs.count()
    holders = scanned.select("text_key", F.explode("held").alias("held")).groupBy(
        "text_key", F.xxhash64("held").alias("value")
    ).agg(F.count("*").alias("copies"))
    values = holders.groupBy("value").agg(
        F.sum("copies").alias("with_value"), F.count("*").alias("texts"), F.bit_xor(F.xxhash64("text_key")).alias("same")
    ).where((F.col("texts") >= least_texts) & (F.col("with_value") < total))
    # Values of exactly the same texts are revealed by the same words, so one stands for all.
    values = values.groupBy("texts", "with_value", "same").agg(F.min("value").alias("value")).select("value", "with_value")
    holders = written(holders.join(values, "value"), "value-texts")

    keys = broadcast_if_small(holders.select("text_key").distinct())
    texts = _keyed(docs).join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])
    texts = written(texts.select("text", "text_key"), "holding-texts")
    # Near copies, and what is connected by them, are one family.
    marks = written(texts.mapInArrow(_text_families, "text_key long, mark long"), "text-marks")
    first = marks.groupBy("mark").agg(F.min("text_key").alias("a"))
    families = connected_components(marks.join(first, "mark").select("a", F.col("text_key").alias("b"))).toDF("text_key", "family")
    holders = holders.join(families, "text_key", "left").withColumn("family", F.coalesce("family", "text_key"))
    terms = texts.select("text", "text_key").mapInArrow(_text_terms, "text_key long, term long")
    pairs = terms.join(written(holders, "text-families"), "text_key").groupBy("value", "term", "family").agg(
        F.first("with_value").alias("with_value"), F.sum("copies").alias("together")
    ).groupBy("value", "term").agg(
        F.first("with_value").alias("with_value"), F.sum("together").alias("together"), F.count("*").alias("families")
    )
    # By chance, so many independent texts hold the value with a probability below this product.
    chance = F.col("families") * F.log(F.col("with_value") / total)
    pairs = written(pairs.where((F.col("families") >= least_texts) & (chance + math.log(total or 1) < math.log(FALSE_TERMS))), "value-terms")
    counts = docs.select("text").mapInArrow(_term_counts(_term_filter(pairs.select("term").distinct())), "term long, n long")
    with_term = counts.groupBy("term").agg(F.sum("n").alias("with_term"))
    told = F.log(F.col("together") * total / F.col("with_term") / F.col("with_value"))
    revealing = pairs.join(with_term, "term").where(told >= threshold * F.log(total / F.col("with_value")))
    revealing = written(revealing.select("term").distinct(), "revealing-words")
    places = _keyed(docs).mapInArrow(
        _likely_places(_term_filter(revealing)), "doc_id long, text_key long, term long, start long, end long"
    )
    return places.join(revealing, "term", "left_semi").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("terms")
    )


def _with_terms(rows: DataFrame, text_key: F.Column, terms: DataFrame) -> DataFrame:
    """Add to each of `rows` the places found in its text as `_terms`, null if there are none."""
    terms = terms.select(F.col("doc_id").alias("_of"), F.col("text_key").alias("_key"), F.col("terms").alias("_terms"))
    same = rows["doc_id"].eqNullSafe(terms["_of"]) & (text_key == terms["_key"])
    return rows.join(terms, same, "left").drop("_of", "_key")


def sanitise(docs: DataFrame, **options: float) -> DataFrame:
    """Replace personal data and the words that reveal it by the name of their kind.

    Keeps all rows and columns of `docs` (doc_id, text, others); text that holds nothing
    personal, null and empty texts stay as they are. `options` go to `revealing_terms`.
    """
    scanned = written(scan_values(docs), "personal-data")
    terms = written(revealing_terms(docs, scanned, **options), "revealing-terms")
    return _with_terms(docs, F.xxhash64(docs["text"]), terms).mapInArrow(_replace, docs.schema)


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f"[{kind}]" for kind in (*KINDS, TERM)]
    for batch in batches:
        for part in text_slices(batch):
            texts = part.column("text").to_pylist()
            for i, (text, terms) in enumerate(zip(texts, part.column("_terms").to_pylist())):
                spans = find_values(text) if text else []
                spans += [(term["start"], term["kind"], term["end"]) for term in terms or []]
                out, done = [], 0
                for start, kind, end in sorted(spans):
                    if start >= done:
                        out += [text[done:start], names[kind]]
                    done = max(done, end)
                if out:
                    texts[i] = "".join(out) + text[done:]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_terms"])


def _listed(spans: str) -> F.Column:
    names = F.array(*map(F.lit, (*KINDS, TERM)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_report(spark, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and words that would reveal it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scanned = written(scan_values(docs), "personal-data")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {i})) as long) n_{kind}") for i, kind in enumerate(KINDS)]
    terms = F.coalesce("_terms", F.array().cast(f"array<{SPAN}>"))
    found = _with_terms(scanned, scanned["text_key"], revealing_terms(docs, scanned))
    return found.withColumn("every", F.array_sort(F.concat("spans", terms))).select(
        "doc_id", *counts, F.sha2(_listed("spans"), 256).alias("base_sha256"), _listed("every").alias("spans"),
        F.size(terms).alias("n_terms"),
    )
