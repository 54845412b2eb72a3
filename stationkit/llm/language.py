"""Language of web pages from several kinds of evidence.

The likelihood of a page's text under character trigram models, the language that its markup
declares and the languages of other pages on its host are combined by Bayes' rule. A host's
prior is smoothed towards its domain's, that towards the address suffix's, and that towards
the prior of all pages, so small hosts borrow from larger groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.text import LOWER, sums, text_bytes, text_slices
from stationkit.sizing import written

GRAMS = 1 << 16
# Neighbouring trigrams are not independent; their joint log likelihood counts by this share.
TEXT_WEIGHT = 0.1
# Pages whose worth of evidence a group's prior takes from the group above it.
PRIOR_PAGES = 5.0

# A language code by its main part, which a region or script may follow.
LANGUAGE_CODE = r"^\s*([a-z]{2,3})(?![a-z0-9])"

# Each alternative runs to the end of the page where its end is missing, so time stays linear.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^>]*(?:>|\Z)|&#?\w{1,32};", re.DOTALL | re.IGNORECASE
)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number below GRAMS for every three neighbouring bytes, and each text's first one."""
    data, offsets = text_bytes(column)
    data = LOWER[data].astype(np.uint32)
    number = np.zeros(len(data), np.int64)
    number[:-2] = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D) >> 16
    return number, offsets


def train_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Trigram log probabilities [language, trigram] from the texts of `docs` (text, lang).

    A language is the main part of lang, two or three letters in lower case: pt-BR counts as pt.
    Rows with another lang are ignored.
    """
    code = F.regexp_extract(F.lower("lang"), LANGUAGE_CODE, 1)
    docs = docs.select("text", code.alias("lang")).where("lang != ''")
    languages = sorted(r["lang"] for r in docs.select("lang").distinct().collect())  # as many as have codes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(languages) * GRAMS, np.int64)
        number_of = {language: i * GRAMS for i, language in enumerate(languages)}
        for batch in batches:
            for part in text_slices(batch):
                number, offsets = _trigrams(part.column("text"))
                of_text = np.array([number_of[x] for x in part.column("lang").to_pylist()], np.int64)
                seen += np.bincount(number + np.repeat(of_text, np.diff(offsets)), minlength=len(seen))
        filled = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"gram": filled, "n": seen[filled]})

    found = docs.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(languages) * GRAMS, 0.5)
    counts[found["gram"].to_numpy()] += found["n"].to_numpy()
    counts = counts.reshape(len(languages), GRAMS)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _posterior(logs: F.Column) -> F.Column:
    """Probabilities from an array of log weights."""
    shifted = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(shifted, lambda x: x / F.aggregate(shifted, F.lit(0.0), lambda s, y: s + y))


def identify(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Language of every row of `pages` (page_id, url, html).

    Returns page_id, host, declared (null if the markup declares none), text_lang (by the text
    alone), lang and probability. Missing evidence is left out: with a null url the prior of
    all pages holds, and a page without text is judged by what it declares and by its host.
    Without any trained language, lang is null.
    """
    spark = pages.sparkSession
    shared = spark.sparkContext.broadcast(model.T.astype(np.float32))
    size = len(languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = pa.array([_MARKUP.sub(" ", html or "") for html in part.column("html").to_pylist()], pa.string())
                number, offsets = _trigrams(texts)
                logs = [sums(shared.value[number, i], offsets) * TEXT_WEIGHT for i in range(size)]
                flat = np.array(logs, float).T.reshape(-1)
                edges = pa.array(np.arange(part.num_rows + 1) * size, pa.int32())
                yield pa.RecordBatch.from_pydict({
                    **{name: part.column(name) for name in ("page_id", "host", "declared")},
                    "logs": pa.ListArray.from_arrays(edges, pa.array(flat)),
                })

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z0-9])""", 1))
    read = pages.select("page_id", "html", F.nullif(host, F.lit("")).alias("host"), F.nullif(declared, F.lit("")).alias("declared"))
    schema = "page_id long, host string, declared string, logs array<double>"
    if not size:
        return read.select("page_id", "host", "declared", *[F.lit(None).cast(t).alias(c) for c, t in (("text_lang", "string"), ("lang", "string"), ("probability", "double"))])
    scored = written(read.mapInArrow(score, schema).withColumn("by_text", _posterior(F.col("logs"))), "page-languages")

    # How often pages of each language declare each language; others count as one.
    known = F.when(F.col("declared").isin(languages), F.col("declared")).when(F.col("declared").isNotNull(), "other")
    total = [F.sum(F.col("by_text")[i]).alias(str(i)) for i in range(size)]
    rows = scored.withColumn("known", known).where("known is not null").groupBy("known").agg(*total).collect()
    told = np.array([[r[str(i)] for i in range(size)] for r in rows]).reshape(-1, size) + 0.1
    told = np.log(told / told.sum(axis=0))
    declares = spark.createDataFrame([(r["known"], row.tolist()) for r, row in zip(rows, told)], "known string, declares array<double>")

    parts = F.split("host", r"\.")
    votes = scored.withColumns({
        "known": known, "domain": F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), "."),
        "suffix": F.element_at(parts, -1),
    })
    everywhere = scored.agg(*total).first()
    seen = np.array([everywhere[str(i)] or 0.0 for i in range(size)]) + 0.1
    prior = F.array(*map(F.lit, (seen / seen.sum()).tolist()))
    for level in ("suffix", "domain", "host"):
        group = scored_groups(votes, level, size)
        votes = votes.join(group, level, "left")
        # A page is no evidence for itself: its own share is taken out of its group's.
        others = F.zip_with(f"{level}_votes", "by_text", lambda n, own: F.greatest(n - own, F.lit(0.0)))
        pages_there = F.aggregate(others, F.lit(0.0), lambda s, x: s + x)
        mixed = F.zip_with(others, prior, lambda n, p: n + PRIOR_PAGES * p)
        prior = F.coalesce(F.transform(mixed, lambda x: x / (pages_there + PRIOR_PAGES)), prior)
        votes = votes.withColumn(f"{level}_prior", prior)
        prior = F.col(f"{level}_prior")
    none = F.array(*[F.lit(0.0)] * size)
    evidence = F.zip_with("logs", F.zip_with(F.coalesce("declares", none), prior, lambda d, p: d + F.log(p)), lambda a, b: a + b)
    names = F.array(*map(F.lit, languages))
    best = lambda p: names[(F.array_position(p, F.array_max(p)) - 1).cast("int")]
    return votes.join(F.broadcast(declares), "known", "left").withColumn("p", _posterior(evidence)).select(
        "page_id", "host", "declared", best("by_text").alias("text_lang"), best("p").alias("lang"), F.array_max("p").alias("probability")
    )


def scored_groups(votes: DataFrame, level: str, size: int) -> DataFrame:
    """Summed text posteriors of the pages of each host, domain or suffix."""
    total = F.array(*[F.sum(F.col("by_text")[i]) for i in range(size)])
    return votes.where(f"{level} is not null").groupBy(level).agg(total.alias(f"{level}_votes"))


def page_languages(spark, data_dir: str) -> DataFrame:
    """Language of every web page, with text models trained on the documents."""
    languages, model = train_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return identify(spark.read.parquet(f"{data_dir}/pages.parquet"), languages, model)
