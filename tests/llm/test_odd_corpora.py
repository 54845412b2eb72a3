"""Corpora with reused ids, own columns and shared addresses, alone and through the whole pipeline.

All texts, names and addresses are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationkit.llm.columns import with_only_text
from stationkit.llm.language import identify, train_languages
from stationkit.llm.near_copies import band_size, keep_one_of_each
from stationkit.llm.personal_data import sanitise
from stationkit.llm.pieces import encode_pieces
from stationkit.llm.repeated_passages import remove_repeats


def sentences(seed, n):
    draw = random.Random(seed)
    words = ["".join(draw.choices("bdklmnprst", k=2)) + draw.choice("aeiou") for _ in range(400)]
    return " ".join(draw.choices(words, k=n))


def test_different_texts_with_one_id_all_stay(spark):
    text = sentences(1, 80)
    rows = [(1, text), (1, text), (1, sentences(2, 80)), (2, text + " more"), (3, sentences(3, 80)), (None, text)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([rows[0], rows[2], rows[4], rows[5]], key=repr)


@pytest.mark.parametrize("similarity,size", [(0.85, 7), (0.8, 5), (0.5, 2)])
def test_bands_miss_one_similar_pair_in_a_million(similarity, size):
    assert band_size(similarity) == size


def test_near_copies_are_no_evidence_against_a_word(spark):
    base = sentences(4, 120).split()
    copies = [" ".join([*base[:i], "changed", *base[i + 1:], "porcelain teapots, write to shop@example.org"]) for i in range(4)]
    independent = [sentences(10 + i, 120) + " Xanthippe xan@example.org" for i in range(4)]
    others = [sentences(20 + i, 60) for i in range(60)] + ["A museum of porcelain and of teapots", "Where is Xanthippe now?"]
    docs = spark.createDataFrame(list(enumerate(copies + independent + others)), "doc_id long, text string")
    text = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert text[68] == others[-2] and "[term]" not in text[0] and text[0].endswith("[email]")
    assert text[69] == "Where is [term] now?" and text[4].endswith("[term] [email]")


def test_own_columns_survive(spark):
    passage = sentences(5, 40)
    docs = spark.createDataFrame([(1, passage, 999, "a"), (2, "new " + passage, 7, None)], "doc_id long, text string, n_words int, `a.b` string")
    got = with_only_text(docs, remove_repeats)
    assert got.schema == docs.schema
    assert {tuple(r) for r in got.collect()} == {(1, passage, 999, "a"), (2, "new ", 7, None)}


def test_codes_with_regions_and_three_letters(spark):
    texts = {"pt-BR": "ção não é", "yue": "嘅嗰啲係", "EN_us": "the which and", "1": "x", None: "x"}
    docs = spark.createDataFrame([(t * 50, lang) for lang, t in texts.items()], "text string, lang string")
    languages, model = train_languages(docs)
    assert languages == ["en", "pt", "yue"]
    pages = spark.createDataFrame(
        [(1, None, "<html lang='yue-HK'>嘅嗰啲係"), (2, None, "<html lang=fil>the which and"), (3, None, None)] * 2, "page_id long, url string, html string"
    )
    found = {(r.page_id, r.declared, r.lang) for r in identify(pages, languages, model).collect()}
    assert {(1, "yue", "yue"), (2, "fil", "en")} <= found and len(found) == 3


def test_pieces_give_back_every_text(spark):
    texts = [None, "", " a  b ", "\n\té日本\x00", "long " * 30_000, sentences(6, 50)]
    got = encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.lossless for r in got} == {i: None if text is None else True for i, text in enumerate(texts)}


def test_pipeline_from_end_to_end(spark, scratch_dir):
    good = [sentences(30 + i, 150).capitalize() + "." for i in range(12)]
    passage = sentences(50, 60)
    texts = good[:8] + [good[0], f"{good[8]} {passage}", f"{good[9]} {passage}", good[10] + " Call +49 170 1234567 now.", None, "", "#### $$$$ " * 30]
    rows = [(i, t, "en", 1) for i, t in enumerate(texts)] + [(3, good[3], "en", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        docs = corpus_pipeline.written(docs, "stage")
    text = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(text) and set(text) == {*range(8), 9, 10, 11}
    assert passage in text[9] and passage not in text[10] and "[phone]" in text[11]
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(text)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
