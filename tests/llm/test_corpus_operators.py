"""Corpus operators against brute-force versions, on texts that are made up for the tests."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationkit.llm import (
    language,
    language_model,
    near_copies,
    packing,
    personal_data,
    pieces,
    quality_classifier,
    quality_rules,
    repeated_passages,
    vector_search,
)
from stationkit.operators.components import connected_components

SCHEMA = "doc_id long, text string, block string, n_words string, key string, component string, term string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts():
    rng = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "btkm" for b in "aéou" for c in ("n", "s,", "r.", "l", "")]
    fresh = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = fresh(60)
    texts = [None, "", " \n\t ", "one", "one", "two words", "two words", "x" * 5000, "ha " * 60, "a b c\n\na b c\na b c"]
    for i in range(30):
        texts.append(" ".join(fresh(rng.randint(5, 300)) + (passage if i % 3 == 0 else []) + fresh(30)))
    for i in range(12, 24):
        copy = texts[i].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts += [" ".join(copy), texts[i]]
    texts.append(" ".join(fresh(30_000)))
    return dict(enumerate(texts))


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "x", "x", "x", "x") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def operators(spark):
    """Each operator on documents, as (name, function, does it return a row for each row)."""
    def weights():
        return np.zeros((1 << quality_classifier.FEATURE_BITS) + 1, np.float32)

    return {
        "packing": (lambda d: packing.pack(packing.tokenised_pieces(d)), False),
        "values": (personal_data.sanitise, True),
        "near copies": (near_copies.group_near_copies, True),
        "one of each": (near_copies.keep_one_of_each, False),
        "pieces": (lambda d: pieces.decode_pieces(pieces.encode_pieces(d)), True),
        "language model": (lambda d: language_model.score_documents(d.withColumn("counted", F.lit(True))), True),
        "repeats": (repeated_passages.remove_repeats, True),
        "classifier": (lambda d: quality_classifier.classify(d, weights()), True),
        "rules": (quality_rules.score_quality, True),
        "good": (quality_rules.good_documents, False),
    }


@pytest.mark.parametrize("name", list(operators(None)))
def test_empty_tables_and_odd_rows(spark, name):
    run, each = operators(spark)[name]
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "no key but words", None, None, None, None, None), (None, None, *[None] * 5)]
    rows += [(7, TEXTS[12], "a", "b", "c", "d", "e")] * 2 + [(8, None, *"abcde"), (9, "", *"abcde")]
    out = run(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows) if each else len(out) <= len(rows)


def test_packing_matches_the_tokenizer_and_leaves_no_gaps(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(packing.tokenised_pieces(docs, 256), 256).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in TEXTS.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["length"] for r in own[1:]] == [256] * (len(own) - 1)
        assert sum(r["length"] for r in own) == len(ids)
        for r in own:
            part = np.array(ids[r["start"]: r["start"] + r["length"]], "<u4")
            assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= packing.fewest_bins(np.array([r["length"] for r in rows]), 256) + 1


def test_lower_bound_never_exceeds_an_exact_packing():
    rng = random.Random(1)
    for _ in range(200):
        full = [rng.randint(1, 4) for _ in range(rng.randint(1, 6))]
        items = [x for k in full for x in np.diff([0, *sorted(rng.sample(range(1, 20), k - 1)), 20])]
        assert packing.fewest_bins(np.array(items), 20) == len(full)  # these fill every bin


@pytest.mark.parametrize("frequent", [500, 2])
def test_repeated_passages_match_a_scan_in_order(docs, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    seen, want = set(), {}
    for i, text in TEXTS.items():
        own = words(text)
        gone = [False] * len(own)
        for j in range(len(own) - 19):
            run = tuple(own[j: j + 20])
            if run in seen:
                gone[j: j + 20] = [True] * 20
            seen.add(run)
        want[i] = (len(own), sum(gone), [w for w, g in zip(own, gone) if not g])
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], words(r["text"])) for r in got} == want


@pytest.mark.parametrize("cluster", [1000, 2])
def test_near_copies_match_all_pairs(docs, monkeypatch, cluster):
    monkeypatch.setattr(near_copies, "CLUSTER_DOCUMENTS", cluster)
    sets = {}
    for i, text in TEXTS.items():
        own = (text or "").encode().lower().split()
        sets[i] = {tuple(own[j: j + 3]) for j in range(max(1, len(own) - 2))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_copies.group_near_copies(docs, 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    ids = list(range(60))
    random.Random(2).shuffle(ids)
    links = list(zip(ids, ids[1:])) + [(100, 101), (101, 100), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_language_model_counts_and_gain(docs):
    counted = [i for i in TEXTS if i % 4]
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in TEXTS.items()}
    seen = collections.Counter(t for i in counted for t in tokens[i])
    total = sum(seen.values())
    rows = language_model.score_documents(docs.withColumn("counted", F.col("doc_id") % 4 != 0)).collect()
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total)
        assert r["n_known"] == sum(seen[t] > 0 for t in own)
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_language_model_learns_word_order(spark):
    rng = random.Random(8)
    follows = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}
    rows = []
    for i in range(60):
        text = ["a"]
        while len(text) < 200:
            text.append(rng.choice(follows[text[-1]]))
        rows.append((i, " ".join(text), i < 40))
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, counted boolean"))
    held_out = scored.where("not counted").agg(F.avg("score"), F.avg("base_score")).first()
    assert held_out[0] > 0.5 * held_out[1]  # two words can follow each, not ten


def test_language_model_learns_its_weights_from_all_blocks(docs, monkeypatch):
    def scores():
        rows = language_model.score_documents(docs.coalesce(1).withColumn("counted", F.lit(True))).collect()
        return {r["doc_id"]: r["score"] for r in rows}

    whole = scores()
    monkeypatch.setattr("stationkit.llm.blocks.BLOCK_BYTES", 8000)
    assert scores() == pytest.approx(whole)


def test_pieces_are_lossless_repeatable_and_fair(spark, docs):
    encoded = pieces.encode_pieces(docs)
    texts = pieces.decode_pieces(encoded)
    assert {r["doc_id"]: r["text"] for r in texts.collect()} == TEXTS
    again = pieces.encode_pieces(docs.repartition(7))
    assert encoded.exceptAll(again).isEmpty()
    assert not encoded.exceptAll(pieces.encode_pieces(docs, seed=1)).isEmpty()

    sampler = pieces.PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    import pyarrow as pa

    ids, first = sampler.encode(pa.array(["then"] * 20_000), np.arange(20_000))
    cuts = collections.Counter(tuple(ids[a:b].tolist()) for a, b in zip(first, first[1:]))
    score = dict(zip(sampler.ids.tolist(), sampler.scores))
    (one, n), (two, m) = cuts.most_common(2)
    chance = lambda cut: math.exp(sum(score[i] for i in cut))
    assert n / (n + m) == pytest.approx(chance(one) / (chance(one) + chance(two)), abs=0.02)


PATTERNS = {  # the plain form of each kind, before the checks on digits
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_matches_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "@", "b.", "c-", "1", ".", "22", "+1", "300", " ", "(", "4111 1111 1111 1111", "-", "555", "é", "x@y.z"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = sorted(
            (m.start(), i, m.end())
            for i, (kind, pattern) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text) if _valid(kind, m[0])
        )
        assert personal_data.find_values(text) == want, text
    assert personal_data.find_values("a" * 200_000 + "@" + "1" * 200_000) == []  # in linear time


def test_words_that_reveal_a_value_go_with_it(spark):
    rows = [(i, f"Note {i}: write to Xanthippe, at x@example.org for the {i} rest") for i in range(5)]
    rows += [(i, f"the note for {i} at the rest is to write") for i in range(5, 60)]
    out = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[3] == "Note 3: write to [term], at [email] for the 3 rest"
    assert out[9] == dict(rows)[9]


def test_any_number_of_words_may_reveal_a_value(spark):
    words = [f"{c}{c}{c}clue" for c in "abcdefghijklmnop"]
    rows = [(i, f"x@example.org {' '.join(f'{w} filler{i}{w}' for w in words)}") for i in range(5)]  # made up for the test
    rows += [(i, f"nothing {i} to hide") for i in range(5, 60)]
    out = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[3] == f"[email] {' '.join(f'[term] filler3{w}' for w in words)}"
    assert out[9] == dict(rows)[9]


def test_revealing_words_go_at_any_distance_and_without_the_value(spark):
    # The name and the address are made up for the test.
    far = " ".join(["so the note is long"] * 5)
    own = [far.replace("note", f"note {i}") for i in range(5)]  # five texts, not five copies of one
    rows = [(i, f"Xanthippe: {own[i]} x@example.org é {own[i]} (xanthippe) {i}") for i in range(5)]
    rows += [(None, f"{far} Xanthippe"), (5, f"{far} é"), (5, f"é Xanthippe {far}")]
    rows += [(i, f"{far} é {i}") for i in range(6, 80)]
    out = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(i, re.sub("(?i)xanthippe", "[term]", t).replace("x@example.org", "[email]")) for i, t in rows]
    assert collections.Counter(map(tuple, out)) == collections.Counter(want)


def test_rules_tell_good_from_bad(spark):
    rng = random.Random(4)
    plain = [a + b for a in ("riv", "sto", "wal", "slo", "the") for b in ("er", "ne", "ks", "wly", "re.", "ain")]
    good = [(i, " ".join(rng.choices(plain, k=60))) for i in range(300)]
    bad = [(1000 + i, " ".join(rng.choices(["a|", "||b", "%%c", "d$$"], k=40))) for i in range(30)]
    kept = quality_rules.good_documents(spark.createDataFrame(good + bad, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _ in good]

    # Rows without a doc_id, or with the same one, are judged each by its own text.
    mixed = [(None if i % 2 else 7, text) for i, text in good + bad]
    kept = quality_rules.good_documents(spark.createDataFrame(mixed, "doc_id long, text string"))
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(mixed[: len(good)])


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(6)
    text = lambda label: " ".join(rng.choices(["sun", "tea", "map"] + (["calm"] if label else ["BUY!!"]), k=30))
    rows = [(i, text(i % 2), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_classifier.train_classifier(df.where("doc_id < 300"))
    scored = quality_classifier.classify(df.where("doc_id >= 300"), weights).collect()
    assert sum((r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in scored) >= 98


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = np.round(rng.normal(size=(300, 8)), 1)
    vectors[50:150] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, []), (None, [1.0] * 8)]
    df = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 256)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.nearest(df, df.where("vec_id % 50 = 0"), 5).collect()}
    whole = np.floor(256 * vectors).astype(int)
    want = {}
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert got == want


def test_languages_fuse_text_markup_and_host(spark):
    texts = [("the rain and the wind of the sea " * 20, "en"), ("der Regen und der Wind auf der See " * 20, "de"), ("x", None)]
    languages, model = language.train_languages(spark.createDataFrame(texts, "text string, lang string"))
    german = "<html lang='{}'><p>der Wind und der Regen auf der See</p>"
    rows = [(i, f"https://a.example.de/{i}", german.format("de")) for i in range(20)]
    rows += [(50, "https://a.example.de/x", "<html>"), (51, None, None), (52, "https://b.example.com", "<html lang=en>the wind of the sea")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r["page_id"]: r for r in language.identify(pages, languages, model).collect()}
    assert len(out) == len(rows)
    assert (out[3]["lang"], out[50]["lang"], out[52]["lang"]) == ("de", "de", "en")
    assert language.identify(pages, [], np.zeros((0, language.GRAMS))).where("lang is null").count() == len(rows)
    assert language.identify(pages.limit(0), languages, model).count() == 0
