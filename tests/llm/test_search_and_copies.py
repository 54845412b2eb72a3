"""Hard negatives, ranked search and exact copies against their definitions, with odd rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationkit.llm import hard_negatives, ranked_search
from stationkit.llm.exact_copies import fuse_filter, group_copies, may_hold
from stationkit.llm.hard_negatives import grow_tree, mine
from stationkit.llm.ranked_search import rank_documents

VECTORS = "vec_id long, label int, embedding array<float>, rank string, vector int"


def expected_negatives(rows, anchors):
    def product(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))

    out = set()
    for i, label, v in rows:
        if i not in anchors:
            continue
        scored = sorted((-product(v, w), j, m) for j, m, w in rows if j != i)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, j) for s, j, m in scored if m != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            out |= {(i, p, rank, j, -positive, -s) for rank, (s, j) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("tree,leaf", [(8192, 1024), (64, 8)])
def test_hard_negatives(spark, monkeypatch, tree, leaf):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 5))
    rows = [(i, int(draw.integers(3)), (centres[i % 6] + draw.normal(size=5) / 4).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, i % 3, rows[0][2]) for i in range(400, 520)]  # ties
    rows += [(520, 1, rows[1][2][:3])]  # shorter: zeros follow
    odd = [(600, None, rows[0][2]), (601, 1, None), (602, 1, []), (603, 1, [1.0, None]), (604, 1, [float("nan")] * 5), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:9] + odd], VECTORS).repartition(3)
    got = mine(table, F.col("vec_id") % 40 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) > 50 and set(got) == expected_negatives(rows, range(0, 521, 40))
    assert mine(table.limit(0), F.lit(True)).count() == 0


def test_radii_cover_their_vectors(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    vectors = np.random.default_rng(1).integers(-50, 50, (300, 3))
    order, nodes = grow_tree(vectors)
    assert sorted(order) == list(range(300))
    for node in nodes:
        members = vectors[order[node["begin"]: node["end"]]]
        assert np.linalg.norm(members - vectors[order[node["centre"]]], axis=1).max() <= node["radius"] + 1e-9
        children = nodes[node["first_child"]: node["last_child"]]
        assert not len(children) or (children[0]["begin"], children[-1]["end"]) == (node["begin"], node["end"])


def expected_ranks(docs, items, k=10):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def words(text):
        return term.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(words(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, length = len(counted), sum(size for _, _, size in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, size in counted:
            m = 10 + 90 * size * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(words(text))
            )
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("tree,leaf", [(4096, 64), (50, 4)])
def test_ranked_search(spark, monkeypatch, tree, leaf):
    monkeypatch.setattr(ranked_search, "TREE", tree)
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    draw = random.Random(5)
    words = ["Haus", "haus", "Übung", "übung", "x1", "été", "tree", "a_b", "don't", "日本", "7", "II"]
    docs = [(i, draw.choice([" ", "-", "\x85"]).join(draw.choices(words, range(12, 0, -1), k=draw.randint(1, 40)))) for i in range(300)]
    docs += [(i, docs[0][1]) for i in range(300, 330)] + [(400, None), (401, ""), (402, "!?"), (403, "tree " * 50_000), (None, "x1 tree")]
    items = [(1, "Haus übung; ÉTÉ été"), (2, None), (3, "unheard"), (4, "don't-tree X1 日本 II"), (5, "")]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, score int").repartition(3)
    wanted = spark.createDataFrame(items + items[:1], "item_id int, text string")
    got = rank_documents(table, wanted)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected_ranks(docs, items)
    assert rank_documents(table.limit(0), wanted).count() == rank_documents(table, wanted.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000])
def test_a_filter_holds_its_keys_and_few_others(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n)).astype(np.uint64)
    built = fuse_filter(keys)
    assert may_hold(*built, keys).all()
    assert may_hold(*built, np.arange(1, 20_001, dtype=np.uint64)).mean() < 0.01


def test_copies_across_batches(spark):
    draw = random.Random(2)
    texts = ["a b", "a  b", "a\t\nb", "A b", "", None, " ", "a b", "long " * 100_000, "long " * 100_000 + " "]
    rows = [(i, draw.choice(texts)) for i in range(120)] + [(i, "everywhere") for i in range(120, 200)]
    draw.shuffle(rows)
    batches = [rows[:70], rows[70:130], rows[130:]]
    schema = "doc_id long, text string, keep_id int, batch string"
    got = group_copies([spark.createDataFrame([(*r, 1, "x") for r in batch], schema) for batch in batches])
    groups = defaultdict(list)
    for number, batch in enumerate(batches):
        for i, text in batch:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((number, i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    rows = got.drop("text_sha256").collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == 200


def test_copies_without_ids_and_repeated_rows(spark):
    first = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (None, "x"), (None, "z"), (None, "z")], "doc_id long, text string")
    second = spark.createDataFrame([(2, "z"), (3, "y")], "doc_id long, text string")
    got = Counter(tuple(r) for r in group_copies([first, second]).drop("text_sha256").collect())
    assert got == {
        (1, 1, 3, True): 2, (None, 1, 3, False): 1, (1, 1, 2, True): 1, (3, 1, 2, False): 1,
        (None, None, 2, True): 2, (2, 2, 1, True): 1,
    }
    assert group_copies([first.limit(0), second.limit(0)]).count() == 0
