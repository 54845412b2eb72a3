"""Quality rules: measures against a plain version, and how far each rule is trusted."""

import collections
import random
import re
import string

import numpy as np

from stationkit.llm import quality_rules

SPACES = " \t\n\x0b\x0c\r"


def _plain_measures(text):
    text = text or ""
    words = re.findall(f"[^{SPACES}]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    odd = [w for w in words if all(c in string.punctuation for c in w[-2:])]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_lines": len(lines),
        "n_capitals": sum(c in string.ascii_uppercase for c in text),
        "n_letters": sum(c in string.ascii_letters for c in text),
        "n_stops": sum(w[-1] in ".!?" for w in words), "n_odd_ends": len(odd),
    }


def test_measures_match_a_plain_version(spark):
    rng = random.Random(11)
    parts = ["a", "B", "é", "?!", ".", "|", "##", "x", " ", " ", "\n", "\t", "a b c d e ", "Zoë. ", " ", "one line\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)] + [None, "", " \n ", "|", "long " * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.measure(df).collect():
        got = row.asDict()
        assert got == {"doc_id": row["doc_id"], **_plain_measures(texts[row["doc_id"]])}, texts[row["doc_id"]]


def test_weak_rule_is_overruled_and_reliable_ones_are_not():
    """Rules 0 to 2 object to most bad documents, rule 3 to one document in ten of either sort."""
    rng = np.random.default_rng(12)
    bad = rng.random(20_000) < 0.1
    objects = rng.random((len(bad), 4)) < np.where(bad[:, None], [0.9, 0.85, 0.8, 0.1], [0.01, 0.01, 0.01, 0.1])
    votes = np.where(objects, -1, 1)
    votes[rng.random(votes.shape) < 0.1] = 0
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good, trust = quality_rules.fit_rules(patterns, counts.astype(float))
    assert trust[:3].min() > 0.85 and trust[3] < 0.3
    assert good[(patterns == [1, 1, 1, -1]).all(axis=1)] > 0.9  # against one weak vote
    assert good[(patterns == [-1, -1, 1, 1]).all(axis=1)] < 0.1
    assert ((good[which.ravel()] < 0.5) == bad).mean() > 0.98


def test_clean_corpus_is_kept():
    """Few objections that never meet say nothing about a document."""
    patterns = np.array([[1, 1, 1, 1], [-1, 1, 1, 1], [1, -1, 1, 1], [0, 1, 1, -1]])
    good, _ = quality_rules.fit_rules(patterns, np.array([9000.0, 300, 200, 100]))
    assert good.min() > 0.5


def test_document_with_repeated_lines_alone_is_kept(spark):
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(3, 8)))
    sentence = lambda: " ".join(word() for _ in range(12)) + "."
    rows = [(i, "\n".join(sentence() for _ in range(6))) for i in range(300)]
    rows += [(1000 + i, " ".join(f"{word()}##" for _ in range(50))) for i in range(30)]
    refrain = "On it goes.\n"  # half of the lines, but few of the words
    rows.append((2000, "\n".join(" ".join(sentence() for _ in range(4)) for _ in range(4)) + "\n" + refrain * 4))
    scored = {r["doc_id"]: r for r in quality_rules.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scored[2000]["votes"] == [1, 1, -1, 1, 1, 1, 1, 1]
    assert {i for i, r in scored.items() if r["good"]} == {*range(300), 2000}
