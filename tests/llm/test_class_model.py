"""Counts against plain ones, probabilities that sum to one, and held-out texts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadlens.llm import class_model

SCHEMA = "doc_id long, text string, word string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), ""]


def _texts(n, seed):
    """Made-up sentences: a determiner, an adjective or none, a noun, a verb."""
    draw = random.Random(seed)
    kinds = [["The", "a", "this", "über"], [f"adj{i}" for i in range(30)], [f"noun{i}" for i in range(60)], [f"verb{i}" for i in range(40)]]
    return [" ".join(draw.choice(kind) for _ in range(draw.randrange(1, 12)) for kind in kinds if kind[0] != "adj0" or draw.random() < 0.5) for _ in range(n)]


@pytest.fixture(scope="module")
def learned(spark):
    rows = [(i, t, "clash") for i, t in enumerate(_texts(600, 1))] + [(1, None, None), (None, "", None), (3, "once only \t\n twice twice", None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return rows, class_model.learn(table, classes=6, passes=12)


def test_base_scores_equal_plain_counts(spark, learned, monkeypatch):
    rows, (model, counts) = learned
    seen = Counter(t for _, text, _ in rows for t in _tokens(text))
    assert {r["word"]: r["n"] for r in counts.collect()} == seen
    new = [(7, "THE noun1 never seen", "x"), (7, "THE noun1 never seen", "x"), (8, None, None), (9, "noun3 never " * 90_000, None), *rows[-3:]]
    found = class_model.score(spark.createDataFrame(new, SCHEMA), model, counts).collect()
    weight = sum(seen.values()) + len(seen) + 1
    want = sorted((len(ts), sum(t in seen for t in ts), sum(math.log10((seen[t] + 1) / weight) for t in ts)) for ts in (_tokens(t) for _, t, _ in new))
    got = sorted((r["n_tokens"], r["n_known"], r["base_score"]) for r in found)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], rel=1e-12)


def test_words_outside_the_frequent_ones_are_joined(spark, learned, monkeypatch):
    rows, (_, counts) = learned
    monkeypatch.setattr(class_model, "FREQUENT", 100)
    table = spark.createDataFrame(rows, SCHEMA)
    model, counts = class_model.learn(table, classes=4, passes=2)
    assert 0 < len(model.vocabulary.words) <= 100 < counts.count()
    seen = {r["word"]: r["n"] for r in counts.collect()}
    for r in class_model.score(table, model, counts).limit(50).collect():
        assert r["n_known"] == r["n_tokens"]
    total = sum(math.log10((seen[t] + 1) / model.weight) for _, text, _ in rows for t in _tokens(text))
    assert sum(r["base_score"] for r in class_model.score(table, model, counts).collect()) == pytest.approx(total)


def test_probabilities_after_each_class_sum_to_one(learned):
    _, (model, _) = learned
    counts = model.vocabulary.counts + 1.0
    counts[class_model.RARE] = model.weight - counts.sum() + 1
    for before in set(model.classes):
        assert np.sum(counts / model.weight * 10 ** model.change[before, model.classes]) == pytest.approx(1)


def test_rare_words_of_many_texts_stay_packed(learned):
    _, (model, _) = learned
    texts = pa.array([" ".join(f"rare{i}x{j}" for j in range(100)).encode() for i in range(2000)])
    tracemalloc.start()
    found = class_model.read_texts(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[7].as_py()["others"][3] == {"word": "rare7x3", "times": 1}
    assert sum(len(row) for row in found.field("others")) == 200_000
    assert peak < 10e6


def test_classes_tell_more_than_words_alone(spark, learned):
    _, (model, counts) = learned
    held_out = spark.createDataFrame([(i, t, "") for i, t in enumerate(_texts(100, 2))], SCHEMA)
    rows = class_model.score(held_out, model, counts).collect()
    tokens = sum(r["n_tokens"] for r in rows)
    # The sentences have four kinds of words, so the kind before saves about a bit a word.
    assert sum(r["score"] - r["base_score"] for r in rows) / tokens * math.log2(10) > 0.8
    kinds = {}
    for word, c in zip(model.vocabulary.words, model.classes[2:]):
        kinds.setdefault(re.sub(r"\d", "", word), []).append(c)
    for kind in ("noun", "verb"):
        assert Counter(kinds[kind]).most_common(1)[0][1] > 0.3 * len(kinds[kind])


def test_moving_a_word_raises_the_likelihood_most_where_it_fits():
    # Class 0 is followed by class 1 and the other way round; the word stands where class 1 does.
    table = np.array([[0, 90, 5, 0], [90, 0, 5, 0], [5, 5, 0, 0], [0, 0, 0, 0]], float)
    word, slot, n = np.array([0, 0, 1, 1]), np.array([0, 4, 1, 5]), np.array([10.0, 10, 10, 10])
    assert list(class_model.best_classes(word, slot, n, np.array([0, 0]), table)) == [1, 0]


def test_no_training_text(spark):
    model, counts = class_model.learn(spark.createDataFrame([], SCHEMA))
    row = class_model.score(spark.createDataFrame([(1, "a b", None)], SCHEMA), model, counts).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (3, 0, 0.0, 0.0)
