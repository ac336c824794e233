"""Held-out accuracy, the models' probabilities, and odd texts.  All texts are made up."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from leadlens.llm import language_id, queries

SYLLABLES = {"aa": "ka lo mi ne tu ra".split(), "bb": "schn ter ung ack ös ein".split(), "cc": "ção ñe lo ra qui esc".split()}


def text(lang, n, seed):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n))


def models(spark):
    rows = [(text(lang, 60, i), lang) for lang in SYLLABLES for i in range(30)] + [(None, "aa"), ("no label", None), ("", "bb")]
    return language_id.learn(spark.createDataFrame(rows, "text string, lang string"))


def test_languages_are_told_apart_and_odd_texts_get_a_result(spark):
    known = models(spark)
    assert known.langs == ["aa", "bb", "cc"]
    for lang in SYLLABLES:
        assert all(known.judge(text(lang, 8, f"new{i}"))["lang"] == lang for i in range(30))
    for odd in (None, "", "12 + 3 = ?", "\U0001f600"):
        assert known.judge(odd)["lang"] == "und"
    for odd in ("漢字", "\U00020000", "K", "x" * 100_000, "ﬁ İ"):
        found = known.judge(odd)
        assert found["lang"] in known.langs
        assert 0 <= found["score"] <= 1


def test_probabilities_of_the_next_character_add_up(spark):
    known = models(spark)
    letters = known.levels[0][0]
    for context in (" ka", "ung", "xyz"):
        codes = [ord(c) for c in context]
        keys = np.array([codes[0] << 48 | codes[1] << 32 | codes[2] << 16 | int(x) for x in letters], "u8")
        total = known.shares(keys).sum(axis=0)
        # What is missing is left for characters never seen.
        assert ((0.9 < total) & (total <= 1 + 1e-9)).all()


def test_a_text_in_parts_has_the_same_runs(monkeypatch):
    sample = text("bb", 50, 1) + "  ..  " + text("aa", 9, 2)
    whole = np.concatenate(list(language_id.run_keys(sample)))
    monkeypatch.setattr(language_id, "AT_ONCE", 7)
    assert (np.concatenate(list(language_id.run_keys(sample))) == whole).all()


def test_rare_runs_of_a_script_with_many_characters_are_kept(spark):
    draw = random.Random(1)
    sample = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(250_000))
    runs = np.unique(np.concatenate(list(language_id.run_keys(sample))))
    assert len(runs) > 240_000
    known = language_id.learn(spark.createDataFrame([(sample, "zz"), (text("aa", 60, 1), "aa")], "text string, lang string"))
    assert np.isin(runs, known.runs).all()


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.identify_languages(spark, folder)
    labelled = found.join(queries.read_documents(spark, folder).select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right = labelled.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_without_labelled_texts_no_language_is_named(spark):
    models = language_id.learn(spark.createDataFrame([], "text string, lang string"))
    texts = spark.createDataFrame([("some words",), (None,)], "text string")
    found = texts.select(language_id.identify(F.col("text"), models).alias("found")).select("found.*").collect()
    assert [(r.lang, r.score) for r in found] == [("und", 0.0)] * 2
