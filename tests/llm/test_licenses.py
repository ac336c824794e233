"""Phrases found word for word, and notices found despite small edits."""

import re

from leadlens.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def phrase_places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in licenses.PHRASES:
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), sorted(found)


# Made-up texts around public license wording.
TEXTS = [
    None,
    "",
    "...",
    "cc",
    "CC BY",
    "CC-BY cc by cc cc by. All rights reserved! all rights all rights reserved",
    "GNU General Public License, general public licenses, General (Public) LICENSE",
    "aK cc by İ K",
    "genéral public license éall rights reserved",
    "word " * 20000 + "all rights reserved " + "word " * 20000,
    "all rights reserved " * 3000,
]


def test_phrases_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(TEXTS)] + [(None, "cc by", "x")], "doc_id long, text string, template string")
    out = licenses.find_notices(docs).collect()
    got = sorted((r.doc_id or -1, r.n_words, sorted((p.first_word, p.label) for p in r.places if p.whole)) for r in out)
    want = sorted([((i % 9) or -1, *phrase_places(t)) for i, t in enumerate(TEXTS)] + [(-1, 2, [(0, "cc-by")])])
    assert got == want


def test_notices_survive_small_edits_and_need_most_of_their_words(spark):
    notice = dict(licenses.NOTICES)["bsd"]
    texts = {
        1: f"Some code. {notice}: one",
        2: "x " + notice.replace("binary forms", "binary or other forms"),
        3: notice[: len(notice) // 2],
        4: "in source of the and that in binary and are permitted",
        5: "Released under the MIT License.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = {r.doc_id: {p.label for p in r.places} for r in licenses.find_notices(docs).collect()}
    assert labels == {1: {"bsd"}, 2: {"bsd"}, 3: set(), 4: set(), 5: {"mit"}}


def test_repeated_pairs_are_no_notice(spark):
    texts = {
        1: "Ratings: 4.0 4.0 4.0 4.0 4.0 4.0",
        2: "Licensed under CC BY-SA 4.0 4.0 4.0 4.0 4.0 4.0",
        3: "open source software " * 200,
        4: "Released under the MIT License. " * 3,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(p.label, p.first_word, p.last_word) for p in r.places if not p.whole] for r in licenses.find_notices(docs).collect()}
    assert found[1] == found[3] == []
    assert [f[:2] for f in found[2]] == [("cc-by-sa", 0)] and found[2][0][2] < 10
    assert found[4] == [("mit", 0, 4), ("mit", 5, 9), ("mit", 10, 14)]


def test_an_empty_table_gives_an_empty_result(spark):
    assert licenses.find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
