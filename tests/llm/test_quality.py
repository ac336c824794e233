"""Measures against a plain count, and host verdicts on small tables."""

import re
from collections import Counter

from leadlens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


# Made-up texts.
SENTENCE = "one two three four five six seven eight nine ten"
TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    SENTENCE,
    f"{SENTENCE} {SENTENCE}",
    f"{SENTENCE}\n{SENTENCE}\n\n \n{SENTENCE} x",
    "a " * 50,
    "é ü # $$ <b> | % & * 漢字 \U0001f600",
    " ".join(f"w{i % 97}" for i in range(5000)),
    " ".join(f"w{i}" for i in range(3000)) + "\nend",
    " ".join(["x y", "x y"]),
]


def test_measures_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: tuple(r[m] for m in quality.MEASURES) for r in quality.measure(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_a_bad_host_is_held_to_the_strict_rules_and_clean_documents_stay(spark):
    clean = " ".join(f"w{i}" for i in range(100))
    # Made-up junk, and a text with a few repeated words.
    symbols = clean + " " + "# " * 40 + "$" * 60
    near = clean + " " + " ".join(f"w{i}" for i in range(10))
    rows = [(i, "bad", "short", 1) for i in range(500)] + [(500, "bad", clean, 1), (501, "bad", symbols, 1), (502, "bad", near, 1)]
    rows += [(1000 + i, "good", clean, 1) for i in range(500)] + [(1500, "good", near, 1), (1502, "good", symbols, 1), (1501, None, clean, 1), (None, "good", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_words int")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {500, 1500, 1501, *range(1000, 1500)}


def test_junk_fails_on_every_host_and_clean_documents_stay(spark):
    # Made-up texts: symbols after every word, one line over and over, a table, and long words with a few signs.
    junk = " ".join(f"w{i}%%%" for i in range(100))
    lines = "\n".join([" ".join(f"w{i}" for i in range(60)), *["a b c"] * 6])
    table = "\n".join(f"w{i} | x{i} | y{i} | z{i}" for i in range(40))
    unspaced = " ".join("漢字" * 20 + f"{i}%" for i in range(40))
    clean = " ".join(f"w{i}" for i in range(100))
    rows = [(1, "a", junk), (2, "a", lines), (3, "a", table), (4, "b", unspaced)] + [(10 + i, "ab"[i % 2], clean) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {3, 4, *range(10, 110)}
    failed = {r.host: r.n_failed for r in quality.host_verdicts(quality.measure(docs), "source").collect()}
    assert failed == {"a": 2, "b": 0}


def test_hosts_are_judged_against_the_corpus(spark):
    counts = {"worse": (300, 700), "usual": (1000, 9000), "tiny": (1, 2)}
    rows = [(host, 5 if i < bad else 50) for host, (bad, good) in counts.items() for i in range(bad + good)]
    rows += [(f"small{i}", 50) for i in range(50) for _ in range(3)]
    docs = spark.createDataFrame(rows, "host string, n_words long").selectExpr("*", "5 * n_words word_chars", "0L n_repeat_words", "0L n_symbols", "1L n_lines", "0L n_dup_lines")
    assert {r.host for r in quality.host_verdicts(docs, "host").collect() if r.often_fails} == {"worse"}


def test_a_small_host_is_drawn_to_the_rate_of_all(spark):
    rows = [("small", 5)] * 2 + [("large", 50)] * 900 + [("large", 5)] * 100 + [("other", 50)] * 450 + [("other", 5)] * 50
    docs = spark.createDataFrame(rows, "host string, n_words long").selectExpr("host", "n_words", "5 * n_words word_chars", "0L n_repeat_words", "0L n_symbols", "1L n_lines", "0L n_dup_lines")
    rates = {r.host: r for r in quality.host_verdicts(docs, "host").collect()}
    assert 0.1 < rates["small"].rate < 1
    assert abs(rates["large"].rate - 0.1) < 0.01


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert quality.keep_good(docs).count() == 0
