"""Counts equal the library's on whole texts, however small the windows."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.llm import token_counts

WORDS = token_counts.counter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
BYTES = token_counts.counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def whole(counter, text):
    return len(counter.tokenizer.encode(text, add_special_tokens=False))


# Made-up texts.
TEXTS = [
    "",
    " \n ",
    "It's the end, isn't it? 12 345",
    "a<|endoftext|>b <|startoftext|> <|endoftext |>",
    "é x ́y \x1c\x85 z　w İK",
    "漢字かな交じり文" * 50,
    "ab" * 500,
    "word " * 300,
    "x" * 300 + " " + "y" * 300 + "\n\n" + "z z " * 40,
]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_counts_equal_the_library(text):
    assert WORDS.by_word
    assert not BYTES.by_word
    assert WORDS.count(text) == whole(WORDS, text)
    for window, overlap in ((16, 4), (64, 8), (100, 99)):
        assert token_counts.count_spliced(text, WORDS.starts_of, window, overlap) == whole(WORDS, text)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=120) | st.text("abc's \n1<|>é", max_size=300))
def test_any_text_spliced(text):
    assert WORDS.count(text) == whole(WORDS, text)
    assert token_counts.count_spliced(text, WORDS.starts_of, 20, 5) == whole(WORDS, text)


def test_a_text_beyond_the_window(spark):
    text = "Some words, and more of them: it's 12. " * 3000
    docs = spark.createDataFrame([(1, text, 0), (None, None, 1), (1, text, 0), (2, "", 0)], "doc_id long, text string, n_tokens int")
    out = docs.select("doc_id", token_counts.count_tokens(docs.text, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).alias("n"))
    n = whole(WORDS, text)
    assert [r.n for r in out.collect()] == [n, 0, n, 0]
