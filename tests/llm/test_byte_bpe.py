"""Ids equal those of an independent encoder, and decode to the same bytes."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
CODEC = byte_bpe.codec(PATH, byte_bpe.PATTERN)
OTHER = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=CODEC.ranks, special_tokens={})

# Made-up texts.
TEXTS = [
    "",
    " ",
    "Hello world's  double  spaces \n\n x\t",
    "aaaaaaaaaaaaaaaaaaa",
    "naïve café 漢字かな \U0001f600\U0001f468‍\U0001f469 é",
    "<|endoftext|> 1234567890",
    "\x00\x1c\x1d\x1e\x1f\x85  　﻿ x \x1c y",
    "ab" * 20000,
    "the quick brown fox " * 3000,
    "\n" * 5000 + "x",
]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_ids_equal_the_other_encoder(text):
    import numpy as np

    ids = np.frombuffer(CODEC.encode(text), "<i4")
    assert ids.tolist() == OTHER.encode_ordinary(text)
    assert CODEC.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("abcdeinrst '", max_size=200))
def test_any_text(text):
    import numpy as np

    assert np.frombuffer(CODEC.encode(text), "<i4").tolist() == OTHER.encode_ordinary(text)


def test_columns_keep_nulls_and_other_columns(spark, monkeypatch):
    rows = [(1, None, 5), (None, "", 6), (1, "one two", None), (1, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    out = docs.withColumn("found", byte_bpe.encode(docs.text, PATH))
    out = out.withColumn("back", byte_bpe.decode(out.found, PATH)).collect()
    assert [(r.ids, r.found, r.back and bytes(r.back)) for r in out] == [(5, None, None), (6, [], b""), *[(None, OTHER.encode_ordinary("one two"), b"one two")] * 2]
    assert docs.limit(0).select(byte_bpe.encode(docs.text, PATH)).count() == 0


def test_long_texts_are_cut_without_changing_ids(monkeypatch):
    text = "some words, and 12 more  \n" * 50
    whole = CODEC.encode(text)
    monkeypatch.setattr(byte_bpe, "AT_ONCE", 7)
    assert CODEC.encode(text) == whole
