"""Phrases against plain counts of every run of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadlens.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, least=10, within=50, top=2000):
    counts = defaultdict(Counter)
    total = Counter()
    for _, lang, text, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= within * a for q, b in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def _rows():
    draw = random.Random(5)
    words = ["The", "a", "über", "\U0001f600", "x\u00a0y", "long", "cat", "sat", "New", "york", "\u2028"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", " new york city "]) for _ in range(draw.randrange(60)))
        rows.append((i, draw.choice(["en", "de", None]), text, "clash"))
    return [*rows, *rows[:20], (1, "en", None, None), (2, None, "", None), (3, "en", "same words again " * 20_000, None), (4, "fr", "one", None)]


def test_phrases_equal_plain_counts(spark):
    rows = _rows()
    found = [tuple(r) for r in phrases.find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    assert len(found) == len(set(found)) > 50
    assert set(found) == _plain(rows)


def test_spilled_runs_add_up(monkeypatch):
    text = " ".join(str(i * i % 701) for i in range(9000)).encode()
    whole = Counter()
    words = text.split(b" ")
    for k in (1, 2, 3):
        whole.update(b" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    whole[b""] = len(words)
    for name, value in (("ENTRIES", 300), ("WORDS", 500), ("BURST", 3), ("SLICE", 100)):
        monkeypatch.setattr(phrases, name, value)
    trie, found, runs = phrases.PhraseTrie(), Counter(), 0
    for run in [*trie.add(text), *trie.spill(everything=True)]:
        assert run[0] == sorted(run[0])
        found.update(dict(zip(*run)))
        runs += 1
    assert found == whole and runs > len(set(words))


def test_bits_of_frequent_pairs_lack_none(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS", 7)
    monkeypatch.setattr(phrases, "SLICE", 50)
    rows = _rows()
    table = phrases.frequent_pairs(spark.createDataFrame(rows, SCHEMA), 10)
    ids = phrases._Ids()
    for lang in ("en", "de", "und"):
        for phrase in (p for _, _, p, *_ in _plain([(0, lang, r[2], "") for r in rows], within=10**9) if len(p.split(" ")) == 2):
            words, _, pair, _ = phrases._keys(ids, np.array([ids[w.encode()] for w in phrase.split(" ")]))
            assert phrases._has_bit(table, words).all() and phrases._has_bit(table, pair).all()
    assert 0 < table.astype(bool).sum() < 1000


def test_packed_hashes_are_small_and_exact():
    draw = np.random.default_rng(3)
    often, seldom = (draw.integers(0, 1 << 63, n, "u8") for n in (400, 300_000))
    blocks = [phrases._packed([often, often, seldom[i::4]], 7) for i in range(4)]  # eight and one times
    assert sum(b.nbytes for b in blocks) < 5 * (8 * len(often) + len(seldom))
    table = np.zeros(1 << phrases.PAIR_BITS - 3, "u1")
    whole = pa.Table.from_batches(blocks)
    for part in whole["part"].unique():
        for row in phrases._bits_of_part(whole.filter(pc.equal(whole["part"], part)), 7).to_pylist():
            table[row["part"] * 4096 :][:4096] = np.frombuffer(row["bits"], "u1")
    assert phrases._has_bit(table, often).all()
    assert phrases._has_bit(table, seldom).mean() < 0.001


def test_rare_triples_of_frequent_pairs_are_not_counted(spark):
    texts = ["a b"] * 10 + ["b c"] * 10 + ["a b c"] + ["x y z"] * 12
    docs = spark.createDataFrame([(i, "en", t, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r["phrase"]: r["n"] for r in phrases.count_phrases(docs, frequent=phrases.frequent_pairs(docs, 10)).collect()}
    assert found == {"": 79, "a": 11, "b": 21, "c": 11, "a b": 11, "b c": 11, "x": 12, "y": 12, "z": 12, "x y": 12, "y z": 12, "x y z": 12}


def test_no_text_gives_no_phrase(spark):
    assert phrases.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.find_collocations(spark.createDataFrame([(1, "en", None, None)], SCHEMA)).count() == 0
