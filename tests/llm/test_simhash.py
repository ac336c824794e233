"""Fingerprints bit by bit, and groups against all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from leadlens.llm import simhash


def plain_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(map(ord, "\t\n\r\x0b\f"), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(prints):
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for p in root:
        for q in root:
            if ((p ^ q) & (1 << 64) - 1).bit_count() <= 3:
                root[top(p)] = top(q)
    return {p: top(p) for p in prints}


def test_fingerprints_equal_a_plain_count():
    # Made-up texts.
    for text in ["", " \n", "One", "one TWO", "a b c", "é É x Y\tz\x0bw q", "no\xa0break space here", "w " * 50, " ".join(f"w{i}" for i in range(70_000))]:
        assert simhash.fingerprint_of(text) == plain_print(text)


def test_links_join_what_all_pairs_join(spark):
    draw = random.Random(7)
    prints = set()
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(draw.randint(1, 12)):
            prints.add(value)
            for _ in range(draw.randint(1, 5)):
                value ^= 1 << draw.randrange(64)
    # A chain of links, and a ball around one value.
    prints |= {0b111 << 3 * i | 1 << 63 for i in range(20)} | {(1 << i) | (1 << j) for i in range(30) for j in range(i)} | {0}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    roots = simhash.components(simhash.find_links(df))
    got = {r.print: r.root for r in df.join(roots, F.xxhash64("print") == F.col("node"), "left").select("print", F.coalesce("root", F.xxhash64("print")).alias("root")).collect()}
    want = plain_groups(prints)
    assert len(set(got.values())) == len(set(want.values())) == len({(got[p], want[p]) for p in prints})


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = simhash.components(links).collect()
    assert len(roots) == 301
    assert len({r.root for r in roots}) == 1


def test_one_row_of_each_group_stays(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base + " end", "x"), (4, base.upper(), "x"), (None, base, "x"), (9, "other words stand here", None), (9, "other words stand here", None), (7, None, "x"), (8, "", "x"), (None, "alone with no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id string")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "9", "None"]
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_linked_names_the_smallest_member():
    members = np.array([0, 1, 3, 1 << 40, 0xFFFF], "i8")
    assert sorted(simhash.linked(members)) == [(1, 0), (3, 0), (1 << 40, 0)]
