"""The trie against one built from whole rebuilt conversations."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from leadlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def _trie(table):
    conv = F.col("conv_id")
    return prefix_trie(table, conv - conv % 100, F.crc32(conv.cast("string").cast("binary")) % 6, 5)


def _plain(rows):
    """Nodes of the trie, every rebuilt conversation being written out."""
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        whole = own.get(c - c % 100, [])[:h] + own[c][h:]
        for d in range(len(whole) + 1):
            members[tuple(whole[:d])].append(c)
        ends[tuple(whole)].append(c)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    out = set()
    for node, convs in members.items():
        children = [n for n in below[node] if len(n) == len(node) + 1]
        leaves = [n for n in below[node] if len(below[n]) == 1]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n)
        ids = ",".join(map(str, ends.get(node, [])))
        parent = members[node[:-1]][0] if node else None
        out.add((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return out


def _same(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in _trie(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _plain(rows)


def test_trie_equals_one_of_whole_texts(spark):
    # Made-up chat turns for the test: few different texts, so that many prefixes are shared.
    draw = random.Random(3)
    rows = []
    for conv in [*range(0, 40), *range(100, 130), *range(205, 215)]:
        for turn in range(draw.choice([1, 2, 4, 8])):
            rows.append((conv, turn, "ab"[turn % 2], draw.choice(["x", "yy", "", "é\U0001f600"]), "z"))
    _same(spark, rows)


def test_odd_turns(spark):
    # Made-up chat turns for the test: null turns, roles and texts, repeated rows, ties, a long and a deep conversation.
    rows = [(100, None, None, None, "z"), (100, 1, "a", None, None), (100, 1, "a", None, None), (101, 3, "b", "t", None), (101, 3, "a", "t", None)]
    rows += [(102, t, "a", "same", None) for t in range(300)] + [(103, t, "a", "same", None) for t in range(299)] + [(104, 0, "a", "long " * 50_000, None)]
    _same(spark, rows)


def test_no_turn_gives_no_node(spark):
    assert _trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert _trie(spark.createDataFrame([(None, 1, "a", "b", None)], SCHEMA)).count() == 0
