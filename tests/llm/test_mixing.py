"""Targets against repeated resharing, and what the mix takes against the targets."""

import numpy as np
import pytest

from leadlens.llm import mixing


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        rest = sum(weight[s] for s in names if s not in capped)
        target = {s: 3.0 * sizes[s] if s in capped else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 1000}, {"a": 5000, "b": 10, "c": 900, None: 40}, {"b": 0, "a": 7, "é": 1000, "z": 3}, {f"s{i}": i**3 for i in range(12)}], ids=range(4))
def test_targets_equal_repeated_resharing(spark, sizes):
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.target for r in found.collect()} == pytest.approx(plain_targets(sizes))


def test_permutations_reach_every_place_once():
    for n in (1, 2, 3, 17, 64, 1000, 4097):
        out = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, -n))
        assert sorted(out) == list(range(n))


def documents(spark):
    # Made-up texts of many lengths, a hot source, repeated rows and odd values.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(i % 90)), f"s{i % 7 if i % 3 else 0}", 5) for i in range(400)]
    rows += [(1, "same text here", "s1", 1)] * 30 + [(None, None, None, None), (None, "no id or source", None, 0), (7, "", "s1", 0)]
    rows += [(500, "long " * 20_000, "s2", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long"), rows


@pytest.fixture()
def by_tens(monkeypatch):
    monkeypatch.setattr(mixing.running_total, "__defaults__", (60,))


def test_sources_meet_their_targets_and_no_document_is_overused(spark, by_tens):
    docs, rows = documents(spark)
    out = mixing.measure_mix(docs, block_words=16).collect()
    assert len(out) == len(rows)
    by_source = {}
    for r in out:
        assert r.taken <= 3 * r["size"]
        by_source.setdefault(r.source, [r.target, 0, 0])
        by_source[r.source][1] += r.taken
        by_source[r.source][2] += r["size"]
    for target, taken, size in by_source.values():
        assert taken == round(target)
        assert target <= 3 * size
    again = mixing.measure_mix(docs.repartition(5), block_words=16).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_the_mix_holds_the_words_taken(spark, by_tens):
    docs, rows = documents(spark)
    taken = {}
    for r in mixing.measure_mix(docs, block_words=16).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    mixed = mixing.mix(docs, block_words=16)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        assert r.n_chars == len(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {k: v for k, v in taken.items() if v}


def test_shards_get_blocks_of_all_sources(spark):
    targets = spark.createDataFrame([("a", 100_000, 50_000.0), ("b", 100_000, 150_000.0)], "source string, source_size long, target double")
    shards = mixing.deal_places(targets, 10, 1000).groupBy("shard").pivot("source").count().collect()
    assert len(shards) == 20
    assert all(150 < r.a < 350 and r.a + r.b == 1000 for r in shards)


def test_repeats_are_spread_over_the_mix_and_its_shards(spark):
    # Made-up texts; the small source is taken three times.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(20)), "b" if i < 40 else "a", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    order = [r.doc_id for r in mixing.mix(docs, block_words=20).collect()]
    assert all(order.count(i) == 3 for i in range(40))
    assert sum(a == b for a, b in zip(order, order[1:])) < 5
    shards = {r.doc_id: r.shards for r in mixing.measure_mix(docs, block_words=20, shard_blocks=50).collect()}
    assert {s for found in shards.values() for s in found} == set(range(8))
    assert sum(len(set(shards[i])) > 1 for i in range(40)) > 30
    seen = {}
    for at, i in enumerate(order):
        seen.setdefault(i, []).append(at // 50)
    assert seen == {i: found for i, found in shards.items() if found}


def test_an_empty_table_gives_an_empty_result(spark):
    docs = documents(spark)[0].limit(0)
    assert mixing.measure_mix(docs).count() == 0
    assert mixing.mix(docs).count() == 0
