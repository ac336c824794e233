"""Recall against all distances, exact scores, and odd vectors."""

import numpy as np

from leadlens.llm import nearest


def search(spark, ids, vectors, k=10, every=10, **options):
    rows = [(int(i) if i is not None else None, None if v is None else [None if x is None else float(x) for x in v], 0.5) for i, v in zip(ids, vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double")
    found = {}
    for r in nearest.find_nearest(df, df.where(f"vec_id % {every} = 0"), k, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def exact(ids, vectors, query, k):
    apart = np.sqrt(((vectors.astype("f4").astype("f8") - vectors[query].astype("f4").astype("f8")) ** 2).sum(axis=1))
    order = [i for i in np.lexsort([ids, apart]) if ids[i] != ids[query]][:k]
    return [(int(ids[i]), apart[i]) for i in order]


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 24))
    vectors = centres[draw.integers(0, 20, 3000)] + draw.normal(scale=0.6, size=(3000, 24))
    found = search(spark, np.arange(3000), vectors, shard_rows=1000)
    assert len(found) == 300
    hits = 0
    for q, got in found.items():
        want = exact(np.arange(3000), vectors, q, 10)
        assert len(got) == 10
        hits += len({i for i, _ in got} & {i for i, _ in want})
        for i, score in got:
            assert abs(score - np.sqrt(((vectors[i].astype("f4").astype("f8") - vectors[q].astype("f4").astype("f8")) ** 2).sum())) < 1e-12
    assert hits / 3000 > 0.97


def test_a_vector_that_a_third_shares(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(900, 8))
    vectors[::3] = vectors[0]
    found = search(spark, np.arange(900), vectors, every=5, shard_rows=400)
    for q, got in found.items():
        assert [i for i, _ in got] == [i for i, _ in exact(np.arange(900), vectors, q, 10)]


def test_vectors_far_from_the_origin(spark):
    draw = np.random.default_rng(3)
    vectors = (1000 + draw.normal(size=(3000, 16))).astype("f4")
    found = search(spark, np.arange(3000), vectors, every=20, shard_rows=1500)
    hits = sum(len({i for i, _ in got} & {i for i, _ in exact(np.arange(3000), vectors, q, 10)}) for q, got in found.items())
    assert hits / 1500 > 0.95


def test_a_repeated_query_is_asked_once(spark):
    found = search(spark, [0, 0, *range(1, 40)], [[1, 0], [1, 0], *[[1, i] for i in range(1, 40)]], every=100)
    assert [i for i, _ in found[0]] == list(range(1, 11))


def test_odd_vectors_take_no_part(spark):
    vectors = [[1, 0], [0, 1], None, [0, 0], [float("nan"), 1], [1, None], [float("inf"), 0], [], [2, 0], [1, 0, 0], [1, 0]]
    ids = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, None]
    found = search(spark, ids, vectors, every=1)
    assert found == {0: [(8, 1.0), (1, 2**0.5)], 1: [(0, 2**0.5), (8, 5**0.5)], 8: [(0, 1.0), (1, 5**0.5)]}
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.find_nearest(df, df, 3).count() == 0
