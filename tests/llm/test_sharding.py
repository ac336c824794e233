"""Shards stay put when one is added, and slots have no gaps."""

import zlib

from pyspark.sql import functions as F

from leadlens.llm import sharding


def test_growing_moves_rows_only_into_the_new_shard_and_evenly(spark):
    keys = spark.range(40_000).select("id", *[sharding.shard_of(F.col("id"), n).alias(f"s{n}") for n in (1, 5, 6, 40, 41)])
    r = keys.agg(
        F.max("s1").alias("one"),
        F.count_if((F.col("s5") != F.col("s6")) & (F.col("s6") != 5)).alias("astray_6"),
        F.count_if((F.col("s40") != F.col("s41")) & (F.col("s41") != 40)).alias("astray_41"),
        F.count_if(F.col("s41") == 40).alias("moved"),
    ).first()
    assert (r.one, r.astray_6, r.astray_41) == (0, 0, 0)
    assert abs(r.moved - 40_000 / 41) < 150
    sizes = [r["count"] for r in keys.groupBy("s40").count().collect()]
    assert len(sizes) == 40
    assert max(sizes) < 1.2 * 1000
    assert min(sizes) > 0.8 * 1000


def test_slots_are_gapless_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding.running_total, "__defaults__", (50,))
    rows = [(i, f"text {i}", "x") for i in range(300)] + [(7, "text 7", "x")] * 40 + [(None, None, None)] * 30 + [(8, "é\U0001f600", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    out = sharding.assign_shards(docs, 7).collect()
    assert len(out) == len(rows)
    for shard in {r.shard for r in out}:
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in out if r.doc_id is None}) == 1
    odd = next(r for r in out if r.doc_id == 8 and r.size == 6 + 16)
    assert odd.text_crc32 == zlib.crc32("é\U0001f600".encode())


def test_an_empty_table_gives_an_empty_result(spark):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0
