"""The stages one after the other on a few made-up documents."""

import os

import corpus_pipeline
from leadlens.llm import mixing, simhash


def prose(i, n=60):
    return " ".join(f"w{i}x{j}" for j in range(n))


def test_documents_go_through_all_stages(spark, tmp_path):
    secret = "token=" + "ab12" * 8
    rows = [(i, prose(i), "en", f"s{i % 2}", len(prose(i))) for i in range(20)]
    rows += [(30, prose(3) + " end", "en", "s1", 0), (31, "too short", "en", "s0", 9), (32, None, None, None, None), (33, f"{prose(33)} {secret}", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(tmp_path, "documents.parquet"))
    columns, left = docs.columns, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(tmp_path, f"stage{i}")
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if i < 4:
            assert docs.columns == columns
        if i == 2:
            assert secret not in " ".join(r.text for r in docs.collect())
    assert left[0] == {*range(20), 30, 33}
    assert left[1] == left[2] == {*range(20), 33}
    assert left[3] == left[4]
    assert docs.where("not exact").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_rows_stay_themselves_when_scans_are_cut_anew(spark, tmp_path):
    rows = [(i, prose(i // 2), "s", 0) for i in range(60)]
    path = os.path.join(tmp_path, "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").repartition(6, "doc_id").write.parquet(path)
    kept, mixed = simhash.keep_one(spark.read.parquet(path)), mixing.mix(spark.read.parquet(path), block_words=16)
    # With fewer executors than before, a scan has fewer partitions.
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 60, 2)]
        words = [w for r in mixed.collect() for w in r.text.split()]
        assert sorted(words) == sorted(w for r in rows for w in r[1].split())
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")
