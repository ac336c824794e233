"""Laws and properties of the operators that have no single fixed output."""

import json
import math

from pyspark.sql import functions as F

from leadlens.functions import ordered
from leadlens.functions.ordered import BUCKET, exact_quantiles, in_ranges
from leadlens.operators import browse, evaluation, profile, sampling, scores
from leadlens.operators.profile import numeric_long
from leadlens.plans import reports
from leadlens.sources import tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_latest_scores_is_idempotent_and_order_free(spark, sf001):
    stored = tables.lead_scores(spark, sf001)
    once = scores.merge_latest_scores(stored)
    assert _same(scores.upsert_scores(once, stored), once)
    run_ids = sorted(r[0] for r in stored.select("run_id").distinct().collect())
    current = None
    for rid in reversed(run_ids):
        part = stored.where(F.col("run_id") == rid)
        current = scores.merge_latest_scores(part) if current is None else scores.upsert_scores(current, part)
    assert _same(current, once)


def test_pages_concatenate_to_the_sorted_table(spark):
    # Made-up rows for the test: 25 leads with a few tied and null scores.
    rows = [(f"L{i:04d}", None if i % 7 == 0 else float(i % 5), "High Priority", i % 2) for i in range(25)]
    view = spark.createDataFrame(rows, "lead_id string, lead_score double, lead_category string, converted long")
    pages = [browse.browse_leads(view, sort_by="lead_score", sort_desc=True, page=p, limit=10).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 5, 0]
    assert all(r["total"] == 25 and r["pages"] == 3 for p in pages for r in p)
    ids = [r["lead_id"] for p in pages for r in p]
    assert [r["rank"] for p in pages for r in p] == list(range(1, 26))
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert ids == [r[0] for r in ordered]
    assert browse.browse_leads(view, converted=0, priority="All", sort_by="nope").select("total").first()[0] == 13


def test_sample_is_exact_and_partition_free(spark, sf001):
    leads = tables.leads(spark, sf001)
    a = sampling.sample_n(leads, 5000, 42)
    b = sampling.sample_n(leads.repartition(5), 5000, 42)
    assert a.count() == 5000
    assert _same(a, b)
    assert a.exceptAll(leads).count() == 0


def test_split_sizes_parts_and_partitioning(spark, sf001):
    leads = tables.leads(spark, sf001)
    split = sampling.stratified_split(leads)
    n = leads.count()
    counts = {r["converted"]: r["count"] for r in leads.groupBy("converted").count().collect()}
    quotas = sampling.split_quotas(counts, 0.2)
    assert sum(quotas.values()) == math.ceil(n / 5)
    got = {r["converted"]: r["count"] for r in split.where("split = 'test'").groupBy("converted").count().collect()}
    assert got == quotas
    assert _same(split.drop("split"), leads)
    assert _same(split, sampling.stratified_split(leads.repartition(3)))


def test_split_spreads_a_hot_group_of_copies(spark):
    # Made-up rows for the test: one row repeated 3,000 times among 6,000 distinct rows.
    hot = spark.range(3000).select(F.lit(7).alias("k"), F.lit(1).alias("converted"))
    rest = spark.range(6000).select((F.col("id") + 100).alias("k"), (F.col("id") % 3 == 0).cast("int").alias("converted"))
    df = hot.unionByName(rest)
    split = sampling.stratified_split(df, "converted", 0.2, seed=1)
    assert split.count() == 9000
    assert split.where("split = 'test'").count() == 1800
    assert _same(split.drop("split"), df)


def test_split_quotas_largest_remainder():
    assert sampling.split_quotas({0: 7915, 1: 4217}, 0.2) == {0: 1583, 1: 844}
    assert sampling.split_quotas({0: 1, 1: 1}, 0.2) == {0: 1, 1: 0}
    assert sampling.split_quotas({0: 5}, 0.2) == {0: 1}


def test_exact_quantiles_equal_sorted_values(spark):
    # Long, short, repeated, one-valued and empty made-up columns.
    columns = {
        "long": F.xxhash64("id") / 1e6,
        "hot": F.when(F.col("id") % 3 == 0, 7.5).otherwise(F.col("id") % 50),
        "short": F.when(F.col("id") < 10, F.col("id") * 1.5),
        "one": F.when(F.col("id") == 5, F.lit(2.0)).otherwise(F.lit(float("nan"))),
        "none": F.lit(None),
    }
    long = numeric_long(spark.range(40_000).select(*[c.cast("double").alias(n) for n, c in columns.items()]), list(columns))
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.9999, 1.0]
    found = {r["column_name"]: r for r in exact_quantiles(long, probs).collect()}
    values = {}
    for r in long.where("value is not null and not isnan(value)").collect():
        values.setdefault(r["column_name"], []).append(r["value"])
    assert found.keys() == values.keys() == {"long", "hot", "short", "one"}
    for name, own in values.items():
        own.sort()
        assert found[name]["n"] == len(own)
        for i, p in enumerate(probs):
            at = p * (len(own) - 1)
            low, high = own[math.floor(at)], own[math.ceil(at)]
            assert math.isclose(found[name][f"q{i}"], low + (at - math.floor(at)) * (high - low), rel_tol=1e-12)


def test_split_places_rows_without_shuffling_them(spark):
    # Made-up rows, a third of them copies of one.
    rows = spark.range(9000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("x"), (F.col("id") % 3 == 0).cast("int").alias("converted"))
    for share in (0.2, 0.5):
        split = sampling.stratified_split(rows, test_size=share)
        counts = {(r["converted"], r["split"]): r["n"] for r in split.groupBy("converted", "split").agg(F.count("*").alias("n")).collect()}
        assert counts == {(0, "test"): 6000 * share, (0, "train"): 6000 * (1 - share), (1, "test"): 3000 * share, (1, "train"): 3000 * (1 - share)}
        assert _same(split.drop("split"), rows)
        assert _same(split, sampling.stratified_split(rows.repartition(7), test_size=share))


def test_bins_hold_scores_by_their_edges(spark):
    scores = spark.createDataFrame([(0.0,), (1.0,), (0.7,), (0.7,), (0.3,)], "lead_score double")
    for r in evaluation.score_histogram(scores).where("n > 0").collect():
        inside = [s for s in (0.0, 1.0, 0.7, 0.7, 0.3) if r["lower"] <= s and (s < r["upper"] or r["bin"] == 49)]
        assert r["n"] == len(inside)


def test_columns_without_values_keep_their_rows(spark, sf001):
    empty = tables.leads(spark, sf001).limit(50).withColumns({"customer_annual_income": F.lit(None).cast("double"), "lead_source": F.lit(None).cast("string")})
    assert profile.schema_summary(empty).count() == 36
    assert profile.fit_scoring_profile(empty).where("column = 'median_annual_income'").count() == 1
    assert profile.describe_numeric(empty.limit(0)).count() == 24


def test_missing_scores_sort_last_both_ways(spark):
    view = spark.createDataFrame([("a", float("nan")), ("b", 0.2), ("c", None), ("d", 0.9)], "lead_id string, lead_score double")
    for descending, order in ((True, "dbac"), (False, "bdac")):
        assert "".join(r["lead_id"] for r in view.orderBy(*browse.browse_order(view, "lead_score", descending)).collect()) == order


def test_approximate_quantiles_within_rank_error(spark, sf001):
    leads = tables.leads(spark, sf001)
    got = {r["column_name"]: r for r in reports.approx_numeric_quartiles(spark, sf001).collect()}
    med = {r["column_name"]: r for r in reports.approx_feature_medians(spark, sf001).collect()}
    for c in ("customer_annual_income", "first_contact_response_hrs", "customer_age"):
        vals = sorted(v for (v,) in leads.select(c).collect() if v is not None and not math.isnan(v))
        n = len(vals)
        assert got[c]["n"] == n and med[c]["n"] == n

        def ok(value, p, tol):
            lo = vals.index(value) + 1
            hi = n - vals[::-1].index(value)
            return value in vals and (abs(lo - p * n) <= tol * n + 1 or abs(hi - p * n) <= tol * n + 1 or lo <= p * n <= hi)

        for p, q in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert ok(got[c][q], p, 0.01)
        assert got[c]["q25"] <= got[c]["q50"] <= got[c]["q75"]
        assert ok(med[c]["median"], 0.5, 0.001)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = reports.roc_auc(spark, sf001).first()
    approx = reports.approx_roc_auc(spark, sf001).first()
    assert (approx["n_pos"], approx["n_neg"]) == (exact["n_pos"], exact["n_neg"])
    assert abs(approx["auc"] - exact["auc"]) <= 0.002


def test_auc_equals_pairwise_definition(spark):
    # Made-up pairs for the test, with tied scores across classes.
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.2), (1, 0.2), (0, 0.1), (0, 0.5)]
    pairs = spark.createDataFrame(rows, "label int, score double").withColumn("predicted", F.lit(0))
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert math.isclose(evaluation.roc_auc(pairs).first()["auc"], want)
    curve = evaluation.roc_curve(pairs).orderBy("point").collect()
    assert (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0)
    assert (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)


def test_records_parse_back(spark, sf001):
    view = reports.scored_view(spark, sf001)
    recs = reports.lead_records_json(spark, sf001).limit(300).collect()
    cols = view.columns
    for r in recs:
        obj = json.loads(r["record"])
        assert list(obj) == cols
        assert obj["lead_id"] == r["lead_id"]
        assert all(not (isinstance(v, float) and math.isnan(v)) for v in obj.values())


def test_one_hot_and_matrix_match_slot_names(spark, sf001):
    from leadlens.plans import modeling

    names = modeling.encoded_feature_names(spark, sf001).orderBy("position").collect()
    hot = modeling.one_hot_categories(spark, sf001).first()["indicators"]
    assert len(hot) == len(names) - 27
    matrix = modeling.feature_matrix(spark, sf001)
    sizes = matrix.select(F.size("features").alias("k")).distinct().collect()
    assert [r["k"] for r in sizes] == [len(names)]
    bad = matrix.select(F.exists("features", lambda x: x.isNull() | F.isnan(x)).alias("b")).where("b").count()
    assert bad == 0


def test_current_score_table_upserts_are_replay_safe(spark, sf001, tmp_path):
    from leadlens.sources import current_scores

    stored = tables.lead_scores(spark, sf001)
    path = str(tmp_path / "current")
    run_ids = sorted(r[0] for r in stored.select("run_id").distinct().collect())
    for rid in run_ids:
        current_scores.upsert(spark, path, stored.where(F.col("run_id") == rid))
    last = current_scores.upsert(spark, path, stored.where(F.col("run_id") == run_ids[-1]))
    assert _same(last, scores.merge_latest_scores(stored))


def test_ranges_follow_the_order_and_the_shuffle_partitions(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("g"), F.floor(F.col("id") / 7).cast("double").alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = in_ranges(rows, "v", ["g"]).select("g", "v", BUCKET).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r[BUCKET] for r in found}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [r[BUCKET] for r in sorted(found)]
    assert ordered == sorted(ordered)
    assert len({(r.g, r.v) for r in found}) == len({tuple(r) for r in found})


def test_constant_and_empty_columns_have_no_correlation(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 4.0, None), (1.0, 3.0, 6.0, None), (1.0, 4.0, 8.0, 5.0)], "a double, b double, c double, d double")
    found = {(r.col_a, r.col_b): (r.n, r.r) for r in profile.correlations(rows, ["a", "b", "c", "d"]).collect()}
    assert found[("a", "b")] == (3, None) and found[("b", "d")] == (1, None)
    assert found[("b", "c")][0] == 3 and abs(found[("b", "c")][1] - 1) < 1e-12
    assert {(r.n, r.r) for r in profile.correlations(rows.limit(0), ["a", "b"]).collect()} == {(0, None)}


def test_a_table_has_a_new_version_after_a_write(spark, tmp_path):
    path = str(tmp_path / "leads.parquet")
    spark.range(3).write.parquet(path)
    before = tables.version_of(spark, str(tmp_path), "leads")
    assert tables.version_of(spark, str(tmp_path), "leads") == before
    spark.range(3).write.mode("append").parquet(path)
    assert tables.version_of(spark, str(tmp_path), "leads") != before


def test_column_quantiles_are_exact_whatever_rows_suggest(spark, monkeypatch):
    # Made-up columns: spread, repeated, mostly missing and empty ones.
    columns = {
        "long": F.xxhash64("id") / 1e6,
        "hot": F.when(F.col("id") % 3 == 0, 7.5).otherwise(F.col("id") % 50),
        "few": F.when(F.col("id") < 10, F.col("id") * 1.5),
        "none": F.lit(None),
    }
    wide = spark.range(40_000).select(*[c.cast("double").alias(n) for n, c in columns.items()])
    probs = [0.0, 0.25, 0.5, 0.9999, 1.0]
    expected = {r["column_name"]: r for r in exact_quantiles(numeric_long(wide, list(columns)), probs).collect()}
    for rows in (200_000, 40):  # forty rows suggest many a wrong place
        monkeypatch.setattr(ordered, "GUIDING_ROWS", rows)
        assert {r["column_name"]: r for r in ordered.column_quantiles(wide, list(columns), probs).collect()} == expected


def test_a_split_computes_its_rows_once_to_find_the_cut(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def costly(i):
        computed.add(1)
        return i * i

    rows = spark.range(3000, numPartitions=3).select("id", (F.col("id") % 3 == 0).cast("long").alias("converted"), costly("id").alias("square"))
    split = sampling.stratified_split(rows)
    assert computed.value == 3000
    assert split.where("split = 'test'").count() == 600
