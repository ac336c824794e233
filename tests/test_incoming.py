"""New leads from raw files to scores, advice and drift."""

import bisect
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leadlens.operators import batches as ops
from leadlens.operators import drift
from leadlens.operators.any_table import fit_coefficients
from leadlens.operators.encoding import fit_feature_encoding
from leadlens.operators.models import fixed_weight_scores
from leadlens.plans import batches, modeling, training
from leadlens.plans.modeling import EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS
from leadlens.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from leadlens.sources import tables
from leadlens.sources.csv_files import lines_of_files
from leadlens.streaming import advice

AT = dt.datetime(2025, 8, 1, 9)


def test_raw_files_become_typed_lines(spark):
    # Made-up files for the test: byte order mark, CRLF, quoted line breaks, a bad number, no last line break.
    files = [
        ("a.csv", AT, '﻿lead_id,customer_age,notes,deal_value_usd\r\nN1,41.0,"two\r\nlines, ""quoted""", 10.5 \r\nN2,x,,1'.encode()),
        ("a.csv", AT, b"a second copy of the delivery is not read again"),
        ("b.csv", AT, b'"notes","lead_id"\n"","N3"\n'),
        ("c.csv", AT, b"lead_id,notes\n"),
        ("d.csv", AT, b""),
        ("e.CSV", AT, b"lead_id\nN4\n"),
    ]
    table = spark.createDataFrame(files[:1] + files[2:], "file_name string, received_at timestamp, content binary")
    parsed = ops.parse_lines(lines_of_files(table.union(table))).cache()
    good = {r["lead_id"]: r for r in ops.accepted_lines(parsed, keep_header=True).collect()}
    assert set(good) == {"N1", "N3"}
    assert (good["N1"]["line_no"], good["N1"]["customer_age"], good["N1"]["deal_value_usd"]) == (2, 41, 10.5)
    assert good["N1"]["notes"] == 'two\r\nlines, "quoted"'
    assert good["N3"]["notes"] is None and good["N3"]["header"] == "notes,lead_id"
    bad = ops.rejected_lines(parsed).collect()
    assert [(r["file_name"], r["line_no"], r["column"]) for r in bad] == [("a.csv", 3, "customer_age")]


def test_weighted_scores_equal_those_of_the_feature_vector(spark, odd):
    leads = tables.leads(spark, odd)
    profile, encoder = fit_feature_encoding(leads)
    accepted = ops.ingest(tables.lead_batches(spark, odd), keep_header=True)
    key = F.concat_ws("|", "file_name", "line_no", "received_at")
    scored = ops.score_with_weights(ops.complete_columns(accepted, profile), profile, encoder, EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS)
    scored = scored.where("lead_score is not null").withColumn("lead_id", key)
    vectors = encoder.pipeline(spark).transform(scored.drop("lead_score", "predicted_conversion", "lead_category"))
    want = {r["lead_id"]: r["lead_score"] for r in fixed_weight_scores(vectors, encoder, EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS).collect()}
    got = {r["lead_id"]: r["lead_score"] for r in scored.select("lead_id", "lead_score").collect()}
    assert got and got == pytest.approx(want, abs=1e-12)


def test_drift_equals_a_plain_count(spark, sf001):
    accepted = ops.ingest(tables.lead_batches(spark, sf001), keep_header=True).cache()
    leads = tables.leads(spark, sf001)
    columns = ["deal_value_usd", "customer_age", "first_contact_response_hrs", "customer_state", "lead_source"]
    base = {c: [r[c] for r in leads.select(columns).collect() if r[c] is not None and r[c] == r[c]] for c in columns}
    new = defaultdict(list)
    for r in accepted.select("received_at", *columns).collect():
        for c in columns:
            if r[c] is not None:
                new[r["received_at"].date().replace(day=1), c].append(r[c])
    got = {(r["month"], r["column_name"]): r for r in drift.feature_drift(accepted, leads).collect()}
    assert len(got) == len({m for m, _ in new}) * len(NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    for (month, c), values in new.items():
        if c in NUMERIC_FEATURES:
            a, b = sorted(values), sorted(base[c])
            want = max(abs(bisect.bisect_right(a, x) / len(a) - bisect.bisect_right(b, x) / len(b)) for x in {*a, *b})
        else:
            a, b = Counter(values), Counter(base[c])
            want = sum(abs(a[v] / len(values) - b[v] / len(base[c])) for v in {*a, *b}) / 2
        row = got[month, c]
        assert row["drift"] == pytest.approx(want, abs=1e-12)
        assert row["cells"] - row["missing"] == len(values)


def test_equal_distributions_do_not_drift(spark, odd):
    leads = tables.leads(spark, odd)
    same = leads.withColumns({"received_at": F.lit(AT), "header": F.lit(",".join(leads.columns))})
    assert {r["drift"] for r in drift.feature_drift(same, leads).collect()} <= {0.0, None}


def test_backfill_completes_the_current_scores(spark, odd):
    rows = modeling.backfill_lead_scores(spark, odd).collect()
    ids = [r["lead_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert {r["lead_id"] for r in tables.leads(spark, odd).select("lead_id").collect()} <= set(ids)
    from leadlens.plans.reports import current_scores

    current = {r["lead_id"]: r["lead_score"] for r in current_scores(spark, odd).collect()}
    assert {r["lead_id"]: r["lead_score"] for r in rows if not r["backfilled"]} == current


def test_advice_stream_takes_each_line_once_across_a_restart(spark, odd, tmp_path):
    lines = tables.lead_batches(spark, odd)
    profile, encoder = fit_feature_encoding(tables.leads(spark, odd))
    model = (profile, encoder, EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS)
    drop, sink, checkpoint = (str(tmp_path / n) for n in ("drop", "sink", "checkpoint"))
    for _ in range(2):  # the second time, all deliveries arrive again
        lines.write.mode("append").parquet(drop)
        advice.start_advice_stream(spark, drop, *model, sink, checkpoint).awaitTermination()
    got, want = spark.read.parquet(sink), advice.advise_lines(lines, *model)
    assert got.count() == want.count() > 0
    short = ["file_name", "line_no", "received_at", "prediction_label", "lead_category", "key_factors"]
    assert got.select(short).exceptAll(want.select(short)).count() == 0


def test_lead_with_three_fields_gets_advice(spark, sf001):
    profile, encoder = fit_feature_encoding(tables.leads(spark, sf001))
    lead = {"file_name": "one.csv", "line_no": 2, "received_at": AT, "header": "lead_id,customer_credit_score,lead_source"}
    lead |= {"lead_id": "N1", "customer_credit_score": "750", "lead_source": "Web Form"}
    from leadlens.schema import LEAD_BATCHES_SCHEMA

    line = spark.createDataFrame([tuple(lead.get(f.name) for f in LEAD_BATCHES_SCHEMA.fields)], LEAD_BATCHES_SCHEMA)
    row = advice.advise_lines(line, profile, encoder, EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS).first()
    assert 0 < row["lead_score"] < 1 and row["prediction_label"] and "credit_high" in row["key_factors"]
    assert row["deal_value_usd"] == profile.numeric_defaults["deal_value_usd"]


def test_coefficients_on_another_table_have_no_gradient(spark):
    import numpy as np

    # Made-up table: one number with gaps, one text.
    rng = np.random.default_rng(1)
    rows = [(i, None if i % 17 == 0 else float(rng.normal()), "ab"[i % 2], int(rng.random() < 0.3 + 0.3 * (i % 2))) for i in range(600)]
    table = spark.createDataFrame(rows, "key long, size double, kind string, won int")
    got = {r["feature"]: (r["role"], r["coefficient"]) for r in fit_coefficients(table, ["key"], "won").collect()}
    assert {k: v[0] for k, v in got.items()} == {"size": "numeric", "kind_a": "categorical", "kind_b": "categorical", "__intercept__": "intercept"}
    x = np.array([np.nan if r[1] is None else r[1] for r in rows])
    x = np.where(np.isnan(x), np.nanmedian(x), x)
    kind = np.array([r[2] for r in rows])
    features = np.column_stack([(x - x.mean()) / x.std(), kind == "a", kind == "b", np.ones(len(rows))]).astype(float)
    w = np.array([got[n][1] for n in ("size", "kind_a", "kind_b", "__intercept__")])
    gradient = features.T @ (1 / (1 + np.exp(-features @ w)) - np.array([r[3] for r in rows])) + w * [1, 1, 1, 0]
    assert np.abs(gradient).max() < 1e-3


def test_retraining_refuses_files_without_the_label(spark, tmp_path):
    (tmp_path / "leads.csv").write_text("lead_id,customer_age\nL1,40\n")
    with pytest.raises(ValueError, match="converted"):
        training.retrain_and_publish(spark, str(tmp_path), str(tmp_path), str(tmp_path / "out"))


def test_published_run_shows_on_the_dashboard(spark, odd, tmp_path):
    from leadlens.plans import dashboard, reports

    for name in ("leads", "model_runs", "feature_importances", "lead_scores"):
        tables.read_table(spark, odd, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    here = str(tmp_path)
    before = tables.model_runs(spark, here).count()
    result = training.run_training(spark, tables.leads(spark, here), str(tmp_path / "run"), "quick")
    run_id = training.publish_run(spark, result, here)
    assert tables.model_runs(spark, here).count() == before + 3
    assert reports.current_scores(spark, here).where(F.col("run_id") == run_id).count() == tables.leads(spark, here).select("lead_id").distinct().count()
    board = {r["roc_auc"] for r in result.leaderboard.collect()}
    assert board <= {r["value"] for r in dashboard.dashboard_stats(spark, here).collect()}


def test_every_delivery_is_exported_apart(spark, odd, tmp_path):
    lines = tables.lead_batches(spark, odd)
    score = batches.example_scorer(tables.leads(spark, odd))
    out = str(tmp_path / "out")
    scored = batches.score_and_export(spark, ops.readable(lines), ops.skipped_files(lines), score, out)
    exports = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(out + "/exports")
    per_file = {(r["received"], r["export"]): r["count"] for r in exports.groupBy("received", "export").count().collect()}
    assert sum(per_file.values()) == scored.count()
    assert len(per_file) == scored.select(*ops.DELIVERY).distinct().count() == spark.read.parquet(out + "/summary").count()
