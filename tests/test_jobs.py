"""Side effects and rule consistency of whole jobs."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from leadlens.functions.rules import FACTOR_TEXT, TIER_ACTIONS, TIER_COLOURS
from leadlens.operators import runs
from leadlens.plans import batches, training
from leadlens.schema import CANDIDATE_ORDER
from leadlens.sources import tables


@pytest.fixture(scope="module")
def champion(spark, sf001):
    """A champion saved where scoring jobs look for it."""
    leads = tables.leads(spark, sf001)
    return training.run_training(spark, leads, training.champion_dir(spark, sf001), "quick", (CANDIDATE_ORDER[0],))


def test_advice_follows_the_one_lead_rules(spark, sf001, champion):
    advice = batches.lead_advice(spark, sf001)
    rows = advice.collect()
    assert len(rows) == tables.leads(spark, sf001).count()
    for r in rows[:2000]:
        s = r["lead_score"]
        tier = "High Priority" if s >= 0.7 else "Medium Priority" if s >= 0.3 else "Low Priority"
        assert r["lead_category"] == tier
        assert r["prediction"] == int(s > 0.5)
        assert r["color"] == TIER_COLOURS[tier] and r["recommendation"] == TIER_ACTIONS[tier]
        x = r["input_used"]
        want = []
        c, h, cr = x["follow_up_consistency_score"], x["first_contact_response_hrs"], x["customer_credit_score"]
        if c < 50:
            want.append("follow_up_low")
        elif c > 75:
            want.append("follow_up_high")
        if h > 24:
            want.append("response_slow")
        elif h < 4:
            want.append("response_fast")
        if cr < 600:
            want.append("credit_low")
        elif cr >= 720:
            want.append("credit_high")
        assert r["factor_codes"] == (want or ["standard"])
        assert r["key_factors"] == [FACTOR_TEXT[k] for k in r["factor_codes"]]
        assert all(v is not None for v in x.asDict().values())


def test_run_reports_are_one_ordered_file_per_report_and_run(spark, sf001, tmp_path):
    reports = runs.run_reports(tables.model_runs(spark, sf001), tables.feature_importances(spark, sf001))
    path = str(tmp_path / "reports")
    runs.write_run_reports(reports, path)
    folders = glob.glob(os.path.join(path, "report=*", "run_id=*"))
    expected = reports.select("report", "run_id").distinct().count()
    assert len(folders) == expected
    for folder in folders[:20]:
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert len(files) == 1
        positions = [r["position"] for r in spark.read.parquet(os.path.join(folder, files[0])).collect()]
        assert positions == sorted(positions) == list(range(1, len(positions) + 1))


def test_bulk_scores_follow_the_batch_rules(spark, sf001, champion):
    from leadlens.operators.encoding import Profile
    from leadlens.operators.profile import fit_scoring_profile
    from leadlens.schema import NUMERIC_FEATURES

    scored = batches.score_lead_batches(spark, sf001).cache()
    accepted = batches.batches.ingest(tables.lead_batches(spark, sf001))
    assert scored.count() == accepted.count()

    missing = F.lit(False)
    for c in NUMERIC_FEATURES + ("income_to_deal_ratio", "touchpoints_per_day", "credit_score_normalized"):
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
    assert scored.where(missing != F.col("lead_score").isNull()).count() == 0
    assert scored.where(F.col("lead_score").isNull() != F.col("lead_category").isNull()).count() == 0
    assert scored.where(F.col("lead_score").isNull() & (F.col("predicted_conversion") != 0)).count() == 0
    tier = (
        F.when(F.col("lead_score") <= 0.3, "Low Priority")
        .when(F.col("lead_score") <= 0.7, "Medium Priority")
        .otherwise("High Priority")
    )
    assert scored.where(F.col("lead_score").isNotNull() & (F.col("lead_category") != tier)).count() == 0

    prof = Profile.from_table(fit_scoring_profile(tables.leads(spark, sf001)))
    lines = tables.lead_batches(spark, sf001).select("file_name", "received_at", "line_no", "header").dropDuplicates()
    joined = scored.join(lines, ["file_name", "received_at", "line_no"])
    for c in ("customer_annual_income", "customer_age", "lead_source"):
        lacks = ~F.array_contains(F.split("header", ","), c)
        if c == "lead_source":
            want = F.lit(prof.categorical_defaults[c])
        else:
            want = F.lit(float(prof.numeric_defaults[c]))
        assert joined.where(lacks & ~F.col(c).eqNullSafe(want)).count() == 0
