"""Tier, class, key-factor and derived-feature rules on small literal rows."""

import math

from pyspark.sql import functions as F

from leadlens.functions.features import derived_feature_columns
from leadlens.functions.rules import key_factor_codes, predicted_class, priority_tier_batch, priority_tier_single


def _scores(spark, values):
    return spark.createDataFrame([(v,) for v in values], "lead_score double")


def test_batch_tiers_are_right_closed(spark):
    values = [0.0, 0.3, 0.30000001, 0.7, 0.70000001, 1.0, 1.1, -0.1, None, float("nan")]
    got = [r[0] for r in _scores(spark, values).select(priority_tier_batch()).collect()]
    assert got == [
        "Low Priority", "Low Priority", "Medium Priority", "Medium Priority", "High Priority",
        "High Priority", None, None, None, None,
    ]


def test_single_tiers_are_left_closed(spark):
    values = [0.0, 0.29999, 0.3, 0.7, 1.0, -0.5, 1.5, None, float("nan")]
    got = [r[0] for r in _scores(spark, values).select(priority_tier_single()).collect()]
    assert got == [
        "Low Priority", "Low Priority", "Medium Priority", "High Priority", "High Priority",
        "Low Priority", "High Priority", None, None,
    ]


def test_predicted_class_is_strictly_above_half(spark):
    got = [r[0] for r in _scores(spark, [0.5, 0.5000001, 0.0, None, float("nan")]).select(predicted_class()).collect()]
    assert got == [0, 1, 0, 0, 0]


def test_key_factors(spark):
    rows = [(50, 24.0, 600), (75, 4.0, 719), (49, 24.5, 599), (76, 3.5, 720)]
    df = spark.createDataFrame(rows, "follow_up_consistency_score long, first_contact_response_hrs double, customer_credit_score long")
    got = [r[0] for r in df.select(key_factor_codes()).collect()]
    assert got == [
        ["standard"],
        ["standard"],
        ["follow_up_low", "response_slow", "credit_low"],
        ["follow_up_high", "response_fast", "credit_high"],
    ]


def test_derived_features_of_median_lead(spark):
    df = spark.createDataFrame(
        [(81831.0, 19268.0, 21, 24, 604)],
        "customer_annual_income double, deal_value_usd double, num_total_touchpoints long, days_in_pipeline long, customer_credit_score long",
    )
    r = df.select(*[v.alias(k) for k, v in derived_feature_columns(F.lit(81831.0)).items()]).first()
    assert math.isclose(r["income_to_deal_ratio"], 4.246769, rel_tol=1e-6)
    assert math.isclose(r["touchpoints_per_day"], 0.84)
    assert math.isclose(r["credit_score_normalized"], 0.710588, rel_tol=1e-6)
    assert r["high_value_customer"] == 0


def test_derived_features_null_on_zero_divisor_and_nan(spark):
    df = spark.createDataFrame(
        [(float("nan"), -1.0, 5, -1, None)],
        "customer_annual_income double, deal_value_usd double, num_total_touchpoints long, days_in_pipeline long, customer_credit_score long",
    )
    r = df.select(*[v.alias(k) for k, v in derived_feature_columns(F.lit(1.0)).items()]).first()
    assert r["income_to_deal_ratio"] is None
    assert r["touchpoints_per_day"] is None
    assert r["credit_score_normalized"] is None
    assert r["high_value_customer"] == 0
