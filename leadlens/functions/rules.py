"""Scoring rules: priority tiers, predicted class, advice and key factors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.features import col_or_expr
from leadlens.schema import TIERS

LOW, MEDIUM, HIGH = TIERS

# Decision threshold of the predicted class and the two tier cut points.
CLASS_THRESHOLD = 0.5
MEDIUM_CUT = 0.3
HIGH_CUT = 0.7


def _valid(s: Column) -> Column:
    return s.isNotNull() & ~F.isnan(s)


def priority_tier_batch(score="lead_score") -> Column:
    """Bulk-scoring tiers with right-closed bins.

    [0, 0.3] is Low, (0.3, 0.7] Medium, (0.7, 1] High; anything else,
    including null and NaN, has no tier.
    """
    s = col_or_expr(score)
    ok = _valid(s)
    return (
        F.when(ok & (s >= 0) & (s <= MEDIUM_CUT), F.lit(LOW))
        .when(ok & (s > MEDIUM_CUT) & (s <= HIGH_CUT), F.lit(MEDIUM))
        .when(ok & (s > HIGH_CUT) & (s <= 1), F.lit(HIGH))
    )


def priority_tier_single(score="lead_score") -> Column:
    """One-lead tiers with left-closed thresholds: >= 0.7 High, >= 0.3 Medium."""
    s = col_or_expr(score)
    return (
        F.when(~_valid(s), F.lit(None).cast("string"))
        .when(s >= HIGH_CUT, F.lit(HIGH))
        .when(s >= MEDIUM_CUT, F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def predicted_class(score="lead_score") -> Column:
    """1 when the score is strictly above 0.5, else 0 (also for null)."""
    s = col_or_expr(score)
    return F.when(_valid(s) & (s > CLASS_THRESHOLD), 1).otherwise(0).cast("int")


def prediction_label(pred="prediction") -> Column:
    p = col_or_expr(pred)
    return F.when(p == 1, F.lit("Likely to Convert")).otherwise(F.lit("Not Likely to Convert"))


# Display colour and recommended action per tier.
TIER_COLOURS = {HIGH: "purple", MEDIUM: "yellow", LOW: "blue"}
TIER_ACTIONS = {HIGH: "Call today.", MEDIUM: "Keep in touch this month.", LOW: "No call needed yet."}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), key)


def tier_colour(tier="lead_category") -> Column:
    return _lookup(TIER_COLOURS, col_or_expr(tier))


def tier_recommendation(tier="lead_category") -> Column:
    return _lookup(TIER_ACTIONS, col_or_expr(tier))


# Key-factor reason codes and their wording; thresholds follow the
# single-lead advice: follow-up consistency below 50 / above 75, first
# response above 24 / below 4 hours, credit score below 600 / from 720.
FACTOR_TEXT = {
    "follow_up_low": "Follow-up consistency below 50 lowers the chance to convert.",
    "follow_up_high": "Follow-up consistency above 75 strongly favours conversion.",
    "response_slow": "First response slower than 24 hours cools the lead.",
    "response_fast": "First response within 4 hours lifts engagement.",
    "credit_low": "Credit score below 600 raises risk and lowers approval odds.",
    "credit_high": "Credit score of 720 or more marks a low-risk opportunity.",
    "standard": "Typical profile with a moderate chance to convert.",
}


def key_factor_codes(
    consistency="follow_up_consistency_score",
    response_hrs="first_contact_response_hrs",
    credit="customer_credit_score",
) -> Column:
    """Up to three reason codes in fixed order, or the neutral code alone."""
    c, h, cr = col_or_expr(consistency), col_or_expr(response_hrs), col_or_expr(credit)
    reasons = F.array_compact(
        F.array(
            F.when(c < 50, F.lit("follow_up_low")).when(c > 75, F.lit("follow_up_high")),
            F.when(h > 24, F.lit("response_slow")).when(h < 4, F.lit("response_fast")),
            F.when(cr < 600, F.lit("credit_low")).when(cr >= 720, F.lit("credit_high")),
        )
    )
    return F.when(F.size(reasons) > 0, reasons).otherwise(F.array(F.lit("standard")))


def key_factor_texts(codes: Column) -> Column:
    text = F.create_map(*[x for k, v in FACTOR_TEXT.items() for x in (F.lit(k), F.lit(v))])
    return F.transform(codes, lambda code: F.try_element_at(text, code))
