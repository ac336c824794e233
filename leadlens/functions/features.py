"""The four derived model features and NaN handling, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_expr(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means missing: turn it into SQL NULL so comparisons stay false."""
    c = col_or_expr(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def present(c) -> Column:
    """True when a value is neither null nor NaN."""
    c = col_or_expr(c)
    return c.isNotNull() & ~F.isnan(c)


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when an input is null or NaN or the divisor is 0."""
    num, den = nan_to_null(num).cast("double"), nan_to_null(den).cast("double")
    return F.when(den != 0, num / den)


def income_to_deal_ratio(income="customer_annual_income", deal="deal_value_usd") -> Column:
    return _safe_ratio(col_or_expr(income), col_or_expr(deal) + 1)


def touchpoints_per_day(touch="num_total_touchpoints", days="days_in_pipeline") -> Column:
    return _safe_ratio(col_or_expr(touch), col_or_expr(days) + 1)


def credit_score_normalized(credit="customer_credit_score") -> Column:
    return _safe_ratio(col_or_expr(credit), F.lit(850.0))


def high_value_customer(median_income, income="customer_annual_income") -> Column:
    """1 when income is strictly above the given median, else 0 (null gives 0)."""
    m = median_income if isinstance(median_income, Column) else F.lit(median_income)
    return F.when(nan_to_null(col_or_expr(income)) > m, 1).otherwise(0).cast("int")


def derived_feature_columns(median_income) -> dict[str, Column]:
    """The four derived features, keyed by output name."""
    return {
        "income_to_deal_ratio": income_to_deal_ratio(),
        "touchpoints_per_day": touchpoints_per_day(),
        "credit_score_normalized": credit_score_normalized(),
        "high_value_customer": high_value_customer(median_income),
    }
