"""Hand-worked rows for summaries, previews, importances and quantiles of empty tables."""

import datetime as dt
from types import SimpleNamespace

import pytest

from leadlens.operators import batches, models, profile

AT = dt.datetime(2025, 8, 1)


def test_an_empty_table_has_a_row_per_column(spark):
    table = spark.createDataFrame([], "deal_value_usd double, customer_age long")
    rows = profile.approx_quantiles(table, [0.5], ["deal_value_usd", "customer_age"]).collect()
    assert {(r.column_name, r.n, r.q0) for r in rows} == {("deal_value_usd", 0, None), ("customer_age", 0, None)}


def test_a_model_without_coefficients_shares_importance_equally(spark):
    rows = models.feature_importance(SimpleNamespace(), ["b", "a", "d", "c"]).collect()
    assert [(r.feature, r.importance) for r in sorted(rows, key=lambda r: r["rank"])] == [(c, 0.25) for c in "abcd"]


def test_batch_summary_and_preview(spark):
    header = "lead_id,deal_value_usd"
    scored = [("b.csv", 2, "N1", 0.9, 1, "High Priority"), ("a.csv", 3, "N2", 0.6, 1, "Medium Priority"), ("a.csv", 2, None, None, 0, None)]
    table = spark.createDataFrame(
        [(f, n, AT, header, i, 5.0, 7.0, s, p, c) for f, n, i, s, p, c in scored],
        "file_name string, line_no long, received_at timestamp, header string, lead_id string, deal_value_usd double, customer_annual_income double, lead_score double, predicted_conversion int, lead_category string",
    )
    total = batches.batch_summary(table).first()
    assert (total.total_scored, total.predicted_conversions) == (3, 2)
    assert (total.conversion_rate_pct, total.high_priority_pct) == pytest.approx((200 / 3, 100 / 3))
    shown = sorted(batches.preview(table, n=2).collect(), key=lambda r: r.position)
    assert [(r.lead_id, r.deal_value_usd, r.customer_annual_income) for r in shown] == [(None, 5.0, None), ("N2", 5.0, None)]
