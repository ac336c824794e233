-- The four derived features of every lead row.
SELECT lead_id,
  CASE WHEN deal_value_usd + 1 <> 0 THEN CASE WHEN isnan(customer_annual_income) THEN NULL ELSE customer_annual_income END / (deal_value_usd + 1) END AS income_to_deal_ratio,
  CASE WHEN days_in_pipeline + 1 <> 0 THEN CAST(num_total_touchpoints AS DOUBLE) / (days_in_pipeline + 1) END AS touchpoints_per_day,
  customer_credit_score / 850.0 AS credit_score_normalized,
  CAST(CASE WHEN CASE WHEN isnan(customer_annual_income) THEN NULL ELSE customer_annual_income END > (SELECT quantile_cont(customer_annual_income, 0.5) FROM leads WHERE customer_annual_income IS NOT NULL AND NOT isnan(customer_annual_income)) THEN 1 ELSE 0 END AS INTEGER) AS high_value_customer
FROM leads
