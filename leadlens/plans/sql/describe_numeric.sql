-- Count, mean, sample std, min, interpolated quartiles and max per numeric column.
WITH long AS (
  SELECT 'deal_value_usd' AS column_name, CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END AS value FROM leads
  UNION ALL SELECT 'customer_age' AS column_name, CAST(customer_age AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'customer_annual_income' AS column_name, CASE WHEN isnan(customer_annual_income) THEN NULL ELSE customer_annual_income END AS value FROM leads
  UNION ALL SELECT 'customer_credit_score' AS column_name, CAST(customer_credit_score AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'customer_existing_products_count' AS column_name, CAST(customer_existing_products_count AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'customer_relationship_tenure_years' AS column_name, CASE WHEN isnan(customer_relationship_tenure_years) THEN NULL ELSE customer_relationship_tenure_years END AS value FROM leads
  UNION ALL SELECT 'customer_debt_to_income_ratio' AS column_name, CASE WHEN isnan(customer_debt_to_income_ratio) THEN NULL ELSE customer_debt_to_income_ratio END AS value FROM leads
  UNION ALL SELECT 'sales_rep_experience_years' AS column_name, CASE WHEN isnan(sales_rep_experience_years) THEN NULL ELSE sales_rep_experience_years END AS value FROM leads
  UNION ALL SELECT 'sales_rep_monthly_quota_usd' AS column_name, CASE WHEN isnan(sales_rep_monthly_quota_usd) THEN NULL ELSE sales_rep_monthly_quota_usd END AS value FROM leads
  UNION ALL SELECT 'sales_rep_ytd_quota_attainment_pct' AS column_name, CASE WHEN isnan(sales_rep_ytd_quota_attainment_pct) THEN NULL ELSE sales_rep_ytd_quota_attainment_pct END AS value FROM leads
  UNION ALL SELECT 'first_contact_response_hrs' AS column_name, CASE WHEN isnan(first_contact_response_hrs) THEN NULL ELSE first_contact_response_hrs END AS value FROM leads
  UNION ALL SELECT 'days_in_pipeline' AS column_name, CAST(days_in_pipeline AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'num_total_touchpoints' AS column_name, CAST(num_total_touchpoints AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'num_calls_made' AS column_name, CAST(num_calls_made AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'num_emails_sent' AS column_name, CAST(num_emails_sent AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'num_meetings_held' AS column_name, CAST(num_meetings_held AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'proposal_sent' AS column_name, CAST(proposal_sent AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'needs_analysis_completed' AS column_name, CAST(needs_analysis_completed AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'competitor_present' AS column_name, CAST(competitor_present AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'discount_offered_pct' AS column_name, CASE WHEN isnan(discount_offered_pct) THEN NULL ELSE discount_offered_pct END AS value FROM leads
  UNION ALL SELECT 'manager_escalated' AS column_name, CAST(manager_escalated AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'customer_objection_raised' AS column_name, CAST(customer_objection_raised AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'follow_up_consistency_score' AS column_name, CAST(follow_up_consistency_score AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'converted' AS column_name, CAST(converted AS DOUBLE) AS value FROM leads
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY column_name
