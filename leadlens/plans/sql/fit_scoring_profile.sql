-- Scoring defaults: numeric medians, categorical modes and domains, median income.
WITH cat AS (
  SELECT 'lead_source' AS column_name, lead_source AS value, converted FROM leads
  UNION ALL SELECT 'product_category' AS column_name, product_category AS value, converted FROM leads
  UNION ALL SELECT 'product_sub_category' AS column_name, product_sub_category AS value, converted FROM leads
  UNION ALL SELECT 'customer_type' AS column_name, customer_type AS value, converted FROM leads
  UNION ALL SELECT 'customer_gender' AS column_name, customer_gender AS value, converted FROM leads
  UNION ALL SELECT 'customer_employment_type' AS column_name, customer_employment_type AS value, converted FROM leads
  UNION ALL SELECT 'customer_state' AS column_name, customer_state AS value, converted FROM leads
  UNION ALL SELECT 'customer_city_tier' AS column_name, customer_city_tier AS value, converted FROM leads
  UNION ALL SELECT 'sales_rep_region' AS column_name, sales_rep_region AS value, converted FROM leads
  UNION ALL SELECT 'sales_rep_tier' AS column_name, sales_rep_tier AS value, converted FROM leads
  UNION ALL SELECT 'last_stage_reached' AS column_name, last_stage_reached AS value, converted FROM leads
  UNION ALL SELECT 'sentiment_last_interaction' AS column_name, sentiment_last_interaction AS value, converted FROM leads
), num AS (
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
), counts AS (
  SELECT column_name, value, count(*) AS n FROM cat WHERE value IS NOT NULL GROUP BY column_name, value
), modes AS (
  SELECT column_name, value AS mode FROM (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS r FROM counts
  ) WHERE r = 1
), doms AS (
  SELECT column_name, list(value ORDER BY value) AS vals FROM counts GROUP BY column_name
)
SELECT column_name AS "column", 'numeric' AS role, coalesce(quantile_cont(value, 0.5), 0.0) AS default_number,
       CAST(NULL AS VARCHAR) AS default_text, CAST(NULL AS VARCHAR[]) AS "values"
FROM num GROUP BY column_name
UNION ALL
SELECT 'median_annual_income', 'income', quantile_cont(value, 0.5), NULL, NULL
FROM num WHERE column_name = 'customer_annual_income'
UNION ALL
SELECT m.column_name, 'categorical', NULL, m.mode, d.vals FROM modes m JOIN doms d USING (column_name)
