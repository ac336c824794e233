-- Name, source column and kind of every slot of the encoded feature vector.
WITH dom AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'lead_source' AS column_name, lead_source AS value FROM leads
    UNION ALL SELECT 'product_category' AS column_name, product_category AS value FROM leads
    UNION ALL SELECT 'product_sub_category' AS column_name, product_sub_category AS value FROM leads
    UNION ALL SELECT 'customer_type' AS column_name, customer_type AS value FROM leads
    UNION ALL SELECT 'customer_gender' AS column_name, customer_gender AS value FROM leads
    UNION ALL SELECT 'customer_employment_type' AS column_name, customer_employment_type AS value FROM leads
    UNION ALL SELECT 'customer_state' AS column_name, customer_state AS value FROM leads
    UNION ALL SELECT 'customer_city_tier' AS column_name, customer_city_tier AS value FROM leads
    UNION ALL SELECT 'sales_rep_region' AS column_name, sales_rep_region AS value FROM leads
    UNION ALL SELECT 'sales_rep_tier' AS column_name, sales_rep_tier AS value FROM leads
    UNION ALL SELECT 'last_stage_reached' AS column_name, last_stage_reached AS value FROM leads
    UNION ALL SELECT 'sentiment_last_interaction' AS column_name, sentiment_last_interaction AS value FROM leads
  ) WHERE value IS NOT NULL
)
SELECT CAST(p AS INTEGER) AS position, name, name AS source_column, 'numeric' AS kind FROM (VALUES
  (0, 'deal_value_usd'),
  (1, 'customer_age'),
  (2, 'customer_annual_income'),
  (3, 'customer_credit_score'),
  (4, 'customer_existing_products_count'),
  (5, 'customer_relationship_tenure_years'),
  (6, 'customer_debt_to_income_ratio'),
  (7, 'sales_rep_experience_years'),
  (8, 'sales_rep_monthly_quota_usd'),
  (9, 'sales_rep_ytd_quota_attainment_pct'),
  (10, 'first_contact_response_hrs'),
  (11, 'days_in_pipeline'),
  (12, 'num_total_touchpoints'),
  (13, 'num_calls_made'),
  (14, 'num_emails_sent'),
  (15, 'num_meetings_held'),
  (16, 'proposal_sent'),
  (17, 'needs_analysis_completed'),
  (18, 'competitor_present'),
  (19, 'discount_offered_pct'),
  (20, 'manager_escalated'),
  (21, 'customer_objection_raised'),
  (22, 'follow_up_consistency_score'),
  (23, 'income_to_deal_ratio'),
  (24, 'touchpoints_per_day'),
  (25, 'credit_score_normalized'),
  (26, 'high_value_customer')
) t(p, name)
UNION ALL
SELECT CAST(26 + row_number() OVER (ORDER BY CASE column_name WHEN 'lead_source' THEN 0 WHEN 'product_category' THEN 1 WHEN 'product_sub_category' THEN 2 WHEN 'customer_type' THEN 3 WHEN 'customer_gender' THEN 4 WHEN 'customer_employment_type' THEN 5 WHEN 'customer_state' THEN 6 WHEN 'customer_city_tier' THEN 7 WHEN 'sales_rep_region' THEN 8 WHEN 'sales_rep_tier' THEN 9 WHEN 'last_stage_reached' THEN 10 WHEN 'sentiment_last_interaction' THEN 11 END, value) AS INTEGER),
       column_name || '_' || value, column_name, 'indicator'
FROM dom
