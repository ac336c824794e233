-- Missing cells (null, or NaN in a double column) per column and in total.
WITH m AS (
  SELECT 'lead_id' AS column_name, count(*) FILTER (WHERE lead_id IS NULL) AS missing FROM leads
  UNION ALL SELECT 'sales_rep_id' AS column_name, count(*) FILTER (WHERE sales_rep_id IS NULL) AS missing FROM leads
  UNION ALL SELECT 'deal_value_usd' AS column_name, count(*) FILTER (WHERE deal_value_usd IS NULL OR isnan(deal_value_usd)) AS missing FROM leads
  UNION ALL SELECT 'customer_age' AS column_name, count(*) FILTER (WHERE customer_age IS NULL) AS missing FROM leads
  UNION ALL SELECT 'customer_annual_income' AS column_name, count(*) FILTER (WHERE customer_annual_income IS NULL OR isnan(customer_annual_income)) AS missing FROM leads
  UNION ALL SELECT 'customer_credit_score' AS column_name, count(*) FILTER (WHERE customer_credit_score IS NULL) AS missing FROM leads
  UNION ALL SELECT 'customer_existing_products_count' AS column_name, count(*) FILTER (WHERE customer_existing_products_count IS NULL) AS missing FROM leads
  UNION ALL SELECT 'customer_relationship_tenure_years' AS column_name, count(*) FILTER (WHERE customer_relationship_tenure_years IS NULL OR isnan(customer_relationship_tenure_years)) AS missing FROM leads
  UNION ALL SELECT 'customer_debt_to_income_ratio' AS column_name, count(*) FILTER (WHERE customer_debt_to_income_ratio IS NULL OR isnan(customer_debt_to_income_ratio)) AS missing FROM leads
  UNION ALL SELECT 'sales_rep_experience_years' AS column_name, count(*) FILTER (WHERE sales_rep_experience_years IS NULL OR isnan(sales_rep_experience_years)) AS missing FROM leads
  UNION ALL SELECT 'sales_rep_monthly_quota_usd' AS column_name, count(*) FILTER (WHERE sales_rep_monthly_quota_usd IS NULL OR isnan(sales_rep_monthly_quota_usd)) AS missing FROM leads
  UNION ALL SELECT 'sales_rep_ytd_quota_attainment_pct' AS column_name, count(*) FILTER (WHERE sales_rep_ytd_quota_attainment_pct IS NULL OR isnan(sales_rep_ytd_quota_attainment_pct)) AS missing FROM leads
  UNION ALL SELECT 'first_contact_response_hrs' AS column_name, count(*) FILTER (WHERE first_contact_response_hrs IS NULL OR isnan(first_contact_response_hrs)) AS missing FROM leads
  UNION ALL SELECT 'days_in_pipeline' AS column_name, count(*) FILTER (WHERE days_in_pipeline IS NULL) AS missing FROM leads
  UNION ALL SELECT 'num_total_touchpoints' AS column_name, count(*) FILTER (WHERE num_total_touchpoints IS NULL) AS missing FROM leads
  UNION ALL SELECT 'num_calls_made' AS column_name, count(*) FILTER (WHERE num_calls_made IS NULL) AS missing FROM leads
  UNION ALL SELECT 'num_emails_sent' AS column_name, count(*) FILTER (WHERE num_emails_sent IS NULL) AS missing FROM leads
  UNION ALL SELECT 'num_meetings_held' AS column_name, count(*) FILTER (WHERE num_meetings_held IS NULL) AS missing FROM leads
  UNION ALL SELECT 'proposal_sent' AS column_name, count(*) FILTER (WHERE proposal_sent IS NULL) AS missing FROM leads
  UNION ALL SELECT 'needs_analysis_completed' AS column_name, count(*) FILTER (WHERE needs_analysis_completed IS NULL) AS missing FROM leads
  UNION ALL SELECT 'competitor_present' AS column_name, count(*) FILTER (WHERE competitor_present IS NULL) AS missing FROM leads
  UNION ALL SELECT 'discount_offered_pct' AS column_name, count(*) FILTER (WHERE discount_offered_pct IS NULL OR isnan(discount_offered_pct)) AS missing FROM leads
  UNION ALL SELECT 'manager_escalated' AS column_name, count(*) FILTER (WHERE manager_escalated IS NULL) AS missing FROM leads
  UNION ALL SELECT 'customer_objection_raised' AS column_name, count(*) FILTER (WHERE customer_objection_raised IS NULL) AS missing FROM leads
  UNION ALL SELECT 'follow_up_consistency_score' AS column_name, count(*) FILTER (WHERE follow_up_consistency_score IS NULL) AS missing FROM leads
  UNION ALL SELECT 'lead_source' AS column_name, count(*) FILTER (WHERE lead_source IS NULL) AS missing FROM leads
  UNION ALL SELECT 'product_category' AS column_name, count(*) FILTER (WHERE product_category IS NULL) AS missing FROM leads
  UNION ALL SELECT 'product_sub_category' AS column_name, count(*) FILTER (WHERE product_sub_category IS NULL) AS missing FROM leads
  UNION ALL SELECT 'customer_type' AS column_name, count(*) FILTER (WHERE customer_type IS NULL) AS missing FROM leads
  UNION ALL SELECT 'customer_gender' AS column_name, count(*) FILTER (WHERE customer_gender IS NULL) AS missing FROM leads
  UNION ALL SELECT 'customer_employment_type' AS column_name, count(*) FILTER (WHERE customer_employment_type IS NULL) AS missing FROM leads
  UNION ALL SELECT 'customer_state' AS column_name, count(*) FILTER (WHERE customer_state IS NULL) AS missing FROM leads
  UNION ALL SELECT 'customer_city_tier' AS column_name, count(*) FILTER (WHERE customer_city_tier IS NULL) AS missing FROM leads
  UNION ALL SELECT 'sales_rep_region' AS column_name, count(*) FILTER (WHERE sales_rep_region IS NULL) AS missing FROM leads
  UNION ALL SELECT 'sales_rep_tier' AS column_name, count(*) FILTER (WHERE sales_rep_tier IS NULL) AS missing FROM leads
  UNION ALL SELECT 'last_stage_reached' AS column_name, count(*) FILTER (WHERE last_stage_reached IS NULL) AS missing FROM leads
  UNION ALL SELECT 'sentiment_last_interaction' AS column_name, count(*) FILTER (WHERE sentiment_last_interaction IS NULL) AS missing FROM leads
  UNION ALL SELECT 'converted' AS column_name, count(*) FILTER (WHERE converted IS NULL) AS missing FROM leads
)
SELECT column_name, missing FROM m
UNION ALL SELECT '__total__', CAST(sum(missing) AS BIGINT) FROM m
