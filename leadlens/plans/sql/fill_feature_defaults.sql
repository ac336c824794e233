-- Every null or NaN feature replaced by its median (numbers) or mode (categories).
WITH med AS (
  SELECT column_name, quantile_cont(value, 0.5) AS m FROM (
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
  ) GROUP BY column_name
), mode AS (
  SELECT column_name, value AS m FROM (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) AS r
    FROM (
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
    ) WHERE value IS NOT NULL GROUP BY column_name, value
  ) WHERE r = 1
)
SELECT lead_id, sales_rep_id,
  coalesce(CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END, (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'deal_value_usd')) AS deal_value_usd,
  coalesce(CAST(customer_age AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_age')) AS customer_age,
  coalesce(CASE WHEN isnan(customer_annual_income) THEN NULL ELSE customer_annual_income END, (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_annual_income')) AS customer_annual_income,
  coalesce(CAST(customer_credit_score AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_credit_score')) AS customer_credit_score,
  coalesce(CAST(customer_existing_products_count AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_existing_products_count')) AS customer_existing_products_count,
  coalesce(CASE WHEN isnan(customer_relationship_tenure_years) THEN NULL ELSE customer_relationship_tenure_years END, (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_relationship_tenure_years')) AS customer_relationship_tenure_years,
  coalesce(CASE WHEN isnan(customer_debt_to_income_ratio) THEN NULL ELSE customer_debt_to_income_ratio END, (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_debt_to_income_ratio')) AS customer_debt_to_income_ratio,
  coalesce(CASE WHEN isnan(sales_rep_experience_years) THEN NULL ELSE sales_rep_experience_years END, (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'sales_rep_experience_years')) AS sales_rep_experience_years,
  coalesce(CASE WHEN isnan(sales_rep_monthly_quota_usd) THEN NULL ELSE sales_rep_monthly_quota_usd END, (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'sales_rep_monthly_quota_usd')) AS sales_rep_monthly_quota_usd,
  coalesce(CASE WHEN isnan(sales_rep_ytd_quota_attainment_pct) THEN NULL ELSE sales_rep_ytd_quota_attainment_pct END, (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'sales_rep_ytd_quota_attainment_pct')) AS sales_rep_ytd_quota_attainment_pct,
  coalesce(CASE WHEN isnan(first_contact_response_hrs) THEN NULL ELSE first_contact_response_hrs END, (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'first_contact_response_hrs')) AS first_contact_response_hrs,
  coalesce(CAST(days_in_pipeline AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'days_in_pipeline')) AS days_in_pipeline,
  coalesce(CAST(num_total_touchpoints AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'num_total_touchpoints')) AS num_total_touchpoints,
  coalesce(CAST(num_calls_made AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'num_calls_made')) AS num_calls_made,
  coalesce(CAST(num_emails_sent AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'num_emails_sent')) AS num_emails_sent,
  coalesce(CAST(num_meetings_held AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'num_meetings_held')) AS num_meetings_held,
  coalesce(CAST(proposal_sent AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'proposal_sent')) AS proposal_sent,
  coalesce(CAST(needs_analysis_completed AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'needs_analysis_completed')) AS needs_analysis_completed,
  coalesce(CAST(competitor_present AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'competitor_present')) AS competitor_present,
  coalesce(CASE WHEN isnan(discount_offered_pct) THEN NULL ELSE discount_offered_pct END, (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'discount_offered_pct')) AS discount_offered_pct,
  coalesce(CAST(manager_escalated AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'manager_escalated')) AS manager_escalated,
  coalesce(CAST(customer_objection_raised AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_objection_raised')) AS customer_objection_raised,
  coalesce(CAST(follow_up_consistency_score AS DOUBLE), (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'follow_up_consistency_score')) AS follow_up_consistency_score,
  coalesce(lead_source, coalesce((SELECT m FROM mode WHERE column_name = 'lead_source'), '')) AS lead_source,
  coalesce(product_category, coalesce((SELECT m FROM mode WHERE column_name = 'product_category'), '')) AS product_category,
  coalesce(product_sub_category, coalesce((SELECT m FROM mode WHERE column_name = 'product_sub_category'), '')) AS product_sub_category,
  coalesce(customer_type, coalesce((SELECT m FROM mode WHERE column_name = 'customer_type'), '')) AS customer_type,
  coalesce(customer_gender, coalesce((SELECT m FROM mode WHERE column_name = 'customer_gender'), '')) AS customer_gender,
  coalesce(customer_employment_type, coalesce((SELECT m FROM mode WHERE column_name = 'customer_employment_type'), '')) AS customer_employment_type,
  coalesce(customer_state, coalesce((SELECT m FROM mode WHERE column_name = 'customer_state'), '')) AS customer_state,
  coalesce(customer_city_tier, coalesce((SELECT m FROM mode WHERE column_name = 'customer_city_tier'), '')) AS customer_city_tier,
  coalesce(sales_rep_region, coalesce((SELECT m FROM mode WHERE column_name = 'sales_rep_region'), '')) AS sales_rep_region,
  coalesce(sales_rep_tier, coalesce((SELECT m FROM mode WHERE column_name = 'sales_rep_tier'), '')) AS sales_rep_tier,
  coalesce(last_stage_reached, coalesce((SELECT m FROM mode WHERE column_name = 'last_stage_reached'), '')) AS last_stage_reached,
  coalesce(sentiment_last_interaction, coalesce((SELECT m FROM mode WHERE column_name = 'sentiment_last_interaction'), '')) AS sentiment_last_interaction,
  converted
FROM leads
