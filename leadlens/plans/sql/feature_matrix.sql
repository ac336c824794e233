-- Each lead row as its feature array: 27 standardised numerics, then category indicators.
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
), filled AS (
  SELECT lead_id, converted,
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
  coalesce(sentiment_last_interaction, coalesce((SELECT m FROM mode WHERE column_name = 'sentiment_last_interaction'), '')) AS sentiment_last_interaction
  FROM leads
), prepared AS (
  SELECT *, CASE WHEN deal_value_usd + 1 <> 0 THEN customer_annual_income / (deal_value_usd + 1) END AS income_to_deal_ratio,
         CASE WHEN days_in_pipeline + 1 <> 0 THEN num_total_touchpoints / (days_in_pipeline + 1) END AS touchpoints_per_day,
         customer_credit_score / 850.0 AS credit_score_normalized,
         CASE WHEN customer_annual_income > (SELECT m FROM med WHERE column_name = 'customer_annual_income') THEN 1.0 ELSE 0.0 END AS high_value_customer
  FROM filled
), stats AS (SELECT avg(deal_value_usd) AS m_deal_value_usd, CASE WHEN stddev_pop(deal_value_usd) > 0 THEN stddev_pop(deal_value_usd) ELSE 1.0 END AS s_deal_value_usd, avg(customer_age) AS m_customer_age, CASE WHEN stddev_pop(customer_age) > 0 THEN stddev_pop(customer_age) ELSE 1.0 END AS s_customer_age, avg(customer_annual_income) AS m_customer_annual_income, CASE WHEN stddev_pop(customer_annual_income) > 0 THEN stddev_pop(customer_annual_income) ELSE 1.0 END AS s_customer_annual_income, avg(customer_credit_score) AS m_customer_credit_score, CASE WHEN stddev_pop(customer_credit_score) > 0 THEN stddev_pop(customer_credit_score) ELSE 1.0 END AS s_customer_credit_score, avg(customer_existing_products_count) AS m_customer_existing_products_count, CASE WHEN stddev_pop(customer_existing_products_count) > 0 THEN stddev_pop(customer_existing_products_count) ELSE 1.0 END AS s_customer_existing_products_count, avg(customer_relationship_tenure_years) AS m_customer_relationship_tenure_years, CASE WHEN stddev_pop(customer_relationship_tenure_years) > 0 THEN stddev_pop(customer_relationship_tenure_years) ELSE 1.0 END AS s_customer_relationship_tenure_years, avg(customer_debt_to_income_ratio) AS m_customer_debt_to_income_ratio, CASE WHEN stddev_pop(customer_debt_to_income_ratio) > 0 THEN stddev_pop(customer_debt_to_income_ratio) ELSE 1.0 END AS s_customer_debt_to_income_ratio, avg(sales_rep_experience_years) AS m_sales_rep_experience_years, CASE WHEN stddev_pop(sales_rep_experience_years) > 0 THEN stddev_pop(sales_rep_experience_years) ELSE 1.0 END AS s_sales_rep_experience_years, avg(sales_rep_monthly_quota_usd) AS m_sales_rep_monthly_quota_usd, CASE WHEN stddev_pop(sales_rep_monthly_quota_usd) > 0 THEN stddev_pop(sales_rep_monthly_quota_usd) ELSE 1.0 END AS s_sales_rep_monthly_quota_usd, avg(sales_rep_ytd_quota_attainment_pct) AS m_sales_rep_ytd_quota_attainment_pct, CASE WHEN stddev_pop(sales_rep_ytd_quota_attainment_pct) > 0 THEN stddev_pop(sales_rep_ytd_quota_attainment_pct) ELSE 1.0 END AS s_sales_rep_ytd_quota_attainment_pct, avg(first_contact_response_hrs) AS m_first_contact_response_hrs, CASE WHEN stddev_pop(first_contact_response_hrs) > 0 THEN stddev_pop(first_contact_response_hrs) ELSE 1.0 END AS s_first_contact_response_hrs, avg(days_in_pipeline) AS m_days_in_pipeline, CASE WHEN stddev_pop(days_in_pipeline) > 0 THEN stddev_pop(days_in_pipeline) ELSE 1.0 END AS s_days_in_pipeline, avg(num_total_touchpoints) AS m_num_total_touchpoints, CASE WHEN stddev_pop(num_total_touchpoints) > 0 THEN stddev_pop(num_total_touchpoints) ELSE 1.0 END AS s_num_total_touchpoints, avg(num_calls_made) AS m_num_calls_made, CASE WHEN stddev_pop(num_calls_made) > 0 THEN stddev_pop(num_calls_made) ELSE 1.0 END AS s_num_calls_made, avg(num_emails_sent) AS m_num_emails_sent, CASE WHEN stddev_pop(num_emails_sent) > 0 THEN stddev_pop(num_emails_sent) ELSE 1.0 END AS s_num_emails_sent, avg(num_meetings_held) AS m_num_meetings_held, CASE WHEN stddev_pop(num_meetings_held) > 0 THEN stddev_pop(num_meetings_held) ELSE 1.0 END AS s_num_meetings_held, avg(proposal_sent) AS m_proposal_sent, CASE WHEN stddev_pop(proposal_sent) > 0 THEN stddev_pop(proposal_sent) ELSE 1.0 END AS s_proposal_sent, avg(needs_analysis_completed) AS m_needs_analysis_completed, CASE WHEN stddev_pop(needs_analysis_completed) > 0 THEN stddev_pop(needs_analysis_completed) ELSE 1.0 END AS s_needs_analysis_completed, avg(competitor_present) AS m_competitor_present, CASE WHEN stddev_pop(competitor_present) > 0 THEN stddev_pop(competitor_present) ELSE 1.0 END AS s_competitor_present, avg(discount_offered_pct) AS m_discount_offered_pct, CASE WHEN stddev_pop(discount_offered_pct) > 0 THEN stddev_pop(discount_offered_pct) ELSE 1.0 END AS s_discount_offered_pct, avg(manager_escalated) AS m_manager_escalated, CASE WHEN stddev_pop(manager_escalated) > 0 THEN stddev_pop(manager_escalated) ELSE 1.0 END AS s_manager_escalated, avg(customer_objection_raised) AS m_customer_objection_raised, CASE WHEN stddev_pop(customer_objection_raised) > 0 THEN stddev_pop(customer_objection_raised) ELSE 1.0 END AS s_customer_objection_raised, avg(follow_up_consistency_score) AS m_follow_up_consistency_score, CASE WHEN stddev_pop(follow_up_consistency_score) > 0 THEN stddev_pop(follow_up_consistency_score) ELSE 1.0 END AS s_follow_up_consistency_score, avg(income_to_deal_ratio) AS m_income_to_deal_ratio, CASE WHEN stddev_pop(income_to_deal_ratio) > 0 THEN stddev_pop(income_to_deal_ratio) ELSE 1.0 END AS s_income_to_deal_ratio, avg(touchpoints_per_day) AS m_touchpoints_per_day, CASE WHEN stddev_pop(touchpoints_per_day) > 0 THEN stddev_pop(touchpoints_per_day) ELSE 1.0 END AS s_touchpoints_per_day, avg(credit_score_normalized) AS m_credit_score_normalized, CASE WHEN stddev_pop(credit_score_normalized) > 0 THEN stddev_pop(credit_score_normalized) ELSE 1.0 END AS s_credit_score_normalized, avg(high_value_customer) AS m_high_value_customer, CASE WHEN stddev_pop(high_value_customer) > 0 THEN stddev_pop(high_value_customer) ELSE 1.0 END AS s_high_value_customer FROM prepared), dom AS (
  SELECT
    list(DISTINCT lead_source ORDER BY lead_source) FILTER (WHERE lead_source IS NOT NULL) AS d0,
    list(DISTINCT product_category ORDER BY product_category) FILTER (WHERE product_category IS NOT NULL) AS d1,
    list(DISTINCT product_sub_category ORDER BY product_sub_category) FILTER (WHERE product_sub_category IS NOT NULL) AS d2,
    list(DISTINCT customer_type ORDER BY customer_type) FILTER (WHERE customer_type IS NOT NULL) AS d3,
    list(DISTINCT customer_gender ORDER BY customer_gender) FILTER (WHERE customer_gender IS NOT NULL) AS d4,
    list(DISTINCT customer_employment_type ORDER BY customer_employment_type) FILTER (WHERE customer_employment_type IS NOT NULL) AS d5,
    list(DISTINCT customer_state ORDER BY customer_state) FILTER (WHERE customer_state IS NOT NULL) AS d6,
    list(DISTINCT customer_city_tier ORDER BY customer_city_tier) FILTER (WHERE customer_city_tier IS NOT NULL) AS d7,
    list(DISTINCT sales_rep_region ORDER BY sales_rep_region) FILTER (WHERE sales_rep_region IS NOT NULL) AS d8,
    list(DISTINCT sales_rep_tier ORDER BY sales_rep_tier) FILTER (WHERE sales_rep_tier IS NOT NULL) AS d9,
    list(DISTINCT last_stage_reached ORDER BY last_stage_reached) FILTER (WHERE last_stage_reached IS NOT NULL) AS d10,
    list(DISTINCT sentiment_last_interaction ORDER BY sentiment_last_interaction) FILTER (WHERE sentiment_last_interaction IS NOT NULL) AS d11
  FROM prepared
)
SELECT lead_id, converted, CAST([
      coalesce((deal_value_usd - m_deal_value_usd) / s_deal_value_usd, 0.0),
      coalesce((customer_age - m_customer_age) / s_customer_age, 0.0),
      coalesce((customer_annual_income - m_customer_annual_income) / s_customer_annual_income, 0.0),
      coalesce((customer_credit_score - m_customer_credit_score) / s_customer_credit_score, 0.0),
      coalesce((customer_existing_products_count - m_customer_existing_products_count) / s_customer_existing_products_count, 0.0),
      coalesce((customer_relationship_tenure_years - m_customer_relationship_tenure_years) / s_customer_relationship_tenure_years, 0.0),
      coalesce((customer_debt_to_income_ratio - m_customer_debt_to_income_ratio) / s_customer_debt_to_income_ratio, 0.0),
      coalesce((sales_rep_experience_years - m_sales_rep_experience_years) / s_sales_rep_experience_years, 0.0),
      coalesce((sales_rep_monthly_quota_usd - m_sales_rep_monthly_quota_usd) / s_sales_rep_monthly_quota_usd, 0.0),
      coalesce((sales_rep_ytd_quota_attainment_pct - m_sales_rep_ytd_quota_attainment_pct) / s_sales_rep_ytd_quota_attainment_pct, 0.0),
      coalesce((first_contact_response_hrs - m_first_contact_response_hrs) / s_first_contact_response_hrs, 0.0),
      coalesce((days_in_pipeline - m_days_in_pipeline) / s_days_in_pipeline, 0.0),
      coalesce((num_total_touchpoints - m_num_total_touchpoints) / s_num_total_touchpoints, 0.0),
      coalesce((num_calls_made - m_num_calls_made) / s_num_calls_made, 0.0),
      coalesce((num_emails_sent - m_num_emails_sent) / s_num_emails_sent, 0.0),
      coalesce((num_meetings_held - m_num_meetings_held) / s_num_meetings_held, 0.0),
      coalesce((proposal_sent - m_proposal_sent) / s_proposal_sent, 0.0),
      coalesce((needs_analysis_completed - m_needs_analysis_completed) / s_needs_analysis_completed, 0.0),
      coalesce((competitor_present - m_competitor_present) / s_competitor_present, 0.0),
      coalesce((discount_offered_pct - m_discount_offered_pct) / s_discount_offered_pct, 0.0),
      coalesce((manager_escalated - m_manager_escalated) / s_manager_escalated, 0.0),
      coalesce((customer_objection_raised - m_customer_objection_raised) / s_customer_objection_raised, 0.0),
      coalesce((follow_up_consistency_score - m_follow_up_consistency_score) / s_follow_up_consistency_score, 0.0),
      coalesce((income_to_deal_ratio - m_income_to_deal_ratio) / s_income_to_deal_ratio, 0.0),
      coalesce((touchpoints_per_day - m_touchpoints_per_day) / s_touchpoints_per_day, 0.0),
      coalesce((credit_score_normalized - m_credit_score_normalized) / s_credit_score_normalized, 0.0),
      coalesce((high_value_customer - m_high_value_customer) / s_high_value_customer, 0.0)
    ] || list_transform(coalesce(d0, []), lambda v: CASE WHEN lead_source = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d1, []), lambda v: CASE WHEN product_category = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d2, []), lambda v: CASE WHEN product_sub_category = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d3, []), lambda v: CASE WHEN customer_type = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d4, []), lambda v: CASE WHEN customer_gender = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d5, []), lambda v: CASE WHEN customer_employment_type = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d6, []), lambda v: CASE WHEN customer_state = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d7, []), lambda v: CASE WHEN customer_city_tier = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d8, []), lambda v: CASE WHEN sales_rep_region = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d9, []), lambda v: CASE WHEN sales_rep_tier = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d10, []), lambda v: CASE WHEN last_stage_reached = v THEN 1.0 ELSE 0.0 END)
    || list_transform(coalesce(d11, []), lambda v: CASE WHEN sentiment_last_interaction = v THEN 1.0 ELSE 0.0 END)
  AS DOUBLE[]) AS features
FROM prepared, stats, dom
