-- Page 2 (100 rows) of High Priority converted leads matching 0000[0-4], by deal value.
WITH current AS (
  SELECT lead_id, lead_score FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY scored_at DESC, run_id DESC, lead_score DESC, model_name DESC) AS r
    FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
  ) WHERE r = 1
), view AS (
  SELECT l.*, coalesce(c.lead_score, 0.0) AS lead_score,
         CAST(CASE WHEN coalesce(c.lead_score, 0.0) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted_conversion,
         CASE WHEN c.lead_score IS NULL THEN 'Low Priority'
              WHEN c.lead_score >= 0 AND c.lead_score <= 0.3 THEN 'Low Priority'
              WHEN c.lead_score > 0.3 AND c.lead_score <= 0.7 THEN 'Medium Priority'
              WHEN c.lead_score > 0.7 AND c.lead_score <= 1 THEN 'High Priority' END AS lead_category
  FROM leads l LEFT JOIN current c USING (lead_id)
), f AS (
  SELECT * FROM view
  WHERE regexp_matches(lead_id, '(?i)0000[0-4]') AND lead_category = 'High Priority' AND converted = 1
), ranked AS (
  SELECT row_number() OVER (ORDER BY deal_value_usd DESC NULLS LAST, lead_id ASC NULLS FIRST, sales_rep_id ASC NULLS FIRST, customer_age ASC NULLS FIRST, customer_annual_income ASC NULLS FIRST, customer_credit_score ASC NULLS FIRST, customer_existing_products_count ASC NULLS FIRST, customer_relationship_tenure_years ASC NULLS FIRST, customer_debt_to_income_ratio ASC NULLS FIRST, sales_rep_experience_years ASC NULLS FIRST, sales_rep_monthly_quota_usd ASC NULLS FIRST, sales_rep_ytd_quota_attainment_pct ASC NULLS FIRST, first_contact_response_hrs ASC NULLS FIRST, days_in_pipeline ASC NULLS FIRST, num_total_touchpoints ASC NULLS FIRST, num_calls_made ASC NULLS FIRST, num_emails_sent ASC NULLS FIRST, num_meetings_held ASC NULLS FIRST, proposal_sent ASC NULLS FIRST, needs_analysis_completed ASC NULLS FIRST, competitor_present ASC NULLS FIRST, discount_offered_pct ASC NULLS FIRST, manager_escalated ASC NULLS FIRST, customer_objection_raised ASC NULLS FIRST, follow_up_consistency_score ASC NULLS FIRST, lead_source ASC NULLS FIRST, product_category ASC NULLS FIRST, product_sub_category ASC NULLS FIRST, customer_type ASC NULLS FIRST, customer_gender ASC NULLS FIRST, customer_employment_type ASC NULLS FIRST, customer_state ASC NULLS FIRST, customer_city_tier ASC NULLS FIRST, sales_rep_region ASC NULLS FIRST, sales_rep_tier ASC NULLS FIRST, last_stage_reached ASC NULLS FIRST, sentiment_last_interaction ASC NULLS FIRST, converted ASC NULLS FIRST, lead_score ASC NULLS FIRST, predicted_conversion ASC NULLS FIRST, lead_category ASC NULLS FIRST) AS rank, * FROM f
)
SELECT *, (SELECT count(*) FROM f) AS total, CAST(ceil((SELECT count(*) FROM f) / 100.0) AS BIGINT) AS pages
FROM ranked WHERE rank > 100 AND rank <= 200
