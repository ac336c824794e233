-- Accepted lines with every feature; columns a file lacks take the profile default.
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
), readable AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, received_at, line_no) AS copy FROM lead_batches
    WHERE ends_with(file_name, '.csv')
  ) WHERE copy = 1
), accepted AS (
  SELECT file_name, line_no, received_at, header, lead_id,
    CASE WHEN NOT (deal_value_usd IS NULL OR regexp_replace(deal_value_usd, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(deal_value_usd, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(deal_value_usd, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS deal_value_usd,
    CASE WHEN NOT (customer_age IS NULL OR regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS customer_age,
    CASE WHEN NOT (customer_annual_income IS NULL OR regexp_replace(customer_annual_income, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(customer_annual_income, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(customer_annual_income, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS customer_annual_income,
    CASE WHEN NOT (customer_credit_score IS NULL OR regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS customer_credit_score,
    CASE WHEN NOT (customer_existing_products_count IS NULL OR regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS customer_existing_products_count,
    CASE WHEN NOT (customer_relationship_tenure_years IS NULL OR regexp_replace(customer_relationship_tenure_years, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(customer_relationship_tenure_years, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(customer_relationship_tenure_years, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS customer_relationship_tenure_years,
    CASE WHEN NOT (customer_debt_to_income_ratio IS NULL OR regexp_replace(customer_debt_to_income_ratio, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(customer_debt_to_income_ratio, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(customer_debt_to_income_ratio, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS customer_debt_to_income_ratio,
    CASE WHEN NOT (sales_rep_experience_years IS NULL OR regexp_replace(sales_rep_experience_years, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(sales_rep_experience_years, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(sales_rep_experience_years, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS sales_rep_experience_years,
    CASE WHEN NOT (sales_rep_monthly_quota_usd IS NULL OR regexp_replace(sales_rep_monthly_quota_usd, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(sales_rep_monthly_quota_usd, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(sales_rep_monthly_quota_usd, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS sales_rep_monthly_quota_usd,
    CASE WHEN NOT (sales_rep_ytd_quota_attainment_pct IS NULL OR regexp_replace(sales_rep_ytd_quota_attainment_pct, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(sales_rep_ytd_quota_attainment_pct, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(sales_rep_ytd_quota_attainment_pct, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS sales_rep_ytd_quota_attainment_pct,
    CASE WHEN NOT (first_contact_response_hrs IS NULL OR regexp_replace(first_contact_response_hrs, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(first_contact_response_hrs, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(first_contact_response_hrs, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS first_contact_response_hrs,
    CASE WHEN NOT (days_in_pipeline IS NULL OR regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS days_in_pipeline,
    CASE WHEN NOT (num_total_touchpoints IS NULL OR regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS num_total_touchpoints,
    CASE WHEN NOT (num_calls_made IS NULL OR regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS num_calls_made,
    CASE WHEN NOT (num_emails_sent IS NULL OR regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS num_emails_sent,
    CASE WHEN NOT (num_meetings_held IS NULL OR regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS num_meetings_held,
    CASE WHEN NOT (proposal_sent IS NULL OR regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS proposal_sent,
    CASE WHEN NOT (needs_analysis_completed IS NULL OR regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS needs_analysis_completed,
    CASE WHEN NOT (competitor_present IS NULL OR regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS competitor_present,
    CASE WHEN NOT (discount_offered_pct IS NULL OR regexp_replace(discount_offered_pct, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(discount_offered_pct, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(discount_offered_pct, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS discount_offered_pct,
    CASE WHEN NOT (manager_escalated IS NULL OR regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS manager_escalated,
    CASE WHEN NOT (customer_objection_raised IS NULL OR regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS customer_objection_raised,
    CASE WHEN NOT (follow_up_consistency_score IS NULL OR regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS follow_up_consistency_score,
    CASE WHEN lead_source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE lead_source END AS lead_source,
    CASE WHEN product_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category END AS product_category,
    CASE WHEN product_sub_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_sub_category END AS product_sub_category,
    CASE WHEN customer_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_type END AS customer_type,
    CASE WHEN customer_gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_gender END AS customer_gender,
    CASE WHEN customer_employment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_employment_type END AS customer_employment_type,
    CASE WHEN customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_state END AS customer_state,
    CASE WHEN customer_city_tier IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_city_tier END AS customer_city_tier,
    CASE WHEN sales_rep_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sales_rep_region END AS sales_rep_region,
    CASE WHEN sales_rep_tier IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sales_rep_tier END AS sales_rep_tier,
    CASE WHEN last_stage_reached IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE last_stage_reached END AS last_stage_reached,
    CASE WHEN sentiment_last_interaction IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sentiment_last_interaction END AS sentiment_last_interaction,
    notes, campaign_code
  FROM readable WHERE ((deal_value_usd IS NULL OR regexp_replace(deal_value_usd, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(deal_value_usd, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND ((customer_age IS NULL OR regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((customer_annual_income IS NULL OR regexp_replace(customer_annual_income, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(customer_annual_income, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND ((customer_credit_score IS NULL OR regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((customer_existing_products_count IS NULL OR regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((customer_relationship_tenure_years IS NULL OR regexp_replace(customer_relationship_tenure_years, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(customer_relationship_tenure_years, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND ((customer_debt_to_income_ratio IS NULL OR regexp_replace(customer_debt_to_income_ratio, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(customer_debt_to_income_ratio, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND ((sales_rep_experience_years IS NULL OR regexp_replace(sales_rep_experience_years, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(sales_rep_experience_years, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND ((sales_rep_monthly_quota_usd IS NULL OR regexp_replace(sales_rep_monthly_quota_usd, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(sales_rep_monthly_quota_usd, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND ((sales_rep_ytd_quota_attainment_pct IS NULL OR regexp_replace(sales_rep_ytd_quota_attainment_pct, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(sales_rep_ytd_quota_attainment_pct, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND ((first_contact_response_hrs IS NULL OR regexp_replace(first_contact_response_hrs, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(first_contact_response_hrs, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND ((days_in_pipeline IS NULL OR regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((num_total_touchpoints IS NULL OR regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((num_calls_made IS NULL OR regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((num_emails_sent IS NULL OR regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((num_meetings_held IS NULL OR regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((proposal_sent IS NULL OR regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((needs_analysis_completed IS NULL OR regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((competitor_present IS NULL OR regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((discount_offered_pct IS NULL OR regexp_replace(discount_offered_pct, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(discount_offered_pct, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND ((manager_escalated IS NULL OR regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((customer_objection_raised IS NULL OR regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AND ((follow_up_consistency_score IS NULL OR regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18))
)
SELECT file_name, line_no, received_at,
  CASE WHEN list_contains(string_split(header, ','), 'deal_value_usd') THEN deal_value_usd ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'deal_value_usd') END AS deal_value_usd,
  CASE WHEN list_contains(string_split(header, ','), 'customer_age') THEN CAST(customer_age AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_age') END AS customer_age,
  CASE WHEN list_contains(string_split(header, ','), 'customer_annual_income') THEN customer_annual_income ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_annual_income') END AS customer_annual_income,
  CASE WHEN list_contains(string_split(header, ','), 'customer_credit_score') THEN CAST(customer_credit_score AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_credit_score') END AS customer_credit_score,
  CASE WHEN list_contains(string_split(header, ','), 'customer_existing_products_count') THEN CAST(customer_existing_products_count AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_existing_products_count') END AS customer_existing_products_count,
  CASE WHEN list_contains(string_split(header, ','), 'customer_relationship_tenure_years') THEN customer_relationship_tenure_years ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_relationship_tenure_years') END AS customer_relationship_tenure_years,
  CASE WHEN list_contains(string_split(header, ','), 'customer_debt_to_income_ratio') THEN customer_debt_to_income_ratio ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_debt_to_income_ratio') END AS customer_debt_to_income_ratio,
  CASE WHEN list_contains(string_split(header, ','), 'sales_rep_experience_years') THEN sales_rep_experience_years ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'sales_rep_experience_years') END AS sales_rep_experience_years,
  CASE WHEN list_contains(string_split(header, ','), 'sales_rep_monthly_quota_usd') THEN sales_rep_monthly_quota_usd ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'sales_rep_monthly_quota_usd') END AS sales_rep_monthly_quota_usd,
  CASE WHEN list_contains(string_split(header, ','), 'sales_rep_ytd_quota_attainment_pct') THEN sales_rep_ytd_quota_attainment_pct ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'sales_rep_ytd_quota_attainment_pct') END AS sales_rep_ytd_quota_attainment_pct,
  CASE WHEN list_contains(string_split(header, ','), 'first_contact_response_hrs') THEN first_contact_response_hrs ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'first_contact_response_hrs') END AS first_contact_response_hrs,
  CASE WHEN list_contains(string_split(header, ','), 'days_in_pipeline') THEN CAST(days_in_pipeline AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'days_in_pipeline') END AS days_in_pipeline,
  CASE WHEN list_contains(string_split(header, ','), 'num_total_touchpoints') THEN CAST(num_total_touchpoints AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'num_total_touchpoints') END AS num_total_touchpoints,
  CASE WHEN list_contains(string_split(header, ','), 'num_calls_made') THEN CAST(num_calls_made AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'num_calls_made') END AS num_calls_made,
  CASE WHEN list_contains(string_split(header, ','), 'num_emails_sent') THEN CAST(num_emails_sent AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'num_emails_sent') END AS num_emails_sent,
  CASE WHEN list_contains(string_split(header, ','), 'num_meetings_held') THEN CAST(num_meetings_held AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'num_meetings_held') END AS num_meetings_held,
  CASE WHEN list_contains(string_split(header, ','), 'proposal_sent') THEN CAST(proposal_sent AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'proposal_sent') END AS proposal_sent,
  CASE WHEN list_contains(string_split(header, ','), 'needs_analysis_completed') THEN CAST(needs_analysis_completed AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'needs_analysis_completed') END AS needs_analysis_completed,
  CASE WHEN list_contains(string_split(header, ','), 'competitor_present') THEN CAST(competitor_present AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'competitor_present') END AS competitor_present,
  CASE WHEN list_contains(string_split(header, ','), 'discount_offered_pct') THEN discount_offered_pct ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'discount_offered_pct') END AS discount_offered_pct,
  CASE WHEN list_contains(string_split(header, ','), 'manager_escalated') THEN CAST(manager_escalated AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'manager_escalated') END AS manager_escalated,
  CASE WHEN list_contains(string_split(header, ','), 'customer_objection_raised') THEN CAST(customer_objection_raised AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'customer_objection_raised') END AS customer_objection_raised,
  CASE WHEN list_contains(string_split(header, ','), 'follow_up_consistency_score') THEN CAST(follow_up_consistency_score AS DOUBLE) ELSE (SELECT coalesce(m, 0.0) FROM med WHERE column_name = 'follow_up_consistency_score') END AS follow_up_consistency_score,
  CASE WHEN list_contains(string_split(header, ','), 'lead_source') THEN lead_source ELSE coalesce((SELECT m FROM mode WHERE column_name = 'lead_source'), '') END AS lead_source,
  CASE WHEN list_contains(string_split(header, ','), 'product_category') THEN product_category ELSE coalesce((SELECT m FROM mode WHERE column_name = 'product_category'), '') END AS product_category,
  CASE WHEN list_contains(string_split(header, ','), 'product_sub_category') THEN product_sub_category ELSE coalesce((SELECT m FROM mode WHERE column_name = 'product_sub_category'), '') END AS product_sub_category,
  CASE WHEN list_contains(string_split(header, ','), 'customer_type') THEN customer_type ELSE coalesce((SELECT m FROM mode WHERE column_name = 'customer_type'), '') END AS customer_type,
  CASE WHEN list_contains(string_split(header, ','), 'customer_gender') THEN customer_gender ELSE coalesce((SELECT m FROM mode WHERE column_name = 'customer_gender'), '') END AS customer_gender,
  CASE WHEN list_contains(string_split(header, ','), 'customer_employment_type') THEN customer_employment_type ELSE coalesce((SELECT m FROM mode WHERE column_name = 'customer_employment_type'), '') END AS customer_employment_type,
  CASE WHEN list_contains(string_split(header, ','), 'customer_state') THEN customer_state ELSE coalesce((SELECT m FROM mode WHERE column_name = 'customer_state'), '') END AS customer_state,
  CASE WHEN list_contains(string_split(header, ','), 'customer_city_tier') THEN customer_city_tier ELSE coalesce((SELECT m FROM mode WHERE column_name = 'customer_city_tier'), '') END AS customer_city_tier,
  CASE WHEN list_contains(string_split(header, ','), 'sales_rep_region') THEN sales_rep_region ELSE coalesce((SELECT m FROM mode WHERE column_name = 'sales_rep_region'), '') END AS sales_rep_region,
  CASE WHEN list_contains(string_split(header, ','), 'sales_rep_tier') THEN sales_rep_tier ELSE coalesce((SELECT m FROM mode WHERE column_name = 'sales_rep_tier'), '') END AS sales_rep_tier,
  CASE WHEN list_contains(string_split(header, ','), 'last_stage_reached') THEN last_stage_reached ELSE coalesce((SELECT m FROM mode WHERE column_name = 'last_stage_reached'), '') END AS last_stage_reached,
  CASE WHEN list_contains(string_split(header, ','), 'sentiment_last_interaction') THEN sentiment_last_interaction ELSE coalesce((SELECT m FROM mode WHERE column_name = 'sentiment_last_interaction'), '') END AS sentiment_last_interaction,
  list_filter([CASE WHEN NOT list_contains(string_split(header, ','), 'deal_value_usd') THEN 'deal_value_usd' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_age') THEN 'customer_age' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_annual_income') THEN 'customer_annual_income' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_credit_score') THEN 'customer_credit_score' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_existing_products_count') THEN 'customer_existing_products_count' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_relationship_tenure_years') THEN 'customer_relationship_tenure_years' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_debt_to_income_ratio') THEN 'customer_debt_to_income_ratio' END, CASE WHEN NOT list_contains(string_split(header, ','), 'sales_rep_experience_years') THEN 'sales_rep_experience_years' END, CASE WHEN NOT list_contains(string_split(header, ','), 'sales_rep_monthly_quota_usd') THEN 'sales_rep_monthly_quota_usd' END, CASE WHEN NOT list_contains(string_split(header, ','), 'sales_rep_ytd_quota_attainment_pct') THEN 'sales_rep_ytd_quota_attainment_pct' END, CASE WHEN NOT list_contains(string_split(header, ','), 'first_contact_response_hrs') THEN 'first_contact_response_hrs' END, CASE WHEN NOT list_contains(string_split(header, ','), 'days_in_pipeline') THEN 'days_in_pipeline' END, CASE WHEN NOT list_contains(string_split(header, ','), 'num_total_touchpoints') THEN 'num_total_touchpoints' END, CASE WHEN NOT list_contains(string_split(header, ','), 'num_calls_made') THEN 'num_calls_made' END, CASE WHEN NOT list_contains(string_split(header, ','), 'num_emails_sent') THEN 'num_emails_sent' END, CASE WHEN NOT list_contains(string_split(header, ','), 'num_meetings_held') THEN 'num_meetings_held' END, CASE WHEN NOT list_contains(string_split(header, ','), 'proposal_sent') THEN 'proposal_sent' END, CASE WHEN NOT list_contains(string_split(header, ','), 'needs_analysis_completed') THEN 'needs_analysis_completed' END, CASE WHEN NOT list_contains(string_split(header, ','), 'competitor_present') THEN 'competitor_present' END, CASE WHEN NOT list_contains(string_split(header, ','), 'discount_offered_pct') THEN 'discount_offered_pct' END, CASE WHEN NOT list_contains(string_split(header, ','), 'manager_escalated') THEN 'manager_escalated' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_objection_raised') THEN 'customer_objection_raised' END, CASE WHEN NOT list_contains(string_split(header, ','), 'follow_up_consistency_score') THEN 'follow_up_consistency_score' END, CASE WHEN NOT list_contains(string_split(header, ','), 'lead_source') THEN 'lead_source' END, CASE WHEN NOT list_contains(string_split(header, ','), 'product_category') THEN 'product_category' END, CASE WHEN NOT list_contains(string_split(header, ','), 'product_sub_category') THEN 'product_sub_category' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_type') THEN 'customer_type' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_gender') THEN 'customer_gender' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_employment_type') THEN 'customer_employment_type' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_state') THEN 'customer_state' END, CASE WHEN NOT list_contains(string_split(header, ','), 'customer_city_tier') THEN 'customer_city_tier' END, CASE WHEN NOT list_contains(string_split(header, ','), 'sales_rep_region') THEN 'sales_rep_region' END, CASE WHEN NOT list_contains(string_split(header, ','), 'sales_rep_tier') THEN 'sales_rep_tier' END, CASE WHEN NOT list_contains(string_split(header, ','), 'last_stage_reached') THEN 'last_stage_reached' END, CASE WHEN NOT list_contains(string_split(header, ','), 'sentiment_last_interaction') THEN 'sentiment_last_interaction' END], lambda x: x IS NOT NULL) AS filled_columns
FROM accepted
