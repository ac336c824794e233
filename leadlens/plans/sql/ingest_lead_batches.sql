-- Accepted lines of each '.csv' delivery, read once, with every cell typed.
WITH readable AS (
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
SELECT * EXCLUDE (header) FROM accepted
