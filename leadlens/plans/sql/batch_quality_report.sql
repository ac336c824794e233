-- Per feature column of read deliveries: named cells, missing, padded, unparsable and unseen.
WITH readable AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, received_at, line_no) AS copy FROM lead_batches
    WHERE ends_with(file_name, '.csv')
  ) WHERE copy = 1
), cells AS (
  SELECT 'deal_value_usd' AS column_name, (deal_value_usd IS NULL OR regexp_replace(deal_value_usd, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, deal_value_usd <> regexp_replace(deal_value_usd, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((deal_value_usd IS NULL OR regexp_replace(deal_value_usd, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(deal_value_usd, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'deal_value_usd')
  UNION ALL SELECT 'customer_age' AS column_name, (customer_age IS NULL OR regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_age <> regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((customer_age IS NULL OR regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_age, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_age')
  UNION ALL SELECT 'customer_annual_income' AS column_name, (customer_annual_income IS NULL OR regexp_replace(customer_annual_income, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_annual_income <> regexp_replace(customer_annual_income, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((customer_annual_income IS NULL OR regexp_replace(customer_annual_income, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(customer_annual_income, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_annual_income')
  UNION ALL SELECT 'customer_credit_score' AS column_name, (customer_credit_score IS NULL OR regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_credit_score <> regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((customer_credit_score IS NULL OR regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_credit_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_credit_score')
  UNION ALL SELECT 'customer_existing_products_count' AS column_name, (customer_existing_products_count IS NULL OR regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_existing_products_count <> regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((customer_existing_products_count IS NULL OR regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_existing_products_count, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_existing_products_count')
  UNION ALL SELECT 'customer_relationship_tenure_years' AS column_name, (customer_relationship_tenure_years IS NULL OR regexp_replace(customer_relationship_tenure_years, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_relationship_tenure_years <> regexp_replace(customer_relationship_tenure_years, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((customer_relationship_tenure_years IS NULL OR regexp_replace(customer_relationship_tenure_years, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(customer_relationship_tenure_years, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_relationship_tenure_years')
  UNION ALL SELECT 'customer_debt_to_income_ratio' AS column_name, (customer_debt_to_income_ratio IS NULL OR regexp_replace(customer_debt_to_income_ratio, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_debt_to_income_ratio <> regexp_replace(customer_debt_to_income_ratio, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((customer_debt_to_income_ratio IS NULL OR regexp_replace(customer_debt_to_income_ratio, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(customer_debt_to_income_ratio, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_debt_to_income_ratio')
  UNION ALL SELECT 'sales_rep_experience_years' AS column_name, (sales_rep_experience_years IS NULL OR regexp_replace(sales_rep_experience_years, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, sales_rep_experience_years <> regexp_replace(sales_rep_experience_years, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((sales_rep_experience_years IS NULL OR regexp_replace(sales_rep_experience_years, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(sales_rep_experience_years, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'sales_rep_experience_years')
  UNION ALL SELECT 'sales_rep_monthly_quota_usd' AS column_name, (sales_rep_monthly_quota_usd IS NULL OR regexp_replace(sales_rep_monthly_quota_usd, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, sales_rep_monthly_quota_usd <> regexp_replace(sales_rep_monthly_quota_usd, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((sales_rep_monthly_quota_usd IS NULL OR regexp_replace(sales_rep_monthly_quota_usd, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(sales_rep_monthly_quota_usd, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'sales_rep_monthly_quota_usd')
  UNION ALL SELECT 'sales_rep_ytd_quota_attainment_pct' AS column_name, (sales_rep_ytd_quota_attainment_pct IS NULL OR regexp_replace(sales_rep_ytd_quota_attainment_pct, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, sales_rep_ytd_quota_attainment_pct <> regexp_replace(sales_rep_ytd_quota_attainment_pct, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((sales_rep_ytd_quota_attainment_pct IS NULL OR regexp_replace(sales_rep_ytd_quota_attainment_pct, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(sales_rep_ytd_quota_attainment_pct, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'sales_rep_ytd_quota_attainment_pct')
  UNION ALL SELECT 'first_contact_response_hrs' AS column_name, (first_contact_response_hrs IS NULL OR regexp_replace(first_contact_response_hrs, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, first_contact_response_hrs <> regexp_replace(first_contact_response_hrs, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((first_contact_response_hrs IS NULL OR regexp_replace(first_contact_response_hrs, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(first_contact_response_hrs, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'first_contact_response_hrs')
  UNION ALL SELECT 'days_in_pipeline' AS column_name, (days_in_pipeline IS NULL OR regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, days_in_pipeline <> regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((days_in_pipeline IS NULL OR regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(days_in_pipeline, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'days_in_pipeline')
  UNION ALL SELECT 'num_total_touchpoints' AS column_name, (num_total_touchpoints IS NULL OR regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, num_total_touchpoints <> regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((num_total_touchpoints IS NULL OR regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_total_touchpoints, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'num_total_touchpoints')
  UNION ALL SELECT 'num_calls_made' AS column_name, (num_calls_made IS NULL OR regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, num_calls_made <> regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((num_calls_made IS NULL OR regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_calls_made, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'num_calls_made')
  UNION ALL SELECT 'num_emails_sent' AS column_name, (num_emails_sent IS NULL OR regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, num_emails_sent <> regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((num_emails_sent IS NULL OR regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_emails_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'num_emails_sent')
  UNION ALL SELECT 'num_meetings_held' AS column_name, (num_meetings_held IS NULL OR regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, num_meetings_held <> regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((num_meetings_held IS NULL OR regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(num_meetings_held, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'num_meetings_held')
  UNION ALL SELECT 'proposal_sent' AS column_name, (proposal_sent IS NULL OR regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, proposal_sent <> regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((proposal_sent IS NULL OR regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(proposal_sent, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'proposal_sent')
  UNION ALL SELECT 'needs_analysis_completed' AS column_name, (needs_analysis_completed IS NULL OR regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, needs_analysis_completed <> regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((needs_analysis_completed IS NULL OR regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(needs_analysis_completed, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'needs_analysis_completed')
  UNION ALL SELECT 'competitor_present' AS column_name, (competitor_present IS NULL OR regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, competitor_present <> regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((competitor_present IS NULL OR regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(competitor_present, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'competitor_present')
  UNION ALL SELECT 'discount_offered_pct' AS column_name, (discount_offered_pct IS NULL OR regexp_replace(discount_offered_pct, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, discount_offered_pct <> regexp_replace(discount_offered_pct, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((discount_offered_pct IS NULL OR regexp_replace(discount_offered_pct, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_full_match(regexp_replace(discount_offered_pct, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'discount_offered_pct')
  UNION ALL SELECT 'manager_escalated' AS column_name, (manager_escalated IS NULL OR regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, manager_escalated <> regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((manager_escalated IS NULL OR regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(manager_escalated, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'manager_escalated')
  UNION ALL SELECT 'customer_objection_raised' AS column_name, (customer_objection_raised IS NULL OR regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_objection_raised <> regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((customer_objection_raised IS NULL OR regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(customer_objection_raised, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_objection_raised')
  UNION ALL SELECT 'follow_up_consistency_score' AS column_name, (follow_up_consistency_score IS NULL OR regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, follow_up_consistency_score <> regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS padded, NOT ((follow_up_consistency_score IS NULL OR regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (regexp_full_match(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(follow_up_consistency_score, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)) < 9.2e18)) AS bad, CAST(NULL AS VARCHAR) AS text FROM readable WHERE list_contains(string_split(header, ','), 'follow_up_consistency_score')
  UNION ALL SELECT 'lead_source' AS column_name, (lead_source IS NULL OR lead_source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, lead_source <> regexp_replace(lead_source, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, lead_source AS text FROM readable WHERE list_contains(string_split(header, ','), 'lead_source')
  UNION ALL SELECT 'product_category' AS column_name, (product_category IS NULL OR product_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, product_category <> regexp_replace(product_category, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, product_category AS text FROM readable WHERE list_contains(string_split(header, ','), 'product_category')
  UNION ALL SELECT 'product_sub_category' AS column_name, (product_sub_category IS NULL OR product_sub_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, product_sub_category <> regexp_replace(product_sub_category, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, product_sub_category AS text FROM readable WHERE list_contains(string_split(header, ','), 'product_sub_category')
  UNION ALL SELECT 'customer_type' AS column_name, (customer_type IS NULL OR customer_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_type <> regexp_replace(customer_type, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, customer_type AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_type')
  UNION ALL SELECT 'customer_gender' AS column_name, (customer_gender IS NULL OR customer_gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_gender <> regexp_replace(customer_gender, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, customer_gender AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_gender')
  UNION ALL SELECT 'customer_employment_type' AS column_name, (customer_employment_type IS NULL OR customer_employment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_employment_type <> regexp_replace(customer_employment_type, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, customer_employment_type AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_employment_type')
  UNION ALL SELECT 'customer_state' AS column_name, (customer_state IS NULL OR customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_state <> regexp_replace(customer_state, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, customer_state AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_state')
  UNION ALL SELECT 'customer_city_tier' AS column_name, (customer_city_tier IS NULL OR customer_city_tier IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, customer_city_tier <> regexp_replace(customer_city_tier, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, customer_city_tier AS text FROM readable WHERE list_contains(string_split(header, ','), 'customer_city_tier')
  UNION ALL SELECT 'sales_rep_region' AS column_name, (sales_rep_region IS NULL OR sales_rep_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, sales_rep_region <> regexp_replace(sales_rep_region, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, sales_rep_region AS text FROM readable WHERE list_contains(string_split(header, ','), 'sales_rep_region')
  UNION ALL SELECT 'sales_rep_tier' AS column_name, (sales_rep_tier IS NULL OR sales_rep_tier IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, sales_rep_tier <> regexp_replace(sales_rep_tier, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, sales_rep_tier AS text FROM readable WHERE list_contains(string_split(header, ','), 'sales_rep_tier')
  UNION ALL SELECT 'last_stage_reached' AS column_name, (last_stage_reached IS NULL OR last_stage_reached IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, last_stage_reached <> regexp_replace(last_stage_reached, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, last_stage_reached AS text FROM readable WHERE list_contains(string_split(header, ','), 'last_stage_reached')
  UNION ALL SELECT 'sentiment_last_interaction' AS column_name, (sentiment_last_interaction IS NULL OR sentiment_last_interaction IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing, sentiment_last_interaction <> regexp_replace(sentiment_last_interaction, '^[ \t]+|[ \t]+$', '', 'g') AS padded, FALSE AS bad, sentiment_last_interaction AS text FROM readable WHERE list_contains(string_split(header, ','), 'sentiment_last_interaction')
), dom AS (
    SELECT DISTINCT 'lead_source' AS column_name, lead_source AS value FROM leads WHERE lead_source IS NOT NULL
    UNION ALL SELECT DISTINCT 'product_category' AS column_name, product_category AS value FROM leads WHERE product_category IS NOT NULL
    UNION ALL SELECT DISTINCT 'product_sub_category' AS column_name, product_sub_category AS value FROM leads WHERE product_sub_category IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_type' AS column_name, customer_type AS value FROM leads WHERE customer_type IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_gender' AS column_name, customer_gender AS value FROM leads WHERE customer_gender IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_employment_type' AS column_name, customer_employment_type AS value FROM leads WHERE customer_employment_type IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_state' AS column_name, customer_state AS value FROM leads WHERE customer_state IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_city_tier' AS column_name, customer_city_tier AS value FROM leads WHERE customer_city_tier IS NOT NULL
    UNION ALL SELECT DISTINCT 'sales_rep_region' AS column_name, sales_rep_region AS value FROM leads WHERE sales_rep_region IS NOT NULL
    UNION ALL SELECT DISTINCT 'sales_rep_tier' AS column_name, sales_rep_tier AS value FROM leads WHERE sales_rep_tier IS NOT NULL
    UNION ALL SELECT DISTINCT 'last_stage_reached' AS column_name, last_stage_reached AS value FROM leads WHERE last_stage_reached IS NOT NULL
    UNION ALL SELECT DISTINCT 'sentiment_last_interaction' AS column_name, sentiment_last_interaction AS value FROM leads WHERE sentiment_last_interaction IS NOT NULL
), agg AS (
  SELECT column_name, count(*) AS cells, count(*) FILTER (WHERE missing) AS missing, count(*) FILTER (WHERE NOT missing AND padded) AS padded,
         count(*) FILTER (WHERE NOT missing AND bad) AS unparsable,
         count(*) FILTER (WHERE NOT missing AND text IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dom d WHERE d.column_name = cells.column_name AND d.value = cells.text)) AS unseen
  FROM cells GROUP BY column_name
)
SELECT c.column_name, coalesce(cells, 0) AS cells, coalesce(missing, 0) AS missing, coalesce(padded, 0) AS padded,
       coalesce(unparsable, 0) AS unparsable, coalesce(unseen, 0) AS unseen
FROM (VALUES
  ('deal_value_usd'),
  ('customer_age'),
  ('customer_annual_income'),
  ('customer_credit_score'),
  ('customer_existing_products_count'),
  ('customer_relationship_tenure_years'),
  ('customer_debt_to_income_ratio'),
  ('sales_rep_experience_years'),
  ('sales_rep_monthly_quota_usd'),
  ('sales_rep_ytd_quota_attainment_pct'),
  ('first_contact_response_hrs'),
  ('days_in_pipeline'),
  ('num_total_touchpoints'),
  ('num_calls_made'),
  ('num_emails_sent'),
  ('num_meetings_held'),
  ('proposal_sent'),
  ('needs_analysis_completed'),
  ('competitor_present'),
  ('discount_offered_pct'),
  ('manager_escalated'),
  ('customer_objection_raised'),
  ('follow_up_consistency_score'),
  ('lead_source'),
  ('product_category'),
  ('product_sub_category'),
  ('customer_type'),
  ('customer_gender'),
  ('customer_employment_type'),
  ('customer_state'),
  ('customer_city_tier'),
  ('sales_rep_region'),
  ('sales_rep_tier'),
  ('last_stage_reached'),
  ('sentiment_last_interaction')
) c(column_name) LEFT JOIN agg USING (column_name)
