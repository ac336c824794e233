-- Pairwise-complete Pearson r of twelve key numerics and the label.
WITH x AS (SELECT CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END AS deal_value_usd, CAST(customer_age AS DOUBLE) AS customer_age, CASE WHEN isnan(customer_annual_income) THEN NULL ELSE customer_annual_income END AS customer_annual_income, CAST(customer_credit_score AS DOUBLE) AS customer_credit_score, CAST(customer_existing_products_count AS DOUBLE) AS customer_existing_products_count, CASE WHEN isnan(customer_relationship_tenure_years) THEN NULL ELSE customer_relationship_tenure_years END AS customer_relationship_tenure_years, CASE WHEN isnan(customer_debt_to_income_ratio) THEN NULL ELSE customer_debt_to_income_ratio END AS customer_debt_to_income_ratio, CASE WHEN isnan(sales_rep_experience_years) THEN NULL ELSE sales_rep_experience_years END AS sales_rep_experience_years, CASE WHEN isnan(first_contact_response_hrs) THEN NULL ELSE first_contact_response_hrs END AS first_contact_response_hrs, CAST(days_in_pipeline AS DOUBLE) AS days_in_pipeline, CAST(num_total_touchpoints AS DOUBLE) AS num_total_touchpoints, CAST(follow_up_consistency_score AS DOUBLE) AS follow_up_consistency_score, CAST(converted AS DOUBLE) AS converted FROM leads)
SELECT 'deal_value_usd' AS col_a, 'customer_age' AS col_b, CAST(regr_count(customer_age, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(customer_age, deal_value_usd) >= 2 AND regr_sxx(customer_age, deal_value_usd) * regr_syy(customer_age, deal_value_usd) > 0 THEN regr_sxy(customer_age, deal_value_usd) / sqrt(regr_sxx(customer_age, deal_value_usd) * regr_syy(customer_age, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'customer_annual_income' AS col_b, CAST(regr_count(customer_annual_income, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(customer_annual_income, deal_value_usd) >= 2 AND regr_sxx(customer_annual_income, deal_value_usd) * regr_syy(customer_annual_income, deal_value_usd) > 0 THEN regr_sxy(customer_annual_income, deal_value_usd) / sqrt(regr_sxx(customer_annual_income, deal_value_usd) * regr_syy(customer_annual_income, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'customer_credit_score' AS col_b, CAST(regr_count(customer_credit_score, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(customer_credit_score, deal_value_usd) >= 2 AND regr_sxx(customer_credit_score, deal_value_usd) * regr_syy(customer_credit_score, deal_value_usd) > 0 THEN regr_sxy(customer_credit_score, deal_value_usd) / sqrt(regr_sxx(customer_credit_score, deal_value_usd) * regr_syy(customer_credit_score, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'customer_existing_products_count' AS col_b, CAST(regr_count(customer_existing_products_count, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(customer_existing_products_count, deal_value_usd) >= 2 AND regr_sxx(customer_existing_products_count, deal_value_usd) * regr_syy(customer_existing_products_count, deal_value_usd) > 0 THEN regr_sxy(customer_existing_products_count, deal_value_usd) / sqrt(regr_sxx(customer_existing_products_count, deal_value_usd) * regr_syy(customer_existing_products_count, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'customer_relationship_tenure_years' AS col_b, CAST(regr_count(customer_relationship_tenure_years, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(customer_relationship_tenure_years, deal_value_usd) >= 2 AND regr_sxx(customer_relationship_tenure_years, deal_value_usd) * regr_syy(customer_relationship_tenure_years, deal_value_usd) > 0 THEN regr_sxy(customer_relationship_tenure_years, deal_value_usd) / sqrt(regr_sxx(customer_relationship_tenure_years, deal_value_usd) * regr_syy(customer_relationship_tenure_years, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'customer_debt_to_income_ratio' AS col_b, CAST(regr_count(customer_debt_to_income_ratio, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(customer_debt_to_income_ratio, deal_value_usd) >= 2 AND regr_sxx(customer_debt_to_income_ratio, deal_value_usd) * regr_syy(customer_debt_to_income_ratio, deal_value_usd) > 0 THEN regr_sxy(customer_debt_to_income_ratio, deal_value_usd) / sqrt(regr_sxx(customer_debt_to_income_ratio, deal_value_usd) * regr_syy(customer_debt_to_income_ratio, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'sales_rep_experience_years' AS col_b, CAST(regr_count(sales_rep_experience_years, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(sales_rep_experience_years, deal_value_usd) >= 2 AND regr_sxx(sales_rep_experience_years, deal_value_usd) * regr_syy(sales_rep_experience_years, deal_value_usd) > 0 THEN regr_sxy(sales_rep_experience_years, deal_value_usd) / sqrt(regr_sxx(sales_rep_experience_years, deal_value_usd) * regr_syy(sales_rep_experience_years, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'first_contact_response_hrs' AS col_b, CAST(regr_count(first_contact_response_hrs, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(first_contact_response_hrs, deal_value_usd) >= 2 AND regr_sxx(first_contact_response_hrs, deal_value_usd) * regr_syy(first_contact_response_hrs, deal_value_usd) > 0 THEN regr_sxy(first_contact_response_hrs, deal_value_usd) / sqrt(regr_sxx(first_contact_response_hrs, deal_value_usd) * regr_syy(first_contact_response_hrs, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'days_in_pipeline' AS col_b, CAST(regr_count(days_in_pipeline, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(days_in_pipeline, deal_value_usd) >= 2 AND regr_sxx(days_in_pipeline, deal_value_usd) * regr_syy(days_in_pipeline, deal_value_usd) > 0 THEN regr_sxy(days_in_pipeline, deal_value_usd) / sqrt(regr_sxx(days_in_pipeline, deal_value_usd) * regr_syy(days_in_pipeline, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, deal_value_usd) >= 2 AND regr_sxx(num_total_touchpoints, deal_value_usd) * regr_syy(num_total_touchpoints, deal_value_usd) > 0 THEN regr_sxy(num_total_touchpoints, deal_value_usd) / sqrt(regr_sxx(num_total_touchpoints, deal_value_usd) * regr_syy(num_total_touchpoints, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, deal_value_usd) >= 2 AND regr_sxx(follow_up_consistency_score, deal_value_usd) * regr_syy(follow_up_consistency_score, deal_value_usd) > 0 THEN regr_sxy(follow_up_consistency_score, deal_value_usd) / sqrt(regr_sxx(follow_up_consistency_score, deal_value_usd) * regr_syy(follow_up_consistency_score, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'deal_value_usd' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, deal_value_usd) AS BIGINT) AS n, CASE WHEN regr_count(converted, deal_value_usd) >= 2 AND regr_sxx(converted, deal_value_usd) * regr_syy(converted, deal_value_usd) > 0 THEN regr_sxy(converted, deal_value_usd) / sqrt(regr_sxx(converted, deal_value_usd) * regr_syy(converted, deal_value_usd)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'customer_annual_income' AS col_b, CAST(regr_count(customer_annual_income, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(customer_annual_income, customer_age) >= 2 AND regr_sxx(customer_annual_income, customer_age) * regr_syy(customer_annual_income, customer_age) > 0 THEN regr_sxy(customer_annual_income, customer_age) / sqrt(regr_sxx(customer_annual_income, customer_age) * regr_syy(customer_annual_income, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'customer_credit_score' AS col_b, CAST(regr_count(customer_credit_score, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(customer_credit_score, customer_age) >= 2 AND regr_sxx(customer_credit_score, customer_age) * regr_syy(customer_credit_score, customer_age) > 0 THEN regr_sxy(customer_credit_score, customer_age) / sqrt(regr_sxx(customer_credit_score, customer_age) * regr_syy(customer_credit_score, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'customer_existing_products_count' AS col_b, CAST(regr_count(customer_existing_products_count, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(customer_existing_products_count, customer_age) >= 2 AND regr_sxx(customer_existing_products_count, customer_age) * regr_syy(customer_existing_products_count, customer_age) > 0 THEN regr_sxy(customer_existing_products_count, customer_age) / sqrt(regr_sxx(customer_existing_products_count, customer_age) * regr_syy(customer_existing_products_count, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'customer_relationship_tenure_years' AS col_b, CAST(regr_count(customer_relationship_tenure_years, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(customer_relationship_tenure_years, customer_age) >= 2 AND regr_sxx(customer_relationship_tenure_years, customer_age) * regr_syy(customer_relationship_tenure_years, customer_age) > 0 THEN regr_sxy(customer_relationship_tenure_years, customer_age) / sqrt(regr_sxx(customer_relationship_tenure_years, customer_age) * regr_syy(customer_relationship_tenure_years, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'customer_debt_to_income_ratio' AS col_b, CAST(regr_count(customer_debt_to_income_ratio, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(customer_debt_to_income_ratio, customer_age) >= 2 AND regr_sxx(customer_debt_to_income_ratio, customer_age) * regr_syy(customer_debt_to_income_ratio, customer_age) > 0 THEN regr_sxy(customer_debt_to_income_ratio, customer_age) / sqrt(regr_sxx(customer_debt_to_income_ratio, customer_age) * regr_syy(customer_debt_to_income_ratio, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'sales_rep_experience_years' AS col_b, CAST(regr_count(sales_rep_experience_years, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(sales_rep_experience_years, customer_age) >= 2 AND regr_sxx(sales_rep_experience_years, customer_age) * regr_syy(sales_rep_experience_years, customer_age) > 0 THEN regr_sxy(sales_rep_experience_years, customer_age) / sqrt(regr_sxx(sales_rep_experience_years, customer_age) * regr_syy(sales_rep_experience_years, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'first_contact_response_hrs' AS col_b, CAST(regr_count(first_contact_response_hrs, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(first_contact_response_hrs, customer_age) >= 2 AND regr_sxx(first_contact_response_hrs, customer_age) * regr_syy(first_contact_response_hrs, customer_age) > 0 THEN regr_sxy(first_contact_response_hrs, customer_age) / sqrt(regr_sxx(first_contact_response_hrs, customer_age) * regr_syy(first_contact_response_hrs, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'days_in_pipeline' AS col_b, CAST(regr_count(days_in_pipeline, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(days_in_pipeline, customer_age) >= 2 AND regr_sxx(days_in_pipeline, customer_age) * regr_syy(days_in_pipeline, customer_age) > 0 THEN regr_sxy(days_in_pipeline, customer_age) / sqrt(regr_sxx(days_in_pipeline, customer_age) * regr_syy(days_in_pipeline, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, customer_age) >= 2 AND regr_sxx(num_total_touchpoints, customer_age) * regr_syy(num_total_touchpoints, customer_age) > 0 THEN regr_sxy(num_total_touchpoints, customer_age) / sqrt(regr_sxx(num_total_touchpoints, customer_age) * regr_syy(num_total_touchpoints, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, customer_age) >= 2 AND regr_sxx(follow_up_consistency_score, customer_age) * regr_syy(follow_up_consistency_score, customer_age) > 0 THEN regr_sxy(follow_up_consistency_score, customer_age) / sqrt(regr_sxx(follow_up_consistency_score, customer_age) * regr_syy(follow_up_consistency_score, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_age' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, customer_age) AS BIGINT) AS n, CASE WHEN regr_count(converted, customer_age) >= 2 AND regr_sxx(converted, customer_age) * regr_syy(converted, customer_age) > 0 THEN regr_sxy(converted, customer_age) / sqrt(regr_sxx(converted, customer_age) * regr_syy(converted, customer_age)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'customer_credit_score' AS col_b, CAST(regr_count(customer_credit_score, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(customer_credit_score, customer_annual_income) >= 2 AND regr_sxx(customer_credit_score, customer_annual_income) * regr_syy(customer_credit_score, customer_annual_income) > 0 THEN regr_sxy(customer_credit_score, customer_annual_income) / sqrt(regr_sxx(customer_credit_score, customer_annual_income) * regr_syy(customer_credit_score, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'customer_existing_products_count' AS col_b, CAST(regr_count(customer_existing_products_count, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(customer_existing_products_count, customer_annual_income) >= 2 AND regr_sxx(customer_existing_products_count, customer_annual_income) * regr_syy(customer_existing_products_count, customer_annual_income) > 0 THEN regr_sxy(customer_existing_products_count, customer_annual_income) / sqrt(regr_sxx(customer_existing_products_count, customer_annual_income) * regr_syy(customer_existing_products_count, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'customer_relationship_tenure_years' AS col_b, CAST(regr_count(customer_relationship_tenure_years, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(customer_relationship_tenure_years, customer_annual_income) >= 2 AND regr_sxx(customer_relationship_tenure_years, customer_annual_income) * regr_syy(customer_relationship_tenure_years, customer_annual_income) > 0 THEN regr_sxy(customer_relationship_tenure_years, customer_annual_income) / sqrt(regr_sxx(customer_relationship_tenure_years, customer_annual_income) * regr_syy(customer_relationship_tenure_years, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'customer_debt_to_income_ratio' AS col_b, CAST(regr_count(customer_debt_to_income_ratio, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(customer_debt_to_income_ratio, customer_annual_income) >= 2 AND regr_sxx(customer_debt_to_income_ratio, customer_annual_income) * regr_syy(customer_debt_to_income_ratio, customer_annual_income) > 0 THEN regr_sxy(customer_debt_to_income_ratio, customer_annual_income) / sqrt(regr_sxx(customer_debt_to_income_ratio, customer_annual_income) * regr_syy(customer_debt_to_income_ratio, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'sales_rep_experience_years' AS col_b, CAST(regr_count(sales_rep_experience_years, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(sales_rep_experience_years, customer_annual_income) >= 2 AND regr_sxx(sales_rep_experience_years, customer_annual_income) * regr_syy(sales_rep_experience_years, customer_annual_income) > 0 THEN regr_sxy(sales_rep_experience_years, customer_annual_income) / sqrt(regr_sxx(sales_rep_experience_years, customer_annual_income) * regr_syy(sales_rep_experience_years, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'first_contact_response_hrs' AS col_b, CAST(regr_count(first_contact_response_hrs, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(first_contact_response_hrs, customer_annual_income) >= 2 AND regr_sxx(first_contact_response_hrs, customer_annual_income) * regr_syy(first_contact_response_hrs, customer_annual_income) > 0 THEN regr_sxy(first_contact_response_hrs, customer_annual_income) / sqrt(regr_sxx(first_contact_response_hrs, customer_annual_income) * regr_syy(first_contact_response_hrs, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'days_in_pipeline' AS col_b, CAST(regr_count(days_in_pipeline, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(days_in_pipeline, customer_annual_income) >= 2 AND regr_sxx(days_in_pipeline, customer_annual_income) * regr_syy(days_in_pipeline, customer_annual_income) > 0 THEN regr_sxy(days_in_pipeline, customer_annual_income) / sqrt(regr_sxx(days_in_pipeline, customer_annual_income) * regr_syy(days_in_pipeline, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, customer_annual_income) >= 2 AND regr_sxx(num_total_touchpoints, customer_annual_income) * regr_syy(num_total_touchpoints, customer_annual_income) > 0 THEN regr_sxy(num_total_touchpoints, customer_annual_income) / sqrt(regr_sxx(num_total_touchpoints, customer_annual_income) * regr_syy(num_total_touchpoints, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, customer_annual_income) >= 2 AND regr_sxx(follow_up_consistency_score, customer_annual_income) * regr_syy(follow_up_consistency_score, customer_annual_income) > 0 THEN regr_sxy(follow_up_consistency_score, customer_annual_income) / sqrt(regr_sxx(follow_up_consistency_score, customer_annual_income) * regr_syy(follow_up_consistency_score, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_annual_income' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, customer_annual_income) AS BIGINT) AS n, CASE WHEN regr_count(converted, customer_annual_income) >= 2 AND regr_sxx(converted, customer_annual_income) * regr_syy(converted, customer_annual_income) > 0 THEN regr_sxy(converted, customer_annual_income) / sqrt(regr_sxx(converted, customer_annual_income) * regr_syy(converted, customer_annual_income)) END AS r FROM x
UNION ALL SELECT 'customer_credit_score' AS col_a, 'customer_existing_products_count' AS col_b, CAST(regr_count(customer_existing_products_count, customer_credit_score) AS BIGINT) AS n, CASE WHEN regr_count(customer_existing_products_count, customer_credit_score) >= 2 AND regr_sxx(customer_existing_products_count, customer_credit_score) * regr_syy(customer_existing_products_count, customer_credit_score) > 0 THEN regr_sxy(customer_existing_products_count, customer_credit_score) / sqrt(regr_sxx(customer_existing_products_count, customer_credit_score) * regr_syy(customer_existing_products_count, customer_credit_score)) END AS r FROM x
UNION ALL SELECT 'customer_credit_score' AS col_a, 'customer_relationship_tenure_years' AS col_b, CAST(regr_count(customer_relationship_tenure_years, customer_credit_score) AS BIGINT) AS n, CASE WHEN regr_count(customer_relationship_tenure_years, customer_credit_score) >= 2 AND regr_sxx(customer_relationship_tenure_years, customer_credit_score) * regr_syy(customer_relationship_tenure_years, customer_credit_score) > 0 THEN regr_sxy(customer_relationship_tenure_years, customer_credit_score) / sqrt(regr_sxx(customer_relationship_tenure_years, customer_credit_score) * regr_syy(customer_relationship_tenure_years, customer_credit_score)) END AS r FROM x
UNION ALL SELECT 'customer_credit_score' AS col_a, 'customer_debt_to_income_ratio' AS col_b, CAST(regr_count(customer_debt_to_income_ratio, customer_credit_score) AS BIGINT) AS n, CASE WHEN regr_count(customer_debt_to_income_ratio, customer_credit_score) >= 2 AND regr_sxx(customer_debt_to_income_ratio, customer_credit_score) * regr_syy(customer_debt_to_income_ratio, customer_credit_score) > 0 THEN regr_sxy(customer_debt_to_income_ratio, customer_credit_score) / sqrt(regr_sxx(customer_debt_to_income_ratio, customer_credit_score) * regr_syy(customer_debt_to_income_ratio, customer_credit_score)) END AS r FROM x
UNION ALL SELECT 'customer_credit_score' AS col_a, 'sales_rep_experience_years' AS col_b, CAST(regr_count(sales_rep_experience_years, customer_credit_score) AS BIGINT) AS n, CASE WHEN regr_count(sales_rep_experience_years, customer_credit_score) >= 2 AND regr_sxx(sales_rep_experience_years, customer_credit_score) * regr_syy(sales_rep_experience_years, customer_credit_score) > 0 THEN regr_sxy(sales_rep_experience_years, customer_credit_score) / sqrt(regr_sxx(sales_rep_experience_years, customer_credit_score) * regr_syy(sales_rep_experience_years, customer_credit_score)) END AS r FROM x
UNION ALL SELECT 'customer_credit_score' AS col_a, 'first_contact_response_hrs' AS col_b, CAST(regr_count(first_contact_response_hrs, customer_credit_score) AS BIGINT) AS n, CASE WHEN regr_count(first_contact_response_hrs, customer_credit_score) >= 2 AND regr_sxx(first_contact_response_hrs, customer_credit_score) * regr_syy(first_contact_response_hrs, customer_credit_score) > 0 THEN regr_sxy(first_contact_response_hrs, customer_credit_score) / sqrt(regr_sxx(first_contact_response_hrs, customer_credit_score) * regr_syy(first_contact_response_hrs, customer_credit_score)) END AS r FROM x
UNION ALL SELECT 'customer_credit_score' AS col_a, 'days_in_pipeline' AS col_b, CAST(regr_count(days_in_pipeline, customer_credit_score) AS BIGINT) AS n, CASE WHEN regr_count(days_in_pipeline, customer_credit_score) >= 2 AND regr_sxx(days_in_pipeline, customer_credit_score) * regr_syy(days_in_pipeline, customer_credit_score) > 0 THEN regr_sxy(days_in_pipeline, customer_credit_score) / sqrt(regr_sxx(days_in_pipeline, customer_credit_score) * regr_syy(days_in_pipeline, customer_credit_score)) END AS r FROM x
UNION ALL SELECT 'customer_credit_score' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, customer_credit_score) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, customer_credit_score) >= 2 AND regr_sxx(num_total_touchpoints, customer_credit_score) * regr_syy(num_total_touchpoints, customer_credit_score) > 0 THEN regr_sxy(num_total_touchpoints, customer_credit_score) / sqrt(regr_sxx(num_total_touchpoints, customer_credit_score) * regr_syy(num_total_touchpoints, customer_credit_score)) END AS r FROM x
UNION ALL SELECT 'customer_credit_score' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, customer_credit_score) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, customer_credit_score) >= 2 AND regr_sxx(follow_up_consistency_score, customer_credit_score) * regr_syy(follow_up_consistency_score, customer_credit_score) > 0 THEN regr_sxy(follow_up_consistency_score, customer_credit_score) / sqrt(regr_sxx(follow_up_consistency_score, customer_credit_score) * regr_syy(follow_up_consistency_score, customer_credit_score)) END AS r FROM x
UNION ALL SELECT 'customer_credit_score' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, customer_credit_score) AS BIGINT) AS n, CASE WHEN regr_count(converted, customer_credit_score) >= 2 AND regr_sxx(converted, customer_credit_score) * regr_syy(converted, customer_credit_score) > 0 THEN regr_sxy(converted, customer_credit_score) / sqrt(regr_sxx(converted, customer_credit_score) * regr_syy(converted, customer_credit_score)) END AS r FROM x
UNION ALL SELECT 'customer_existing_products_count' AS col_a, 'customer_relationship_tenure_years' AS col_b, CAST(regr_count(customer_relationship_tenure_years, customer_existing_products_count) AS BIGINT) AS n, CASE WHEN regr_count(customer_relationship_tenure_years, customer_existing_products_count) >= 2 AND regr_sxx(customer_relationship_tenure_years, customer_existing_products_count) * regr_syy(customer_relationship_tenure_years, customer_existing_products_count) > 0 THEN regr_sxy(customer_relationship_tenure_years, customer_existing_products_count) / sqrt(regr_sxx(customer_relationship_tenure_years, customer_existing_products_count) * regr_syy(customer_relationship_tenure_years, customer_existing_products_count)) END AS r FROM x
UNION ALL SELECT 'customer_existing_products_count' AS col_a, 'customer_debt_to_income_ratio' AS col_b, CAST(regr_count(customer_debt_to_income_ratio, customer_existing_products_count) AS BIGINT) AS n, CASE WHEN regr_count(customer_debt_to_income_ratio, customer_existing_products_count) >= 2 AND regr_sxx(customer_debt_to_income_ratio, customer_existing_products_count) * regr_syy(customer_debt_to_income_ratio, customer_existing_products_count) > 0 THEN regr_sxy(customer_debt_to_income_ratio, customer_existing_products_count) / sqrt(regr_sxx(customer_debt_to_income_ratio, customer_existing_products_count) * regr_syy(customer_debt_to_income_ratio, customer_existing_products_count)) END AS r FROM x
UNION ALL SELECT 'customer_existing_products_count' AS col_a, 'sales_rep_experience_years' AS col_b, CAST(regr_count(sales_rep_experience_years, customer_existing_products_count) AS BIGINT) AS n, CASE WHEN regr_count(sales_rep_experience_years, customer_existing_products_count) >= 2 AND regr_sxx(sales_rep_experience_years, customer_existing_products_count) * regr_syy(sales_rep_experience_years, customer_existing_products_count) > 0 THEN regr_sxy(sales_rep_experience_years, customer_existing_products_count) / sqrt(regr_sxx(sales_rep_experience_years, customer_existing_products_count) * regr_syy(sales_rep_experience_years, customer_existing_products_count)) END AS r FROM x
UNION ALL SELECT 'customer_existing_products_count' AS col_a, 'first_contact_response_hrs' AS col_b, CAST(regr_count(first_contact_response_hrs, customer_existing_products_count) AS BIGINT) AS n, CASE WHEN regr_count(first_contact_response_hrs, customer_existing_products_count) >= 2 AND regr_sxx(first_contact_response_hrs, customer_existing_products_count) * regr_syy(first_contact_response_hrs, customer_existing_products_count) > 0 THEN regr_sxy(first_contact_response_hrs, customer_existing_products_count) / sqrt(regr_sxx(first_contact_response_hrs, customer_existing_products_count) * regr_syy(first_contact_response_hrs, customer_existing_products_count)) END AS r FROM x
UNION ALL SELECT 'customer_existing_products_count' AS col_a, 'days_in_pipeline' AS col_b, CAST(regr_count(days_in_pipeline, customer_existing_products_count) AS BIGINT) AS n, CASE WHEN regr_count(days_in_pipeline, customer_existing_products_count) >= 2 AND regr_sxx(days_in_pipeline, customer_existing_products_count) * regr_syy(days_in_pipeline, customer_existing_products_count) > 0 THEN regr_sxy(days_in_pipeline, customer_existing_products_count) / sqrt(regr_sxx(days_in_pipeline, customer_existing_products_count) * regr_syy(days_in_pipeline, customer_existing_products_count)) END AS r FROM x
UNION ALL SELECT 'customer_existing_products_count' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, customer_existing_products_count) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, customer_existing_products_count) >= 2 AND regr_sxx(num_total_touchpoints, customer_existing_products_count) * regr_syy(num_total_touchpoints, customer_existing_products_count) > 0 THEN regr_sxy(num_total_touchpoints, customer_existing_products_count) / sqrt(regr_sxx(num_total_touchpoints, customer_existing_products_count) * regr_syy(num_total_touchpoints, customer_existing_products_count)) END AS r FROM x
UNION ALL SELECT 'customer_existing_products_count' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, customer_existing_products_count) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, customer_existing_products_count) >= 2 AND regr_sxx(follow_up_consistency_score, customer_existing_products_count) * regr_syy(follow_up_consistency_score, customer_existing_products_count) > 0 THEN regr_sxy(follow_up_consistency_score, customer_existing_products_count) / sqrt(regr_sxx(follow_up_consistency_score, customer_existing_products_count) * regr_syy(follow_up_consistency_score, customer_existing_products_count)) END AS r FROM x
UNION ALL SELECT 'customer_existing_products_count' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, customer_existing_products_count) AS BIGINT) AS n, CASE WHEN regr_count(converted, customer_existing_products_count) >= 2 AND regr_sxx(converted, customer_existing_products_count) * regr_syy(converted, customer_existing_products_count) > 0 THEN regr_sxy(converted, customer_existing_products_count) / sqrt(regr_sxx(converted, customer_existing_products_count) * regr_syy(converted, customer_existing_products_count)) END AS r FROM x
UNION ALL SELECT 'customer_relationship_tenure_years' AS col_a, 'customer_debt_to_income_ratio' AS col_b, CAST(regr_count(customer_debt_to_income_ratio, customer_relationship_tenure_years) AS BIGINT) AS n, CASE WHEN regr_count(customer_debt_to_income_ratio, customer_relationship_tenure_years) >= 2 AND regr_sxx(customer_debt_to_income_ratio, customer_relationship_tenure_years) * regr_syy(customer_debt_to_income_ratio, customer_relationship_tenure_years) > 0 THEN regr_sxy(customer_debt_to_income_ratio, customer_relationship_tenure_years) / sqrt(regr_sxx(customer_debt_to_income_ratio, customer_relationship_tenure_years) * regr_syy(customer_debt_to_income_ratio, customer_relationship_tenure_years)) END AS r FROM x
UNION ALL SELECT 'customer_relationship_tenure_years' AS col_a, 'sales_rep_experience_years' AS col_b, CAST(regr_count(sales_rep_experience_years, customer_relationship_tenure_years) AS BIGINT) AS n, CASE WHEN regr_count(sales_rep_experience_years, customer_relationship_tenure_years) >= 2 AND regr_sxx(sales_rep_experience_years, customer_relationship_tenure_years) * regr_syy(sales_rep_experience_years, customer_relationship_tenure_years) > 0 THEN regr_sxy(sales_rep_experience_years, customer_relationship_tenure_years) / sqrt(regr_sxx(sales_rep_experience_years, customer_relationship_tenure_years) * regr_syy(sales_rep_experience_years, customer_relationship_tenure_years)) END AS r FROM x
UNION ALL SELECT 'customer_relationship_tenure_years' AS col_a, 'first_contact_response_hrs' AS col_b, CAST(regr_count(first_contact_response_hrs, customer_relationship_tenure_years) AS BIGINT) AS n, CASE WHEN regr_count(first_contact_response_hrs, customer_relationship_tenure_years) >= 2 AND regr_sxx(first_contact_response_hrs, customer_relationship_tenure_years) * regr_syy(first_contact_response_hrs, customer_relationship_tenure_years) > 0 THEN regr_sxy(first_contact_response_hrs, customer_relationship_tenure_years) / sqrt(regr_sxx(first_contact_response_hrs, customer_relationship_tenure_years) * regr_syy(first_contact_response_hrs, customer_relationship_tenure_years)) END AS r FROM x
UNION ALL SELECT 'customer_relationship_tenure_years' AS col_a, 'days_in_pipeline' AS col_b, CAST(regr_count(days_in_pipeline, customer_relationship_tenure_years) AS BIGINT) AS n, CASE WHEN regr_count(days_in_pipeline, customer_relationship_tenure_years) >= 2 AND regr_sxx(days_in_pipeline, customer_relationship_tenure_years) * regr_syy(days_in_pipeline, customer_relationship_tenure_years) > 0 THEN regr_sxy(days_in_pipeline, customer_relationship_tenure_years) / sqrt(regr_sxx(days_in_pipeline, customer_relationship_tenure_years) * regr_syy(days_in_pipeline, customer_relationship_tenure_years)) END AS r FROM x
UNION ALL SELECT 'customer_relationship_tenure_years' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, customer_relationship_tenure_years) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, customer_relationship_tenure_years) >= 2 AND regr_sxx(num_total_touchpoints, customer_relationship_tenure_years) * regr_syy(num_total_touchpoints, customer_relationship_tenure_years) > 0 THEN regr_sxy(num_total_touchpoints, customer_relationship_tenure_years) / sqrt(regr_sxx(num_total_touchpoints, customer_relationship_tenure_years) * regr_syy(num_total_touchpoints, customer_relationship_tenure_years)) END AS r FROM x
UNION ALL SELECT 'customer_relationship_tenure_years' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, customer_relationship_tenure_years) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, customer_relationship_tenure_years) >= 2 AND regr_sxx(follow_up_consistency_score, customer_relationship_tenure_years) * regr_syy(follow_up_consistency_score, customer_relationship_tenure_years) > 0 THEN regr_sxy(follow_up_consistency_score, customer_relationship_tenure_years) / sqrt(regr_sxx(follow_up_consistency_score, customer_relationship_tenure_years) * regr_syy(follow_up_consistency_score, customer_relationship_tenure_years)) END AS r FROM x
UNION ALL SELECT 'customer_relationship_tenure_years' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, customer_relationship_tenure_years) AS BIGINT) AS n, CASE WHEN regr_count(converted, customer_relationship_tenure_years) >= 2 AND regr_sxx(converted, customer_relationship_tenure_years) * regr_syy(converted, customer_relationship_tenure_years) > 0 THEN regr_sxy(converted, customer_relationship_tenure_years) / sqrt(regr_sxx(converted, customer_relationship_tenure_years) * regr_syy(converted, customer_relationship_tenure_years)) END AS r FROM x
UNION ALL SELECT 'customer_debt_to_income_ratio' AS col_a, 'sales_rep_experience_years' AS col_b, CAST(regr_count(sales_rep_experience_years, customer_debt_to_income_ratio) AS BIGINT) AS n, CASE WHEN regr_count(sales_rep_experience_years, customer_debt_to_income_ratio) >= 2 AND regr_sxx(sales_rep_experience_years, customer_debt_to_income_ratio) * regr_syy(sales_rep_experience_years, customer_debt_to_income_ratio) > 0 THEN regr_sxy(sales_rep_experience_years, customer_debt_to_income_ratio) / sqrt(regr_sxx(sales_rep_experience_years, customer_debt_to_income_ratio) * regr_syy(sales_rep_experience_years, customer_debt_to_income_ratio)) END AS r FROM x
UNION ALL SELECT 'customer_debt_to_income_ratio' AS col_a, 'first_contact_response_hrs' AS col_b, CAST(regr_count(first_contact_response_hrs, customer_debt_to_income_ratio) AS BIGINT) AS n, CASE WHEN regr_count(first_contact_response_hrs, customer_debt_to_income_ratio) >= 2 AND regr_sxx(first_contact_response_hrs, customer_debt_to_income_ratio) * regr_syy(first_contact_response_hrs, customer_debt_to_income_ratio) > 0 THEN regr_sxy(first_contact_response_hrs, customer_debt_to_income_ratio) / sqrt(regr_sxx(first_contact_response_hrs, customer_debt_to_income_ratio) * regr_syy(first_contact_response_hrs, customer_debt_to_income_ratio)) END AS r FROM x
UNION ALL SELECT 'customer_debt_to_income_ratio' AS col_a, 'days_in_pipeline' AS col_b, CAST(regr_count(days_in_pipeline, customer_debt_to_income_ratio) AS BIGINT) AS n, CASE WHEN regr_count(days_in_pipeline, customer_debt_to_income_ratio) >= 2 AND regr_sxx(days_in_pipeline, customer_debt_to_income_ratio) * regr_syy(days_in_pipeline, customer_debt_to_income_ratio) > 0 THEN regr_sxy(days_in_pipeline, customer_debt_to_income_ratio) / sqrt(regr_sxx(days_in_pipeline, customer_debt_to_income_ratio) * regr_syy(days_in_pipeline, customer_debt_to_income_ratio)) END AS r FROM x
UNION ALL SELECT 'customer_debt_to_income_ratio' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, customer_debt_to_income_ratio) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, customer_debt_to_income_ratio) >= 2 AND regr_sxx(num_total_touchpoints, customer_debt_to_income_ratio) * regr_syy(num_total_touchpoints, customer_debt_to_income_ratio) > 0 THEN regr_sxy(num_total_touchpoints, customer_debt_to_income_ratio) / sqrt(regr_sxx(num_total_touchpoints, customer_debt_to_income_ratio) * regr_syy(num_total_touchpoints, customer_debt_to_income_ratio)) END AS r FROM x
UNION ALL SELECT 'customer_debt_to_income_ratio' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, customer_debt_to_income_ratio) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, customer_debt_to_income_ratio) >= 2 AND regr_sxx(follow_up_consistency_score, customer_debt_to_income_ratio) * regr_syy(follow_up_consistency_score, customer_debt_to_income_ratio) > 0 THEN regr_sxy(follow_up_consistency_score, customer_debt_to_income_ratio) / sqrt(regr_sxx(follow_up_consistency_score, customer_debt_to_income_ratio) * regr_syy(follow_up_consistency_score, customer_debt_to_income_ratio)) END AS r FROM x
UNION ALL SELECT 'customer_debt_to_income_ratio' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, customer_debt_to_income_ratio) AS BIGINT) AS n, CASE WHEN regr_count(converted, customer_debt_to_income_ratio) >= 2 AND regr_sxx(converted, customer_debt_to_income_ratio) * regr_syy(converted, customer_debt_to_income_ratio) > 0 THEN regr_sxy(converted, customer_debt_to_income_ratio) / sqrt(regr_sxx(converted, customer_debt_to_income_ratio) * regr_syy(converted, customer_debt_to_income_ratio)) END AS r FROM x
UNION ALL SELECT 'sales_rep_experience_years' AS col_a, 'first_contact_response_hrs' AS col_b, CAST(regr_count(first_contact_response_hrs, sales_rep_experience_years) AS BIGINT) AS n, CASE WHEN regr_count(first_contact_response_hrs, sales_rep_experience_years) >= 2 AND regr_sxx(first_contact_response_hrs, sales_rep_experience_years) * regr_syy(first_contact_response_hrs, sales_rep_experience_years) > 0 THEN regr_sxy(first_contact_response_hrs, sales_rep_experience_years) / sqrt(regr_sxx(first_contact_response_hrs, sales_rep_experience_years) * regr_syy(first_contact_response_hrs, sales_rep_experience_years)) END AS r FROM x
UNION ALL SELECT 'sales_rep_experience_years' AS col_a, 'days_in_pipeline' AS col_b, CAST(regr_count(days_in_pipeline, sales_rep_experience_years) AS BIGINT) AS n, CASE WHEN regr_count(days_in_pipeline, sales_rep_experience_years) >= 2 AND regr_sxx(days_in_pipeline, sales_rep_experience_years) * regr_syy(days_in_pipeline, sales_rep_experience_years) > 0 THEN regr_sxy(days_in_pipeline, sales_rep_experience_years) / sqrt(regr_sxx(days_in_pipeline, sales_rep_experience_years) * regr_syy(days_in_pipeline, sales_rep_experience_years)) END AS r FROM x
UNION ALL SELECT 'sales_rep_experience_years' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, sales_rep_experience_years) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, sales_rep_experience_years) >= 2 AND regr_sxx(num_total_touchpoints, sales_rep_experience_years) * regr_syy(num_total_touchpoints, sales_rep_experience_years) > 0 THEN regr_sxy(num_total_touchpoints, sales_rep_experience_years) / sqrt(regr_sxx(num_total_touchpoints, sales_rep_experience_years) * regr_syy(num_total_touchpoints, sales_rep_experience_years)) END AS r FROM x
UNION ALL SELECT 'sales_rep_experience_years' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, sales_rep_experience_years) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, sales_rep_experience_years) >= 2 AND regr_sxx(follow_up_consistency_score, sales_rep_experience_years) * regr_syy(follow_up_consistency_score, sales_rep_experience_years) > 0 THEN regr_sxy(follow_up_consistency_score, sales_rep_experience_years) / sqrt(regr_sxx(follow_up_consistency_score, sales_rep_experience_years) * regr_syy(follow_up_consistency_score, sales_rep_experience_years)) END AS r FROM x
UNION ALL SELECT 'sales_rep_experience_years' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, sales_rep_experience_years) AS BIGINT) AS n, CASE WHEN regr_count(converted, sales_rep_experience_years) >= 2 AND regr_sxx(converted, sales_rep_experience_years) * regr_syy(converted, sales_rep_experience_years) > 0 THEN regr_sxy(converted, sales_rep_experience_years) / sqrt(regr_sxx(converted, sales_rep_experience_years) * regr_syy(converted, sales_rep_experience_years)) END AS r FROM x
UNION ALL SELECT 'first_contact_response_hrs' AS col_a, 'days_in_pipeline' AS col_b, CAST(regr_count(days_in_pipeline, first_contact_response_hrs) AS BIGINT) AS n, CASE WHEN regr_count(days_in_pipeline, first_contact_response_hrs) >= 2 AND regr_sxx(days_in_pipeline, first_contact_response_hrs) * regr_syy(days_in_pipeline, first_contact_response_hrs) > 0 THEN regr_sxy(days_in_pipeline, first_contact_response_hrs) / sqrt(regr_sxx(days_in_pipeline, first_contact_response_hrs) * regr_syy(days_in_pipeline, first_contact_response_hrs)) END AS r FROM x
UNION ALL SELECT 'first_contact_response_hrs' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, first_contact_response_hrs) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, first_contact_response_hrs) >= 2 AND regr_sxx(num_total_touchpoints, first_contact_response_hrs) * regr_syy(num_total_touchpoints, first_contact_response_hrs) > 0 THEN regr_sxy(num_total_touchpoints, first_contact_response_hrs) / sqrt(regr_sxx(num_total_touchpoints, first_contact_response_hrs) * regr_syy(num_total_touchpoints, first_contact_response_hrs)) END AS r FROM x
UNION ALL SELECT 'first_contact_response_hrs' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, first_contact_response_hrs) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, first_contact_response_hrs) >= 2 AND regr_sxx(follow_up_consistency_score, first_contact_response_hrs) * regr_syy(follow_up_consistency_score, first_contact_response_hrs) > 0 THEN regr_sxy(follow_up_consistency_score, first_contact_response_hrs) / sqrt(regr_sxx(follow_up_consistency_score, first_contact_response_hrs) * regr_syy(follow_up_consistency_score, first_contact_response_hrs)) END AS r FROM x
UNION ALL SELECT 'first_contact_response_hrs' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, first_contact_response_hrs) AS BIGINT) AS n, CASE WHEN regr_count(converted, first_contact_response_hrs) >= 2 AND regr_sxx(converted, first_contact_response_hrs) * regr_syy(converted, first_contact_response_hrs) > 0 THEN regr_sxy(converted, first_contact_response_hrs) / sqrt(regr_sxx(converted, first_contact_response_hrs) * regr_syy(converted, first_contact_response_hrs)) END AS r FROM x
UNION ALL SELECT 'days_in_pipeline' AS col_a, 'num_total_touchpoints' AS col_b, CAST(regr_count(num_total_touchpoints, days_in_pipeline) AS BIGINT) AS n, CASE WHEN regr_count(num_total_touchpoints, days_in_pipeline) >= 2 AND regr_sxx(num_total_touchpoints, days_in_pipeline) * regr_syy(num_total_touchpoints, days_in_pipeline) > 0 THEN regr_sxy(num_total_touchpoints, days_in_pipeline) / sqrt(regr_sxx(num_total_touchpoints, days_in_pipeline) * regr_syy(num_total_touchpoints, days_in_pipeline)) END AS r FROM x
UNION ALL SELECT 'days_in_pipeline' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, days_in_pipeline) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, days_in_pipeline) >= 2 AND regr_sxx(follow_up_consistency_score, days_in_pipeline) * regr_syy(follow_up_consistency_score, days_in_pipeline) > 0 THEN regr_sxy(follow_up_consistency_score, days_in_pipeline) / sqrt(regr_sxx(follow_up_consistency_score, days_in_pipeline) * regr_syy(follow_up_consistency_score, days_in_pipeline)) END AS r FROM x
UNION ALL SELECT 'days_in_pipeline' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, days_in_pipeline) AS BIGINT) AS n, CASE WHEN regr_count(converted, days_in_pipeline) >= 2 AND regr_sxx(converted, days_in_pipeline) * regr_syy(converted, days_in_pipeline) > 0 THEN regr_sxy(converted, days_in_pipeline) / sqrt(regr_sxx(converted, days_in_pipeline) * regr_syy(converted, days_in_pipeline)) END AS r FROM x
UNION ALL SELECT 'num_total_touchpoints' AS col_a, 'follow_up_consistency_score' AS col_b, CAST(regr_count(follow_up_consistency_score, num_total_touchpoints) AS BIGINT) AS n, CASE WHEN regr_count(follow_up_consistency_score, num_total_touchpoints) >= 2 AND regr_sxx(follow_up_consistency_score, num_total_touchpoints) * regr_syy(follow_up_consistency_score, num_total_touchpoints) > 0 THEN regr_sxy(follow_up_consistency_score, num_total_touchpoints) / sqrt(regr_sxx(follow_up_consistency_score, num_total_touchpoints) * regr_syy(follow_up_consistency_score, num_total_touchpoints)) END AS r FROM x
UNION ALL SELECT 'num_total_touchpoints' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, num_total_touchpoints) AS BIGINT) AS n, CASE WHEN regr_count(converted, num_total_touchpoints) >= 2 AND regr_sxx(converted, num_total_touchpoints) * regr_syy(converted, num_total_touchpoints) > 0 THEN regr_sxy(converted, num_total_touchpoints) / sqrt(regr_sxx(converted, num_total_touchpoints) * regr_syy(converted, num_total_touchpoints)) END AS r FROM x
UNION ALL SELECT 'follow_up_consistency_score' AS col_a, 'converted' AS col_b, CAST(regr_count(converted, follow_up_consistency_score) AS BIGINT) AS n, CASE WHEN regr_count(converted, follow_up_consistency_score) >= 2 AND regr_sxx(converted, follow_up_consistency_score) * regr_syy(converted, follow_up_consistency_score) > 0 THEN regr_sxy(converted, follow_up_consistency_score) / sqrt(regr_sxx(converted, follow_up_consistency_score) * regr_syy(converted, follow_up_consistency_score)) END AS r FROM x
