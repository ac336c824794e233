-- Quartiles, 1.5 IQR whiskers and outlier counts per feature and outcome.
WITH long AS (
  SELECT 'customer_credit_score' AS feature, converted, CAST(customer_credit_score AS DOUBLE) AS value FROM leads
  UNION ALL SELECT 'customer_annual_income' AS feature, converted, CASE WHEN isnan(customer_annual_income) THEN NULL ELSE customer_annual_income END AS value FROM leads
  UNION ALL SELECT 'customer_relationship_tenure_years' AS feature, converted, CASE WHEN isnan(customer_relationship_tenure_years) THEN NULL ELSE customer_relationship_tenure_years END AS value FROM leads
  UNION ALL SELECT 'first_contact_response_hrs' AS feature, converted, CASE WHEN isnan(first_contact_response_hrs) THEN NULL ELSE first_contact_response_hrs END AS value FROM leads
), q AS (
  SELECT feature, converted, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long WHERE value IS NOT NULL GROUP BY feature, converted
)
SELECT q.feature, q.converted, n, q1, median, q3, q3 - q1 AS iqr,
       min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS lower_whisker,
       max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN long l ON l.feature = q.feature AND l.converted IS NOT DISTINCT FROM q.converted AND l.value IS NOT NULL
GROUP BY q.feature, q.converted, n, q1, median, q3
