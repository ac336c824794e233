-- Distinct non-null values of every categorical column with their row counts.
WITH long AS (
  SELECT 'lead_source' AS column_name, lead_source AS value, converted FROM leads
  UNION ALL SELECT 'product_category' AS column_name, product_category AS value, converted FROM leads
  UNION ALL SELECT 'product_sub_category' AS column_name, product_sub_category AS value, converted FROM leads
  UNION ALL SELECT 'customer_type' AS column_name, customer_type AS value, converted FROM leads
  UNION ALL SELECT 'customer_gender' AS column_name, customer_gender AS value, converted FROM leads
  UNION ALL SELECT 'customer_employment_type' AS column_name, customer_employment_type AS value, converted FROM leads
  UNION ALL SELECT 'customer_state' AS column_name, customer_state AS value, converted FROM leads
  UNION ALL SELECT 'customer_city_tier' AS column_name, customer_city_tier AS value, converted FROM leads
  UNION ALL SELECT 'sales_rep_region' AS column_name, sales_rep_region AS value, converted FROM leads
  UNION ALL SELECT 'sales_rep_tier' AS column_name, sales_rep_tier AS value, converted FROM leads
  UNION ALL SELECT 'last_stage_reached' AS column_name, last_stage_reached AS value, converted FROM leads
  UNION ALL SELECT 'sentiment_last_interaction' AS column_name, sentiment_last_interaction AS value, converted FROM leads
)
SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value
