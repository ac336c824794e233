-- Conversion rate and lift of every value of every categorical column.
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
), g AS (
  SELECT column_name, value, count(*) AS leads, count(*) FILTER (WHERE converted = 1) AS conversions,
         count(converted) AS labelled, sum(converted) AS pos
  FROM long GROUP BY column_name, value
), o AS (SELECT column_name, sum(pos) / sum(labelled) AS overall FROM g GROUP BY column_name)
SELECT g.column_name, value, leads, conversions, conversions / leads * 100 AS conversion_rate_pct,
       CASE WHEN overall <> 0 THEN (conversions / leads) / overall END AS lift
FROM g JOIN o USING (column_name) WHERE value IS NOT NULL
