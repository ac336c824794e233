-- 0/1 indicators of every category seen in leads, columns in table order, values sorted.
WITH dom AS (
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
  FROM leads
)
SELECT lead_id, CAST(
    list_transform(coalesce(d0, []), lambda v: CASE WHEN lead_source = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d1, []), lambda v: CASE WHEN product_category = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d2, []), lambda v: CASE WHEN product_sub_category = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d3, []), lambda v: CASE WHEN customer_type = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d4, []), lambda v: CASE WHEN customer_gender = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d5, []), lambda v: CASE WHEN customer_employment_type = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d6, []), lambda v: CASE WHEN customer_state = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d7, []), lambda v: CASE WHEN customer_city_tier = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d8, []), lambda v: CASE WHEN sales_rep_region = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d9, []), lambda v: CASE WHEN sales_rep_tier = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d10, []), lambda v: CASE WHEN last_stage_reached = v THEN 1 ELSE 0 END)
    || list_transform(coalesce(d11, []), lambda v: CASE WHEN sentiment_last_interaction = v THEN 1 ELSE 0 END)
  AS INTEGER[]) AS indicators
FROM leads, dom
