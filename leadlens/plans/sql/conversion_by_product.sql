-- Lead count and conversion rate per product category, best first.
WITH g AS (
  SELECT product_category, count(converted) AS leads, avg(converted) AS rate, sum(converted) AS pos
  FROM leads GROUP BY product_category
), o AS (SELECT sum(pos) / sum(leads) AS overall FROM g)
SELECT product_category, leads, rate * 100 AS conversion_rate_pct, round(rate, 3) AS report_rate,
       o.overall * 100 AS overall_rate_pct,
       CAST(row_number() OVER (ORDER BY rate * 100 DESC, product_category ASC) AS INTEGER) AS rank
FROM g, o WHERE product_category IS NOT NULL
