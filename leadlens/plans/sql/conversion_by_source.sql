-- Lead count and conversion rate per lead source, best first.
WITH g AS (
  SELECT lead_source, count(converted) AS leads, avg(converted) AS rate, sum(converted) AS pos
  FROM leads GROUP BY lead_source
), o AS (SELECT sum(pos) / sum(leads) AS overall FROM g)
SELECT lead_source, leads, rate * 100 AS conversion_rate_pct, o.overall * 100 AS overall_rate_pct,
       CAST(row_number() OVER (ORDER BY rate * 100 DESC, lead_source ASC) AS INTEGER) AS rank
FROM g, o WHERE lead_source IS NOT NULL
