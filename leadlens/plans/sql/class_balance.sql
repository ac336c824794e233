-- Rows and share per outcome class with the overall conversion rate.
SELECT converted, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       sum(sum(converted)) OVER () / sum(count(*)) OVER () AS overall_rate
FROM leads GROUP BY converted
