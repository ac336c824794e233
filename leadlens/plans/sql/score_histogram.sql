-- Fifty equal-width score bins over the observed range, empty bins kept.
WITH current AS (
  SELECT lead_id, lead_score FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY scored_at DESC, run_id DESC, lead_score DESC, model_name DESC) AS r
    FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
  ) WHERE r = 1
), rows AS (SELECT c.lead_score FROM leads l JOIN current c USING (lead_id)), lim AS (
  SELECT CASE WHEN min(lead_score) = max(lead_score) THEN min(lead_score) - 0.5 ELSE min(lead_score) END AS lo,
         CASE WHEN min(lead_score) = max(lead_score) THEN max(lead_score) + 0.5 ELSE max(lead_score) END AS hi
  FROM rows HAVING count(*) > 0
), edges AS (
  SELECT i, lo + i * ((hi - lo) / 50) AS lower, lo + (i + 1) * ((hi - lo) / 50) AS upper FROM lim, range(50) r(i)
)
SELECT CAST(i AS INTEGER) AS bin, lower, upper, count(lead_score) AS n
FROM edges LEFT JOIN rows ON lead_score >= lower AND (lead_score < upper OR i = 49)
GROUP BY ALL
