-- Pairs, mean score and conversion rate in ten score bands.
WITH current AS (
  SELECT lead_id, lead_score FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY scored_at DESC, run_id DESC, lead_score DESC, model_name DESC) AS r
    FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
  ) WHERE r = 1
), labels AS (
  SELECT lead_id, max(CASE WHEN converted = 1 THEN 1 ELSE 0 END) AS label FROM leads GROUP BY lead_id
), pairs AS (
  SELECT label, lead_score AS score, CASE WHEN lead_score > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM labels JOIN current USING (lead_id)
), b AS (
  SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS band, count(*) AS n, avg(score) AS mean_score, avg(label) AS conversion_rate
  FROM pairs WHERE score >= 0 AND score <= 1 GROUP BY 1
)
SELECT CAST(i AS INTEGER) AS band, coalesce(b.n, 0) AS n, b.mean_score, b.conversion_rate
FROM range(10) r(i) LEFT JOIN b ON b.band = r.i
