-- Every lead row with its current score, class and batch tier.
WITH current AS (
  SELECT lead_id, lead_score FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY scored_at DESC, run_id DESC, lead_score DESC, model_name DESC) AS r
    FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
  ) WHERE r = 1
), view AS (
  SELECT l.*, coalesce(c.lead_score, 0.0) AS lead_score,
         CAST(CASE WHEN coalesce(c.lead_score, 0.0) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted_conversion,
         CASE WHEN c.lead_score IS NULL THEN 'Low Priority'
              WHEN c.lead_score >= 0 AND c.lead_score <= 0.3 THEN 'Low Priority'
              WHEN c.lead_score > 0.3 AND c.lead_score <= 0.7 THEN 'Medium Priority'
              WHEN c.lead_score > 0.7 AND c.lead_score <= 1 THEN 'High Priority' END AS lead_category
  FROM leads l LEFT JOIN current c USING (lead_id)
)
SELECT * FROM view
