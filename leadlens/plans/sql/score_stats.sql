-- n, mean, median, min and max of the scores of scored lead rows.
WITH current AS (
  SELECT lead_id, lead_score FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY scored_at DESC, run_id DESC, lead_score DESC, model_name DESC) AS r
    FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
  ) WHERE r = 1
), rows AS (SELECT c.lead_score FROM leads l JOIN current c USING (lead_id))
SELECT count(lead_score) AS n, avg(lead_score) AS mean, quantile_cont(lead_score, 0.5) AS median,
       min(lead_score) AS min, max(lead_score) AS max FROM rows
