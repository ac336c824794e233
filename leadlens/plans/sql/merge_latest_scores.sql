-- One current score per lead: newest scored_at, then greater run_id, then greater score.
SELECT lead_id, run_id, model_name, lead_score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY scored_at DESC, run_id DESC, lead_score DESC, model_name DESC) AS r
  FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
) WHERE r = 1
