-- Single-lead tier of every stored score: left-closed thresholds.
SELECT run_id, lead_id, scored_at, lead_score,
       CASE WHEN lead_score IS NULL OR isnan(lead_score) THEN NULL
            WHEN lead_score >= 0.7 THEN 'High Priority'
            WHEN lead_score >= 0.3 THEN 'Medium Priority'
            ELSE 'Low Priority' END AS lead_category
FROM lead_scores
