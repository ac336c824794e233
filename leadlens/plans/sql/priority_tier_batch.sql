-- Batch tier of every stored score: right-closed bins.
SELECT run_id, lead_id, scored_at, lead_score,
       CASE WHEN lead_score IS NULL OR isnan(lead_score) THEN NULL
            WHEN lead_score >= 0 AND lead_score <= 0.3 THEN 'Low Priority'
            WHEN lead_score > 0.3 AND lead_score <= 0.7 THEN 'Medium Priority'
            WHEN lead_score > 0.7 AND lead_score <= 1 THEN 'High Priority' END AS lead_category
FROM lead_scores
