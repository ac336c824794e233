-- Each run's candidate with the highest ROC-AUC, ties by candidate order.
WITH r AS (SELECT DISTINCT * FROM model_runs), ranked AS (
  SELECT run_id, model, roc_auc, trained_at,
         row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC,
           CASE model WHEN 'Logistic Regression' THEN 0 WHEN 'Random Forest' THEN 1 WHEN 'Gradient Boosted Trees' THEN 2 ELSE 3 END,
           model) AS k
  FROM r WHERE roc_auc IS NOT NULL
)
SELECT ranked.run_id, model, roc_auc, trained_at, c.candidates
FROM ranked JOIN (SELECT run_id, count(DISTINCT model) AS candidates FROM r GROUP BY run_id) c USING (run_id)
WHERE k = 1
