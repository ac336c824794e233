-- Every run's five holdout metrics per model, one row per metric.
WITH r AS (SELECT DISTINCT * FROM model_runs)
SELECT run_id, model, 'Accuracy' AS metric, accuracy AS value FROM r
UNION ALL SELECT run_id, model, 'Precision', precision FROM r
UNION ALL SELECT run_id, model, 'Recall', recall FROM r
UNION ALL SELECT run_id, model, 'F1-Score', f1_score FROM r
UNION ALL SELECT run_id, model, 'ROC-AUC', roc_auc FROM r
