-- Ranked leaderboard and importance report rows of every run.
WITH r AS (SELECT DISTINCT * FROM model_runs), f AS (SELECT DISTINCT * FROM feature_importances)
SELECT run_id, 'leaderboard' AS report,
       row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC NULLS LAST, model ASC) AS position,
       model AS name, accuracy, precision, recall, f1_score, roc_auc, CAST(NULL AS DOUBLE) AS importance
FROM r
UNION ALL
SELECT run_id, 'importance', row_number() OVER (PARTITION BY run_id ORDER BY Importance DESC, Feature ASC),
       Feature, NULL, NULL, NULL, NULL, NULL, Importance
FROM f
