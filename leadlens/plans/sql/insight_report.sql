-- The insight report: top drivers, conversion by product and source, tier mix, champion metrics.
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
),
runs AS (SELECT DISTINCT * FROM model_runs),
latest AS (SELECT run_id FROM runs ORDER BY trained_at DESC, run_id DESC LIMIT 1),
imps AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY Importance DESC, Feature ASC) AS rank
  FROM (SELECT DISTINCT * FROM feature_importances)
),
champ AS (
  SELECT * FROM runs WHERE run_id = (SELECT run_id FROM latest) AND roc_auc IS NOT NULL
  ORDER BY roc_auc DESC,
    CASE model WHEN 'Logistic Regression' THEN 0 WHEN 'Random Forest' THEN 1 WHEN 'Gradient Boosted Trees' THEN 2 ELSE 3 END, model
  LIMIT 1
), tiers AS (
  SELECT * FROM (VALUES ('Low Priority'), ('Medium Priority'), ('High Priority')) t(lead_category)
)
SELECT 'drivers' AS section, Feature AS item, Importance * 100 AS value, CAST(rank AS BIGINT) AS n
FROM imps WHERE run_id = (SELECT run_id FROM latest) AND rank <= 5
UNION ALL SELECT 'product', product_category, round(avg(converted), 3), count(*) FROM view WHERE product_category IS NOT NULL GROUP BY product_category
UNION ALL SELECT 'source', lead_source, round(avg(converted), 3), count(*) FROM view WHERE lead_source IS NOT NULL GROUP BY lead_source
UNION ALL SELECT 'tiers', t.lead_category,
  CASE WHEN (SELECT count(*) FROM view) = 0 THEN 0.0 ELSE (SELECT count(*) FROM view v WHERE v.lead_category = t.lead_category) * 100.0 / (SELECT count(*) FROM view) END,
  (SELECT count(*) FROM view v WHERE v.lead_category = t.lead_category) FROM tiers t
UNION ALL SELECT 'champion', 'Accuracy', accuracy, NULL FROM champ
UNION ALL SELECT 'champion', 'Precision', precision, NULL FROM champ
UNION ALL SELECT 'champion', 'Recall', recall, NULL FROM champ
UNION ALL SELECT 'champion', 'F1-Score', f1_score, NULL FROM champ
UNION ALL SELECT 'champion', 'ROC-AUC', roc_auc, NULL FROM champ
