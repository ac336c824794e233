-- The ten most important features of every run.
WITH f AS (SELECT DISTINCT * FROM feature_importances), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY Importance DESC, Feature ASC) AS rank FROM f
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, Feature AS feature, Importance AS importance, Importance * 100 AS importance_pct
FROM r WHERE rank <= 10
