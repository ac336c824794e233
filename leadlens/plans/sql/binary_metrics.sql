-- Accuracy, precision, recall and F1 of the converted class.
WITH current AS (
  SELECT lead_id, lead_score FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY scored_at DESC, run_id DESC, lead_score DESC, model_name DESC) AS r
    FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
  ) WHERE r = 1
), labels AS (
  SELECT lead_id, max(CASE WHEN converted = 1 THEN 1 ELSE 0 END) AS label FROM leads GROUP BY lead_id
), pairs AS (
  SELECT label, lead_score AS score, CASE WHEN lead_score > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM labels JOIN current USING (lead_id)
), c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn FROM pairs
), m AS (
  SELECT tp + fp + tn + fn AS n,
         CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c
)
SELECT CAST(n AS BIGINT) AS n, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m
