-- Five metrics per scoring run from its stored scores and the lead outcomes.
WITH labels AS (
  SELECT lead_id, max(CASE WHEN converted = 1 THEN 1 ELSE 0 END) AS label FROM leads GROUP BY lead_id
), best AS (
  SELECT run_id, lead_id, lead_score AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, lead_id ORDER BY scored_at DESC, lead_score DESC) AS r
    FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
  ) WHERE r = 1
), pairs AS (
  SELECT run_id, label, score, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted FROM best JOIN labels USING (lead_id)
), c AS (
  SELECT run_id, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
  FROM pairs GROUP BY run_id
), g AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM pairs GROUP BY run_id, score
), a AS (
  SELECT run_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
  GROUP BY run_id
), m AS (
  SELECT run_id, tp + fp + tn + fn AS n,
         CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c
), names AS (SELECT run_id, max(model_name) AS model_name FROM lead_scores GROUP BY run_id)
SELECT m.run_id, names.model_name, CAST(n AS BIGINT) AS n, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       a.roc_auc, CAST(row_number() OVER (ORDER BY a.roc_auc DESC NULLS LAST, m.run_id ASC) AS INTEGER) AS rank
FROM m LEFT JOIN a USING (run_id) LEFT JOIN names USING (run_id)
