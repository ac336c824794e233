-- Per-class precision, recall, F1 and support with averages.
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
), k AS (
  SELECT *, tp + fp + tn + fn AS n, tn + fp AS s0, tp + fn AS s1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
            CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS acc FROM k
)
SELECT 'Not Converted' AS label, round(p0, 4) AS precision, round(r0, 4) AS recall, round(f0, 4) AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'Converted', round(p1, 4), round(r1, 4), round(f1, 4), CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, round(acc, 4), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', round((p0 + p1) / 2, 4), round((r0 + r1) / 2, 4), round((f0 + f1) / 2, 4), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', round(CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END, 4),
  round(CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END, 4),
  round(CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, 4), CAST(n AS BIGINT) FROM f
