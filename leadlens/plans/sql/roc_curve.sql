-- ROC points from (0, 0) by descending score, collinear interior points dropped.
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
), g AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM pairs GROUP BY score
), t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g),
c AS (
  SELECT score, pos, neg,
         sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
         lead(pos) OVER (ORDER BY score DESC) AS next_pos, lead(neg) OVER (ORDER BY score DESC) AS next_neg
  FROM g
), k AS (
  SELECT * FROM c WHERE next_pos IS NULL OR next_pos <> pos OR next_neg <> neg
), pts AS (
  SELECT CAST(0 AS INTEGER) AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t WHERE P > 0 AND N > 0
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), score, fp / N, tp / P FROM k, t WHERE P > 0 AND N > 0
)
SELECT * FROM pts
