WITH ranked AS (
    SELECT lead_id, lead_score, row_number() OVER (PARTITION BY lead_id ORDER BY scored_at DESC, run_id DESC, lead_score DESC) AS k
    FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
), pairs AS (
    SELECT lead_id, any_value(r.lead_score) AS score, max(CASE WHEN converted = 1 THEN 1 ELSE 0 END) AS label,
           coalesce(max(deal_value_usd) FILTER (WHERE converted = 1 AND NOT isnan(deal_value_usd)), 0.0) AS value
    FROM leads JOIN ranked r USING (lead_id) WHERE r.k = 1 GROUP BY lead_id
), total AS (SELECT count(*) AS n, sum(label) AS label, sum(value) AS value FROM pairs),
cuts AS (SELECT p::INTEGER AS percent, (p * n + 99) // 100 AS contacted FROM total, range(1, 101) t(p) WHERE n > 0),
lowest AS (
    SELECT percent, contacted, score AS min_score
    FROM cuts JOIN (SELECT score, row_number() OVER (ORDER BY score DESC) AS k FROM pairs) ON k = contacted
), reached AS (
    SELECT percent, contacted, min_score,
           contacted - count(*) FILTER (WHERE score > min_score) AS fits, count(*) FILTER (WHERE score = min_score) AS tied,
           coalesce(sum(label) FILTER (WHERE score > min_score), 0) AS label, coalesce(sum(value) FILTER (WHERE score > min_score), 0) AS value,
           sum(label) FILTER (WHERE score = min_score) AS tied_label, sum(value) FILTER (WHERE score = min_score) AS tied_value
    FROM lowest JOIN pairs ON score >= min_score GROUP BY percent, contacted, min_score
), sums AS (
    SELECT percent, contacted, min_score, (r.label + fits * tied_label / tied)::DOUBLE AS conversions, (r.value + fits * tied_value / tied)::DOUBLE AS won_value
    FROM reached r
)
SELECT percent, contacted::BIGINT AS contacted, min_score, conversions, won_value,
       conversions / nullif(t.label, 0)::DOUBLE AS conversion_share, won_value / nullif(t.value, 0) AS value_share,
       conversions / nullif(t.label, 0)::DOUBLE * n / contacted AS lift
FROM sums, total t
