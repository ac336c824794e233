WITH ranked AS (
    SELECT lead_id, lead_score, row_number() OVER (PARTITION BY lead_id ORDER BY scored_at DESC, run_id DESC, lead_score DESC) AS k
    FROM lead_scores WHERE lead_score IS NOT NULL AND NOT isnan(lead_score)
), current_scores AS (SELECT lead_id, lead_score FROM ranked WHERE k = 1),
open_leads AS (
    SELECT sales_rep_id, lead_id, max(deal_value_usd) FILTER (WHERE NOT isnan(deal_value_usd)) AS deal_value_usd
    FROM leads
    WHERE sales_rep_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM leads WHERE converted = 1)
    GROUP BY ALL
), scored AS (
    SELECT o.*, coalesce(c.lead_score, 0.0) AS lead_score FROM open_leads o LEFT JOIN current_scores c USING (lead_id)
)
SELECT sales_rep_id,
       row_number() OVER (PARTITION BY sales_rep_id ORDER BY lead_score DESC, deal_value_usd DESC NULLS LAST, lead_id) AS "position",
       lead_id, lead_score,
       CASE WHEN lead_score <= 0.3 THEN 'Low Priority' WHEN lead_score <= 0.7 THEN 'Medium Priority' ELSE 'High Priority' END AS lead_category,
       deal_value_usd
FROM scored
