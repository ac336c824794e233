-- The dashboard as one long table: KPIs, breakdowns, top features, latest leaderboard, domains.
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
k AS (
  SELECT count(*) AS total_leads, round(coalesce(avg(converted) * 100, 0), 2) AS conversion_rate,
         round(coalesce(avg(CASE WHEN lead_category = 'High Priority' THEN 1.0 ELSE 0.0 END) * 100, 0), 2) AS high_priority_pct,
         round(coalesce(avg(lead_score) * 100, 0), 2) AS avg_lead_score,
         round(coalesce(sum(deal_value_usd), 0), 2) AS total_deal_value,
         round(coalesce(sum(deal_value_usd * lead_score), 0), 2) AS projected_deal_value
  FROM view
)
SELECT 'summary' AS section, '' AS item, 'total_leads' AS metric, CAST(total_leads AS DOUBLE) AS value, '' AS text_value FROM k
UNION ALL SELECT 'summary', '', 'conversion_rate', conversion_rate, '' FROM k
UNION ALL SELECT 'summary', '', 'high_priority_pct', high_priority_pct, '' FROM k
UNION ALL SELECT 'summary', '', 'avg_lead_score', avg_lead_score, '' FROM k
UNION ALL SELECT 'summary', '', 'total_deal_value', total_deal_value, '' FROM k
UNION ALL SELECT 'summary', '', 'projected_deal_value', projected_deal_value, '' FROM k
UNION ALL SELECT 'lead_sources', lead_source, 'count', count(*), '' FROM view WHERE lead_source IS NOT NULL GROUP BY lead_source
UNION ALL SELECT 'lead_sources', lead_source, 'mean', avg(converted) * 100, '' FROM view WHERE lead_source IS NOT NULL GROUP BY lead_source
UNION ALL SELECT 'product_categories', product_category, 'count', count(*), '' FROM view WHERE product_category IS NOT NULL GROUP BY product_category
UNION ALL SELECT 'product_categories', product_category, 'mean', avg(converted) * 100, '' FROM view WHERE product_category IS NOT NULL GROUP BY product_category
UNION ALL SELECT 'feature_importance', Feature, 'importance', Importance, '' FROM imps WHERE run_id = (SELECT run_id FROM latest) AND rank <= 10
UNION ALL SELECT 'model_results', model, 'Accuracy', accuracy, '' FROM runs WHERE run_id = (SELECT run_id FROM latest)
UNION ALL SELECT 'model_results', model, 'Precision', precision, '' FROM runs WHERE run_id = (SELECT run_id FROM latest)
UNION ALL SELECT 'model_results', model, 'Recall', recall, '' FROM runs WHERE run_id = (SELECT run_id FROM latest)
UNION ALL SELECT 'model_results', model, 'F1-Score', f1_score, '' FROM runs WHERE run_id = (SELECT run_id FROM latest)
UNION ALL SELECT 'model_results', model, 'ROC-AUC', roc_auc, '' FROM runs WHERE run_id = (SELECT run_id FROM latest)
UNION ALL SELECT 'category_schemas', column_name, 'value', NULL, value FROM (
    SELECT DISTINCT 'lead_source' AS column_name, lead_source AS value FROM view WHERE lead_source IS NOT NULL
    UNION ALL SELECT DISTINCT 'product_category' AS column_name, product_category AS value FROM view WHERE product_category IS NOT NULL
    UNION ALL SELECT DISTINCT 'product_sub_category' AS column_name, product_sub_category AS value FROM view WHERE product_sub_category IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_type' AS column_name, customer_type AS value FROM view WHERE customer_type IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_gender' AS column_name, customer_gender AS value FROM view WHERE customer_gender IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_employment_type' AS column_name, customer_employment_type AS value FROM view WHERE customer_employment_type IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_state' AS column_name, customer_state AS value FROM view WHERE customer_state IS NOT NULL
    UNION ALL SELECT DISTINCT 'customer_city_tier' AS column_name, customer_city_tier AS value FROM view WHERE customer_city_tier IS NOT NULL
    UNION ALL SELECT DISTINCT 'sales_rep_region' AS column_name, sales_rep_region AS value FROM view WHERE sales_rep_region IS NOT NULL
    UNION ALL SELECT DISTINCT 'sales_rep_tier' AS column_name, sales_rep_tier AS value FROM view WHERE sales_rep_tier IS NOT NULL
    UNION ALL SELECT DISTINCT 'last_stage_reached' AS column_name, last_stage_reached AS value FROM view WHERE last_stage_reached IS NOT NULL
    UNION ALL SELECT DISTINCT 'sentiment_last_interaction' AS column_name, sentiment_last_interaction AS value FROM view WHERE sentiment_last_interaction IS NOT NULL
)
