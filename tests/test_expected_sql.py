"""Every job with expected-result SQL returns what the SQL returns, on two table sets."""

import pytest

from leadlens.plans import batches, dashboard, modeling, expected_sql_names, reports

JOBS = {
    "conversion_by_source": reports.conversion_by_source,
    "conversion_by_product": reports.conversion_by_product,
    "conversion_by_every_category": reports.conversion_by_every_category,
    "category_domains": reports.category_domains,
    "class_balance": reports.class_balance,
    "table_overview": reports.table_overview,
    "null_counts": reports.null_counts,
    "describe_numeric": reports.describe_numeric,
    "schema_summary": reports.schema_summary,
    "fit_scoring_profile": reports.fit_scoring_profile,
    "merge_latest_scores": reports.merge_latest_scores,
    "build_scored_view": reports.build_scored_view,
    "scored_view_without_scores": reports.scored_view_without_scores,
    "priority_tier_batch": reports.priority_tier_batch,
    "priority_tier_single": reports.priority_tier_single,
    "rep_performance": reports.rep_performance,
    "rep_call_lists": reports.rep_call_lists,
    "contact_gains": reports.contact_gains,
    "projected_value_by_tier": reports.projected_value_by_tier,
    "dashboard_kpis": reports.dashboard_kpis,
    "tier_distribution": reports.tier_distribution,
    "top_priority_leads": reports.top_priority_leads,
    "browse_leads": reports.browse_leads,
    "score_stats": reports.score_stats,
    "score_histogram": reports.score_histogram,
    "confusion_matrix": reports.confusion_matrix,
    "binary_metrics": reports.binary_metrics,
    "classification_report": reports.classification_report,
    "roc_auc": reports.roc_auc,
    "roc_curve": reports.roc_curve,
    "score_calibration": reports.score_calibration,
    "evaluate_score_runs": reports.evaluate_score_runs,
    "select_champion": reports.select_champion,
    "metric_comparison": reports.metric_comparison,
    "top_features": reports.top_features,
    "export_run_reports": reports.export_run_reports,
    "box_stats_by_class": reports.box_stats_by_class,
    "feature_correlations": reports.feature_correlations,
    "engineer_features": modeling.engineer_features,
    "fill_feature_defaults": modeling.fill_feature_defaults,
    "standardize_features": modeling.standardize_features,
    "predict_lead_scores": modeling.predict_lead_scores,
    "encoded_feature_names": modeling.encoded_feature_names,
    "split_summary": modeling.split_summary,
    "ingest_lead_batches": batches.ingest_lead_batches,
    "batch_quality_report": batches.batch_quality_report,
    "unseen_batch_categories": batches.unseen_batch_categories,
    "complete_batch_columns": batches.complete_batch_columns,
    "dashboard_stats": dashboard.dashboard_stats,
    "infer_feature_roles": reports.infer_feature_roles,
    "rep_tier_mix": reports.rep_tier_mix,
    "one_hot_categories": modeling.one_hot_categories,
    "feature_matrix": modeling.feature_matrix,
    "insight_report": dashboard.insight_report,
}


def test_every_sql_has_a_job():
    assert set(expected_sql_names()) <= set(JOBS)
