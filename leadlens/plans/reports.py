"""Profiling, conversion, scoring and evaluation reports over the stored tables.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
over ``<tables_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import browse, conversion, evaluation, outreach, profile, runs, scores
from leadlens.session import is_complete, lasting_path, scratch_path
from leadlens.sources import current_scores as stored_scores
from leadlens.sources import tables
from leadlens.sources.artifacts import PROFILE

# Lead profiling ---------------------------------------------------------


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_overview(tables.leads(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(tables.leads(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(tables.leads(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_balance(tables.leads(spark, tables_dir))


def box_stats_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(tables.leads(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlations(tables.leads(spark, tables_dir))


def category_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.category_domains(tables.leads(spark, tables_dir))


def schema_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.schema_summary(tables.leads(spark, tables_dir))


def fit_scoring_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the scoring profile and store it beside the champion, for later scoring."""
    path = os.path.join(lasting_path(spark, tables_dir, "training"), "model", PROFILE)
    profile.fit_scoring_profile(tables.leads(spark, tables_dir)).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = profile.approx_quantiles(tables.leads(spark, tables_dir), [0.5], accuracy=10000)
    return q.select("column_name", "n", F.col("q0").alias("median"))


def approx_numeric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = profile.approx_quantiles(tables.leads(spark, tables_dir), [0.25, 0.5, 0.75], accuracy=10000)
    return q.select("column_name", "n", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))


def infer_feature_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leadlens.operators.encoding import engineer_features

    leads = tables.leads(spark, tables_dir)
    return profile.infer_feature_roles(engineer_features(leads, median_income=0.0, keep_all=True))


# Conversion breakdowns --------------------------------------------------


def conversion_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.conversion_by(tables.leads(spark, tables_dir), "lead_source").drop("report_rate")


def conversion_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.conversion_by(tables.leads(spark, tables_dir), "product_category")


def conversion_by_every_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.conversion_by_every_category(tables.leads(spark, tables_dir))


# Scores and the scored view ---------------------------------------------


def current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.merge_latest_scores(tables.lead_scores(spark, tables_dir))


def merge_latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored current-score table up to date with every stored score.

    Returns the leads that a scoring run has scored; scores from
    backfilling, which belong to no run, stay in the table.
    """
    table = stored_scores.upsert(spark, stored_scores.path_for(spark, tables_dir), tables.lead_scores(spark, tables_dir))
    return table.where(F.col("run_id").isNotNull())


def build_scored_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the scored view (leads left-joined to current scores) and read it back."""
    path = _view_path(spark, tables_dir)
    view = scores.attach_scores(tables.leads(spark, tables_dir), current_scores(spark, tables_dir))
    view.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _view_path(spark: SparkSession, tables_dir: str) -> str:
    return os.path.join(lasting_path(spark, tables_dir, "scored_view"), tables.version_of(spark, tables_dir, "leads", "lead_scores"))


def scored_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored scored view; it is built first if leads or scores have changed since."""
    path = _view_path(spark, tables_dir)
    return spark.read.parquet(path) if is_complete(spark, path) else build_scored_view(spark, tables_dir)


def scored_view_without_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.attach_scores(tables.leads(spark, tables_dir), None)


def priority_tier_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.tier_stored_scores(tables.lead_scores(spark, tables_dir), "batch")


def priority_tier_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.tier_stored_scores(tables.lead_scores(spark, tables_dir), "single")


def rep_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.rep_performance(scored_view(spark, tables_dir))


def rep_tier_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.rep_tier_mix(scored_view(spark, tables_dir))


def rep_call_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outreach.call_lists(scored_view(spark, tables_dir))


def contact_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outreach.contact_gains(tables.leads(spark, tables_dir), current_scores(spark, tables_dir))


def projected_value_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion.projected_value_by_tier(scored_view(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.dashboard_kpis(scored_view(spark, tables_dir))


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.tier_distribution(scored_view(spark, tables_dir))


def top_priority_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browse.top_priority_leads(scored_view(spark, tables_dir))


def browse_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The browser's example request: ids matching 0000[0-4], High Priority,
    converted, by deal value descending, second page of 100."""
    return browse.browse_leads(
        scored_view(spark, tables_dir),
        search="0000[0-4]",
        priority="High Priority",
        converted=1,
        sort_by="deal_value_usd",
        sort_desc=True,
        page=2,
        limit=100,
    )


def lead_records_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browse.to_records(scored_view(spark, tables_dir))


def _scored_rows(spark, tables_dir):
    return scores.scored_lead_rows(tables.leads(spark, tables_dir), current_scores(spark, tables_dir))


def score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.score_stats(_scored_rows(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.score_histogram(_scored_rows(spark, tables_dir))


# Evaluation of the current scores ---------------------------------------


def _pairs(spark, tables_dir):
    return scores.score_pairs(tables.leads(spark, tables_dir), current_scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_pairs(spark, tables_dir))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.binary_metrics(_pairs(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.classification_report(_pairs(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(_pairs(spark, tables_dir))


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(_pairs(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_curve(_pairs(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.score_calibration(_pairs(spark, tables_dir))


def evaluate_score_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables.leads(spark, tables_dir)
    stored = tables.lead_scores(spark, tables_dir)
    pairs = evaluation.run_pairs(scores.lead_labels(leads), stored)
    models = stored.groupBy("run_id").agg(F.max("model_name").alias("model_name"))
    return evaluation.evaluate_runs(pairs, models)


# Training runs ----------------------------------------------------------


def select_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.select_champion(tables.model_runs(spark, tables_dir))


def metric_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.metric_comparison(tables.model_runs(spark, tables_dir))


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.top_features(tables.feature_importances(spark, tables_dir))


def export_run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every run's leaderboard and importances and write them, one
    ordered file per report and run, under the shared folder."""
    reports = runs.run_reports(tables.model_runs(spark, tables_dir), tables.feature_importances(spark, tables_dir))
    runs.write_run_reports(reports, scratch_path(spark, "run_reports"))
    return reports
