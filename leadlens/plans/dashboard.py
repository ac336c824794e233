"""The sales dashboard and the business insight report as long tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import conversion, evaluation, profile, runs
from leadlens.plans.reports import scored_view
from leadlens.schema import LABEL, METRIC_COLUMNS
from leadlens.sources import tables

DASHBOARD_COLUMNS = "section string, item string, metric string, value double, text_value string"


def _long(df: DataFrame, section: str, item, metrics: list[tuple[str, object]], text=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (item if item is not None else F.lit("")).cast("string").alias("item"),
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in metrics])
        ),
        (text if text is not None else F.lit("")).cast("string").alias("text_value"),
    )


def latest_run(model_runs: DataFrame):
    return runs.latest_run_id(model_runs.dropDuplicates())


def dashboard(view: DataFrame, model_runs: DataFrame, importances: DataFrame) -> DataFrame:
    """KPIs, conversion by source and product, top features, latest leaderboard, domains."""
    kpis = evaluation.dashboard_kpis(view)
    kpi_names = ["total_leads", "conversion_rate", "high_priority_pct", "avg_lead_score", "total_deal_value", "projected_deal_value"]
    summary = _long(kpis, "summary", None, [(k, k) for k in kpi_names])

    def breakdown(key, section):
        per = view.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("count"), (F.avg(LABEL) * 100).alias("mean")
        )
        return _long(per, section, F.col(key), [("count", "count"), ("mean", "mean")])

    run_id = latest_run(model_runs)
    imp = runs.ranked_importances(importances).where((F.col("run_id") == F.lit(run_id)) & (F.col("rank") <= 10))
    top = _long(imp, "feature_importance", F.col("Feature"), [("importance", "Importance")])
    board = model_runs.dropDuplicates().where(F.col("run_id") == F.lit(run_id))
    results = _long(board, "model_results", F.col("model"), [(label, c) for label, c in METRIC_COLUMNS])
    domains = profile.category_domains(view).select(
        F.lit("category_schemas").alias("section"),
        F.col("column_name").alias("item"),
        F.lit("value").alias("metric"),
        F.lit(None).cast("double").alias("value"),
        F.col("value").alias("text_value"),
    )
    out = summary
    for part in (breakdown("lead_source", "lead_sources"), breakdown("product_category", "product_categories"), top, results, domains):
        out = out.unionByName(part)
    return out


def dashboard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard(
        scored_view(spark, tables_dir),
        tables.model_runs(spark, tables_dir),
        tables.feature_importances(spark, tables_dir),
    )


def insight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five drivers, conversion by product and source, tier mix, champion metrics."""
    view = scored_view(spark, tables_dir)
    model_runs = tables.model_runs(spark, tables_dir)
    importances = tables.feature_importances(spark, tables_dir)
    run_id = latest_run(model_runs)

    def rows(df, section, item, value, n):
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            value.cast("double").alias("value"),
            n.cast("bigint").alias("n"),
        )

    imp = runs.ranked_importances(importances).where((F.col("run_id") == F.lit(run_id)) & (F.col("rank") <= 5))
    drivers = rows(imp, "drivers", F.col("Feature"), F.col("Importance") * 100, F.col("rank"))
    product = conversion.conversion_by(view, "product_category")
    prod = rows(product, "product", F.col("product_category"), F.col("report_rate"), F.col("leads"))
    source = conversion.conversion_by(view, "lead_source")
    src = rows(source, "source", F.col("lead_source"), F.col("report_rate"), F.col("leads"))
    tiers = evaluation.tier_distribution(view)
    tier_rows = rows(tiers, "tiers", F.col("lead_category"), F.col("share_pct"), F.col("n"))
    # The best of the run's few candidates, ties by name.
    candidates = model_runs.where((F.col("run_id") == F.lit(run_id)) & F.col("roc_auc").isNotNull())
    board = candidates.orderBy(F.desc("roc_auc"), "model").limit(1)
    champion = board.select(
        F.lit("champion").alias("section"),
        F.inline(F.array(*[F.struct(F.lit(label).alias("item"), F.col(c).alias("value")) for label, c in METRIC_COLUMNS])),
        F.lit(None).cast("bigint").alias("n"),
    )
    return drivers.unionByName(prod).unionByName(src).unionByName(tier_rows).unionByName(champion)
