"""Training-run tables: leaderboards, champions, importances and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.schema import CANDIDATE_ORDER, METRIC_COLUMNS


def candidate_rank(model="model"):
    """0, 1, 2 for the known candidates in tie-breaking order, 3 for others."""
    c = F.col(model) if isinstance(model, str) else model
    expr = F.lit(len(CANDIDATE_ORDER))
    for i, name in reversed(list(enumerate(CANDIDATE_ORDER))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr


def select_champion(runs: DataFrame) -> DataFrame:
    """Per run, the candidate with the highest ROC-AUC among scored ones.

    Ties go to the earlier candidate (logistic, forest, boosted trees, then
    other names by code point).  Exact repeated rows count once.
    """
    runs = runs.dropDuplicates()
    order = F.when(
        F.col("roc_auc").isNotNull(), F.struct(-F.col("roc_auc"), candidate_rank(), F.col("model"))
    )
    best = runs.groupBy("run_id").agg(
        F.min_by(F.struct("model", "roc_auc", "trained_at"), order).alias("__c"),
        F.count_distinct("model").alias("candidates"),
    )
    return best.where(F.col("__c").isNotNull()).select(
        "run_id", "__c.model", "__c.roc_auc", "__c.trained_at", "candidates"
    )


def metric_comparison(runs: DataFrame) -> DataFrame:
    """Long (run_id, model, metric, value) table of the five holdout metrics."""
    runs = runs.dropDuplicates()
    return runs.select(
        "run_id",
        "model",
        F.inline(
            F.array(*[F.struct(F.lit(label).alias("metric"), F.col(c).alias("value")) for label, c in METRIC_COLUMNS])
        ),
    )


def ranked_importances(importances: DataFrame) -> DataFrame:
    """Each run's features by importance descending, ties by name, with rank."""
    imp = importances.dropDuplicates()
    w = Window.partitionBy("run_id").orderBy(F.desc("Importance"), F.asc("Feature"))
    return imp.withColumn("rank", F.row_number().over(w))


def top_features(importances: DataFrame, k: int = 10) -> DataFrame:
    """The k most important features of every run."""
    return (
        ranked_importances(importances)
        .where(F.col("rank") <= k)
        .select(
            "run_id",
            "rank",
            F.col("Feature").alias("feature"),
            F.col("Importance").alias("importance"),
            (F.col("Importance") * 100).alias("importance_pct"),
        )
    )


def latest_run_id(runs: DataFrame):
    """Column-free scalar: the run with the greatest ``trained_at`` (ties: greater id)."""
    row = runs.agg(F.max(F.struct("trained_at", "run_id")).alias("m")).first()
    return None if row["m"] is None else row["m"]["run_id"]


def run_reports(runs: DataFrame, importances: DataFrame) -> DataFrame:
    """Leaderboard and importance report rows of every run, with positions."""
    runs = runs.dropDuplicates()
    lw = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("roc_auc"), F.asc("model"))
    leader = runs.select(
        "run_id",
        F.lit("leaderboard").alias("report"),
        F.row_number().over(lw).cast("bigint").alias("position"),
        F.col("model").alias("name"),
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "roc_auc",
        F.lit(None).cast("double").alias("importance"),
    )
    imp = ranked_importances(importances).select(
        "run_id",
        F.lit("importance").alias("report"),
        F.col("rank").cast("bigint").alias("position"),
        F.col("Feature").alias("name"),
        *[F.lit(None).cast("double").alias(c) for c in ("accuracy", "precision", "recall", "f1_score", "roc_auc")],
        F.col("Importance").alias("importance"),
    )
    return leader.unionByName(imp)


def write_run_reports(reports: DataFrame, path: str) -> None:
    """Write one ordered file per (report, run): ``<path>/report=../run_id=..``."""
    (
        reports.repartition("report", "run_id")
        .sortWithinPartitions("report", "run_id", "position")
        .write.mode("overwrite")
        .partitionBy("report", "run_id")
        .parquet(path)
    )
