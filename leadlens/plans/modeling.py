"""Feature preparation, splitting and model jobs over the lead table.

Each function takes ``(spark, tables_dir)``.  Jobs that fit models write
their split to the shared folder (``spark.checkpoint.dir``) first, so the
several passes of fitting read a stored table rather than recomputing the
split, and a lost executor only costs re-reading files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import encoding, models, sampling
from leadlens.schema import CANDIDATE_ORDER, CATEGORICAL_FEATURES, ID_COLUMNS, LABEL, NUMERIC_FEATURES
from leadlens.session import scratch_path
from leadlens.sources import current_scores, tables


def _leads(spark, tables_dir):
    return tables.leads(spark, tables_dir)


def fill_feature_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = _leads(spark, tables_dir)
    profile = encoding.Profile.fit(leads)
    filled = encoding.fill_feature_defaults(leads, profile)
    return filled.select(*ID_COLUMNS, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL)


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = _leads(spark, tables_dir)
    return encoding.engineer_features(leads, encoding.median_income(leads))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.standardized_features(_leads(spark, tables_dir))


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.one_hot_categories(_leads(spark, tables_dir))


def encoded_feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.encoded_feature_names(_leads(spark, tables_dir))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.feature_matrix(_leads(spark, tables_dir))


def sample_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_n(_leads(spark, tables_dir), 5000, seed=42)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.stratified_split(_leads(spark, tables_dir), LABEL, 0.2, seed=42)


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.split_summary(stratified_split(spark, tables_dir))


def stored_split(spark: SparkSession, leads: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Split ``leads`` and store the result under the shared folder."""
    path = scratch_path(spark, "split")
    sampling.stratified_split(leads, LABEL, test_size, seed).write.parquet(path)
    return spark.read.parquet(path)


def _fit_on_split(spark, tables_dir, names, preset="full"):
    dealt = models.dealt_evenly(_leads(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    split = stored_split(spark, dealt)
    dealt.unpersist()
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    enc = models.fit_encoding(train, encoding.Profile.fit(split.drop("split")))
    fitted = models.fit_candidates(enc.features(models.dealt_evenly(train)), names, preset)
    return enc, fitted, enc.features(test)


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the C = 1 logistic model fitted on every lead row."""
    leads = _leads(spark, tables_dir)
    enc = models.fit_encoding(leads)
    fitted = models.fit_candidates(enc.features(models.dealt_evenly(leads)), [CANDIDATE_ORDER[0]])
    return models.coefficient_table(fitted[CANDIDATE_ORDER[0]], enc.encoder.names)


def linear_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = _leads(spark, tables_dir)
    enc = models.fit_encoding(leads)
    fitted = models.fit_candidates(enc.features(models.dealt_evenly(leads)), [CANDIDATE_ORDER[0]])
    return models.linear_importance(fitted[CANDIDATE_ORDER[0]], enc.encoder.names)


def _holdout(name):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        _, fitted, test = _fit_on_split(spark, tables_dir, [name])
        return models.predict(fitted[name], test).withColumn(LABEL, F.col(LABEL).cast("bigint"))

    return job


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest on the training split; holdout rows with their scores."""
    return _holdout(CANDIDATE_ORDER[1])(spark, tables_dir)


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees on the training split; holdout rows with their scores."""
    return _holdout(CANDIDATE_ORDER[2])(spark, tables_dir)


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc, fitted, _ = _fit_on_split(spark, tables_dir, [CANDIDATE_ORDER[1]])
    return models.forest_importance(fitted[CANDIDATE_ORDER[1]], enc.encoder.names)


def train_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three candidates on one shared split and encoding; holdout predictions."""
    _, fitted, test = _fit_on_split(spark, tables_dir, None)
    out = None
    for name in CANDIDATE_ORDER:
        p = models.predict(fitted[name], test).select(F.lit(name).alias("model"), "*")
        out = p if out is None else out.unionByName(p)
    return out.withColumn(LABEL, F.col(LABEL).cast("bigint"))


# Logistic model given as literals: intercept and the non-zero slot weights.
EXAMPLE_INTERCEPT = -1.0
EXAMPLE_WEIGHTS = {
    "num_total_touchpoints": 0.8,
    "touchpoints_per_day": 0.2,
    "high_value_customer": 0.3,
    "last_stage_reached_Final Review": 1.5,
    "lead_source_Outbound Call": -0.4,
}


def predict_lead_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every lead row with the example fixed-weight logistic model."""
    leads = _leads(spark, tables_dir)
    enc = models.fit_encoding(leads)
    return models.fixed_weight_scores(enc.features(leads), enc.encoder, EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS)


def backfill_lead_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the leads that have no current score, and add them to the stored current-score table.

    A lead with several rows gets its highest score.  Scores that exist stay
    as they are, so a second run finds nothing to do.  A backfilled score has
    no run and no time: it stands in until a scoring run scores the lead.
    """
    leads = _leads(spark, tables_dir)
    table = current_scores.path_for(spark, tables_dir)
    current = current_scores.upsert(spark, table, tables.lead_scores(spark, tables_dir))
    current = current_scores.upsert(spark, table, score_unscored(leads, current))
    return current.select("lead_id", "lead_score", F.when(F.col("run_id").isNull(), 1).otherwise(0).alias("backfilled"))


def score_unscored(leads: DataFrame, current: DataFrame) -> DataFrame:
    """Example-model scores, as rows of a current-score table, of the lead ids that ``current`` lacks."""
    enc = models.fit_encoding(leads)
    unscored = leads.join(current.select("lead_id"), "lead_id", "left_anti")
    scored = models.fixed_weight_scores(enc.features(unscored), enc.encoder, EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS)
    return scored.groupBy("lead_id").agg(F.max("lead_score").alias("lead_score")).select(
        "lead_id",
        F.lit(None).cast("bigint").alias("run_id"),
        F.lit("Example weights").alias("model_name"),
        "lead_score",
        F.lit(None).cast("timestamp").alias("scored_at"),
    )
