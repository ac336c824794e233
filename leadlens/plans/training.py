"""The training job and the exploratory notebook run.

``run_training`` is the job a data team schedules: it refuses a table
without the label, splits leads 80/20 by class, fits the shared encoding
and the three candidates, keeps the best by holdout ROC-AUC, explains it
with forest importances, saves the champion with its preprocessing and
profile, and rewrites the scores table for every lead row.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.functions.rules import predicted_class, priority_tier_batch
from leadlens.operators import evaluation, models, profile, sampling
from leadlens.operators.encoding import Profile, prepare
from leadlens.operators.tuning import compare_penalties
from leadlens.schema import CANDIDATE_ORDER, LABEL
from leadlens.session import lasting_path, scratch_path
from leadlens.sources import artifacts, tables
from leadlens.sources.csv_files import read_leads_csv


@dataclass
class TrainingResult:
    champion: str
    leaderboard: DataFrame
    importance: DataFrame
    scores: DataFrame
    model_path: str
    out_dir: str


def require_label(df: DataFrame, label: str = LABEL) -> None:
    if label not in df.columns:
        raise ValueError(f"cannot train: the table has no '{label}' column")


def holdout_predictions(fitted: dict, test_features: DataFrame) -> DataFrame:
    out = None
    for name, model in fitted.items():
        p = models.predict(model, test_features).select(
            F.lit(name).alias("model"),
            F.col(LABEL).cast("int").alias("label"),
            F.col("lead_score").alias("score"),
            F.col("prediction").alias("predicted"),
        )
        out = p if out is None else out.unionByName(p)
    return out


def score_leads(pipeline: PipelineModel, prof, leads: DataFrame) -> DataFrame:
    """Champion scores for every lead row: probability, class and batch tier."""
    scored = pipeline.transform(prepare(leads, prof))
    score = models.conversion_probability(scored)
    return scored.select(
        "lead_id",
        score.alias("lead_score"),
        predicted_class(score).alias("predicted_conversion"),
        priority_tier_batch(score).alias("lead_category"),
    )


def run_training(
    spark: SparkSession,
    leads: DataFrame,
    out_dir: str,
    preset: str = "full",
    candidates: tuple = CANDIDATE_ORDER,
    test_size: float = 0.2,
    seed: int = 42,
) -> TrainingResult:
    """Train, select, explain, save and score; artifacts go under ``out_dir``.

    Fill defaults and the income median are profiled on all of ``leads``
    (scoring uses the same profile); scaling, vocabularies and the models
    are fitted on the training rows only.
    """
    require_label(leads)
    # Read once and dealt evenly for splitting.  Later passes read the stored split, and only the columns they need.
    dealt = models.dealt_evenly(leads).persist(StorageLevel.MEMORY_AND_DISK)
    split_path = os.path.join(out_dir, "split")
    sampling.stratified_split(dealt, LABEL, test_size, seed).write.mode("overwrite").parquet(split_path)
    dealt.unpersist()
    split = spark.read.parquet(split_path)
    leads = split.drop("split")
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")

    profile_table = profile.fit_scoring_profile(leads)
    enc = models.fit_encoding(train, Profile.from_table(profile_table))
    fitted = models.fit_candidates(enc.features(models.dealt_evenly(train)), list(candidates), preset)
    # Every metric of every candidate reads these, so they are stored once.
    holdout_path = os.path.join(out_dir, "holdout")
    holdout_predictions(fitted, enc.features(test)).write.mode("overwrite").parquet(holdout_path)
    preds = spark.read.parquet(holdout_path)
    board = evaluation.leaderboard(preds)
    board_rows = board.collect()  # one row per candidate
    champion = board_rows[0]["model"]
    board_df = spark.createDataFrame(board_rows, board.schema)
    artifacts.write_ranked(board_df, os.path.join(out_dir, "model_results"), [F.desc_nulls_last("roc_auc")])

    explain_name = CANDIDATE_ORDER[1] if CANDIDATE_ORDER[1] in fitted else champion
    importance = models.feature_importance(fitted[explain_name], enc.encoder.names).withColumn("source_model", F.lit(explain_name))
    artifacts.write_ranked(importance, os.path.join(out_dir, "feature_importance"), ["rank"])

    pipeline = PipelineModel(stages=list(enc.pipeline.stages) + [fitted[champion]])
    model_path = os.path.join(out_dir, "model")
    artifacts.save_model(pipeline, profile_table, model_path)

    scores_path = os.path.join(out_dir, "lead_scores")
    artifacts.write_scores(score_leads(pipeline, enc.profile, leads), scores_path)
    return TrainingResult(champion, board_df, importance, spark.read.parquet(scores_path), model_path, out_dir)


def champion_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the last training on the leads of ``tables_dir`` keeps its champion, reports and scores."""
    return lasting_path(spark, tables_dir, "training")


def train_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full training job on leads; replaces the champion and the scores of every lead row, and returns the scores."""
    return run_training(spark, tables.leads(spark, tables_dir), champion_dir(spark, tables_dir)).scores


def tune_penalty(leads: DataFrame, model_path: str) -> DataFrame:
    """Compare penalties of the logistic model, then fit it on all leads with the best one and save it.

    Nothing is saved if no fold of the leads holds both outcomes.
    """
    require_label(leads)
    spark = leads.sparkSession
    ranked = compare_penalties(leads)
    rows = ranked.collect()  # one row per penalty
    best = min(rows, key=lambda r: r["rank"])
    if best["folds"]:
        profile_table = profile.fit_scoring_profile(leads)
        enc = models.fit_encoding(leads, Profile.from_table(profile_table))
        data = models.with_label_double(enc.features(models.dealt_evenly(leads)).select(LABEL, "features"))
        fitted = models.fit_logistic(data, best["c"])
        artifacts.save_model(PipelineModel(stages=[*enc.pipeline.stages, fitted]), profile_table, model_path)
    return spark.createDataFrame(rows, ranked.schema)


def tune_logistic_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the logistic penalty by cross-validation over leads, and keep the model that it gives for later scoring."""
    return tune_penalty(tables.leads(spark, tables_dir), lasting_path(spark, tables_dir, "tuned_logistic"))


def train_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a neural network as the only candidate, publish it as champion, and return its importances.

    A network has neither impurities nor coefficients, so all features share alike.
    """
    out = lasting_path(spark, tables_dir, "network")
    result = run_training(spark, tables.leads(spark, tables_dir), out, candidates=(models.NEURAL_NETWORK,))
    auc = result.leaderboard.first()["roc_auc"]
    return result.importance.select("feature", "importance", F.lit(result.champion).alias("model"), F.lit(auc).alias("roc_auc"))


def publish_run(spark: SparkSession, result: TrainingResult, tables_dir: str) -> int:
    """Append a finished training to the run tables that the dashboard reads; returns its run id.

    Rows stored before stay as they are.  The scores go last: the dashboard
    shows a run's scores only once its other rows exist.
    """
    stored = {name: tables.read_table(spark, tables_dir, name) for name in ("model_runs", "feature_importances", "lead_scores")}
    runs = stored["model_runs"].agg(F.max("run_id").alias("run_id"), F.max("trained_at").alias("at")).first()
    scores = stored["lead_scores"].agg(F.max("run_id").alias("run_id"), F.max("scored_at").alias("at")).first()
    explained = stored["feature_importances"].agg(F.max("run_id").alias("run_id")).first()
    run_id = 1 + max(row["run_id"] or 0 for row in (runs, scores, explained))
    at = max([datetime.now(), *[row["at"] + timedelta(seconds=1) for row in (runs, scores) if row["at"]]])

    sizes = {row["split"]: row["count"] for row in spark.read.parquet(os.path.join(result.out_dir, "split")).groupBy("split").count().collect()}
    board = result.leaderboard.withColumns({"trained_at": F.lit(at), "n_train": F.lit(sizes.get("train", 0)), "n_test": F.lit(sizes.get("test", 0))})
    importance = result.importance.select(F.col("feature").alias("Feature"), F.col("importance").alias("Importance"))
    scored = result.scores.select("lead_id", F.lit(result.champion).alias("model_name"), "lead_score", F.lit(at).alias("scored_at"))
    for name, rows in (("model_runs", board), ("feature_importances", importance), ("lead_scores", scored)):
        fields = stored[name].schema.fields
        new = rows.withColumn("run_id", F.lit(run_id)).select(*[F.col(f.name).cast(f.dataType) for f in fields])
        new.write.mode("append").parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return run_id


def retrain_and_publish(spark: SparkSession, leads_csv: str, tables_dir: str, out_dir: str) -> DataFrame:
    """Retrain from CSV files of labelled leads, and publish the run beside the earlier ones.

    Refuses files without the label column.  Returns the new run's rows as
    stored: metrics, rank and champion of the candidates, and the number of
    scores written.
    """
    leads = read_leads_csv(spark, leads_csv, required=[LABEL])
    run_id = publish_run(spark, run_training(spark, leads, out_dir), tables_dir)
    runs = tables.model_runs(spark, tables_dir).where(F.col("run_id") == run_id)
    written = tables.lead_scores(spark, tables_dir).where(F.col("run_id") == run_id).count()
    # One row per candidate.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("roc_auc"), evaluation.candidate_rank()))
    return runs.select(
        "model", "run_id", "accuracy", "precision", "recall", "f1_score", "roc_auc", rank.alias("rank"), "n_train", "n_test"
    ).select(
        *["model", "run_id", "accuracy", "precision", "recall", "f1_score", "roc_auc", "rank"],
        F.when(F.col("rank") == 1, 1).otherwise(0).alias("is_champion"),
        "n_train",
        "n_test",
        F.lit(written).cast("bigint").alias("scores_written"),
    )


def quick_notebook_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploratory run as one long table ``(section, item, metric, value)``.

    Profiles all leads (class balance, conversion by source), draws the
    seeded 5,000-row sample, trains the quick presets of the three
    candidates on it, and reports the leaderboard, the champion's confusion
    matrix and tier mix on its holdout, and the top five drivers.
    """
    leads = tables.leads(spark, tables_dir)
    out = scratch_path(spark, "notebook")
    sample_path = os.path.join(out, "sample")
    sampling.sample_n(leads, 5000, 42).write.parquet(sample_path)
    sample = spark.read.parquet(sample_path)
    result = run_training(spark, sample, out, preset="quick")

    def rows(df, section, item, metrics):
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in metrics])),
        )

    balance = rows(profile.class_balance(leads), "class_balance", F.col(LABEL), [("n", "n"), ("share", "share")])
    board = rows(
        result.leaderboard,
        "leaderboard",
        F.col("model"),
        [("accuracy", "accuracy"), ("precision", "precision"), ("recall", "recall"), ("f1_score", "f1_score"), ("roc_auc", "roc_auc")],
    )
    champ_scores = spark.read.parquet(os.path.join(out, "holdout")).where(F.col("model") == result.champion)
    cm = evaluation.confusion_matrix(champ_scores).select(
        F.lit("confusion_matrix").alias("section"),
        F.concat(F.lit("actual="), F.col("actual"), F.lit(" predicted="), F.col("predicted")).alias("item"),
        F.lit("n").alias("metric"),
        F.col("n").cast("double").alias("value"),
    )
    tiers = evaluation.tier_distribution(champ_scores.select(priority_tier_batch(F.col("score")).alias("lead_category"))).select(
        F.lit("tiers").alias("section"), "lead_category", F.lit("share_pct").alias("metric"), "share_pct"
    )
    drivers = result.importance.where(F.col("rank") <= 5).select(
        F.lit("drivers").alias("section"), "feature", F.lit("importance_pct").alias("metric"), (F.col("importance") * 100)
    )
    champ = spark.createDataFrame([("champion", result.champion, "sample_rows", float(sample.count()))],
                                  "section string, item string, metric string, value double")
    parts = [balance, board, cm, tiers.toDF(*cm.columns), drivers.toDF(*cm.columns), champ]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p.toDF(*out_df.columns))
    return out_df
