"""Current scores, the scored view, and tiers of stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.features import present
from leadlens.functions.rules import predicted_class, priority_tier_batch, priority_tier_single
from leadlens.schema import LABEL, TIERS, UNSCORED


def merge_latest_scores(scores: DataFrame) -> DataFrame:
    """One current score per lead: the newest numeric score wins.

    Null and NaN scores are ignored.  Ties on ``scored_at`` go to the
    greater ``run_id``, then the greater score.  The winner is a ``max`` of
    a struct, which is associative, commutative and idempotent: merging the
    same rows again, or runs one at a time in any order, gives the same
    table, and partial aggregation combines each lead map-side.
    """
    best = (
        scores.where(present("lead_score"))
        .groupBy("lead_id")
        .agg(F.max(F.struct("scored_at", "run_id", "lead_score", "model_name")).alias("__w"))
    )
    return best.select("lead_id", "__w.run_id", "__w.model_name", "__w.lead_score", "__w.scored_at")


def upsert_scores(current: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Merge new score rows into a current-score table of the same shape."""
    cols = ["lead_id", "run_id", "model_name", "lead_score", "scored_at"]
    return merge_latest_scores(current.select(*cols).unionByName(new_scores.select(*cols)))


def attach_scores(leads: DataFrame, current: DataFrame | None) -> DataFrame:
    """The scored view: every lead row with its score, class and batch tier.

    Leads without a current score get 0.0, class 0 and 'Low Priority'.
    With no scores table at all every row is 'Unscored'.  The join is a
    left join on ``lead_id``; current scores hold one row per id, so a lead
    repeated many times only repeats on the left side, which adaptive
    execution splits when it is skewed.
    """
    if current is None:
        return leads.withColumns(
            {
                "lead_score": F.lit(0.0),
                "predicted_conversion": F.lit(0).cast("int"),
                "lead_category": F.lit(UNSCORED),
            }
        )
    cur = current.select("lead_id", F.col("lead_score").alias("__score"))
    joined = leads.join(cur, "lead_id", "left")
    score = F.coalesce(F.col("__score"), F.lit(0.0))
    return joined.select(
        *leads.columns,
        score.alias("lead_score"),
        predicted_class(score).alias("predicted_conversion"),
        F.coalesce(priority_tier_batch(score), F.when(F.col("__score").isNull(), F.lit(TIERS[0]))).alias(
            "lead_category"
        ),
    )


def tier_stored_scores(scores: DataFrame, rule: str = "batch") -> DataFrame:
    """Tier every stored score row with the batch or single-lead rule."""
    tier = priority_tier_batch("lead_score") if rule == "batch" else priority_tier_single("lead_score")
    return scores.select("run_id", "lead_id", "scored_at", "lead_score", tier.alias("lead_category"))


def lead_labels(leads: DataFrame) -> DataFrame:
    """One row per distinct lead id: label 1 if any of its rows converted."""
    return leads.groupBy("lead_id").agg(F.max(F.when(F.col(LABEL) == 1, 1).otherwise(0)).alias("label"))


def score_pairs(leads: DataFrame, current: DataFrame) -> DataFrame:
    """(lead_id, label, score, predicted) for leads that have a current score."""
    return (
        lead_labels(leads)
        .join(current.select("lead_id", F.col("lead_score").alias("score")), "lead_id")
        .withColumn("predicted", predicted_class("score"))
    )


def scored_lead_rows(leads: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of leads whose id has a current score, each with that score."""
    return leads.select("lead_id").join(current.select("lead_id", "lead_score"), "lead_id")
