"""Single-lead scoring rules applied to a whole table.

Every null input is filled with the profile default, the four features are
derived, the champion scores the row, and the one-lead rules add a
left-closed tier, a display colour, a recommended action and up to three
key-factor reasons read from the filled inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.rules import (
    key_factor_codes,
    key_factor_texts,
    predicted_class,
    prediction_label,
    priority_tier_single,
    tier_colour,
    tier_recommendation,
)
from leadlens.operators.encoding import Encoder, Profile, prepare
from leadlens.operators.models import conversion_probability, weighted_score
from leadlens.schema import DERIVED_FEATURES, FEATURES, feature_type


def advise(df: DataFrame, pipeline, profile: Profile, key: str = "lead_id") -> DataFrame:
    """Score, class, tier, colour, recommendation, key factors and inputs used.

    A feature column that the table lacks is filled like an empty one.
    """
    absent = {c: F.lit(None).cast(feature_type(c)) for c in FEATURES if c not in df.columns}
    prepared = prepare(df.withColumns(absent) if absent else df, profile)
    scored = pipeline.transform(prepared)
    score = conversion_probability(scored)
    codes = key_factor_codes()
    return scored.select(
        key,
        score.alias("lead_score"),
        predicted_class(score).alias("prediction"),
        priority_tier_single(score).alias("lead_category"),
        codes.alias("factor_codes"),
        F.struct(*[F.col(c) for c in FEATURES + DERIVED_FEATURES]).alias("input_used"),
    ).select(
        key,
        "lead_score",
        "prediction",
        "lead_category",
        tier_colour("lead_category").alias("color"),
        tier_recommendation("lead_category").alias("recommendation"),
        key_factor_texts(F.col("factor_codes")).alias("key_factors"),
        "factor_codes",
        "input_used",
    )


def advise_with_weights(leads: DataFrame, keep: Sequence[str], profile: Profile, encoder: Encoder, intercept: float, weights: dict) -> DataFrame:
    """Advice by a logistic model given by its weights: the columns ``keep``, score to reasons, and the inputs used.

    A lead without a score (a divisor was 0) has no advice either, only its
    reasons and inputs.
    """
    scored = prepare(leads, profile).withColumn("lead_score", weighted_score(encoder, intercept, weights))
    known = F.col("lead_score").isNotNull()
    tiered = scored.withColumns({"prediction": F.when(known, predicted_class("lead_score")), "lead_category": priority_tier_single("lead_score")})
    return tiered.select(
        *keep,
        "lead_score",
        "prediction",
        F.when(known, prediction_label("prediction")).alias("prediction_label"),
        "lead_category",
        tier_colour("lead_category").alias("color"),
        tier_recommendation("lead_category").alias("recommendation"),
        key_factor_codes().alias("key_factors"),
        *FEATURES,
        *DERIVED_FEATURES,
    )
