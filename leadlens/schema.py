"""Column roles of the lead table and the other tables the library reads."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ID_COLUMNS = ("lead_id", "sales_rep_id")
LABEL = "converted"

# Numeric features in lead-table order; the 9 money/ratio/hours columns are
# doubles, the rest are integer counts, scores and 0/1 flags.
NUMERIC_FEATURES = (
    "deal_value_usd",
    "customer_age",
    "customer_annual_income",
    "customer_credit_score",
    "customer_existing_products_count",
    "customer_relationship_tenure_years",
    "customer_debt_to_income_ratio",
    "sales_rep_experience_years",
    "sales_rep_monthly_quota_usd",
    "sales_rep_ytd_quota_attainment_pct",
    "first_contact_response_hrs",
    "days_in_pipeline",
    "num_total_touchpoints",
    "num_calls_made",
    "num_emails_sent",
    "num_meetings_held",
    "proposal_sent",
    "needs_analysis_completed",
    "competitor_present",
    "discount_offered_pct",
    "manager_escalated",
    "customer_objection_raised",
    "follow_up_consistency_score",
)

DOUBLE_FEATURES = frozenset(
    {
        "deal_value_usd",
        "customer_annual_income",
        "customer_relationship_tenure_years",
        "customer_debt_to_income_ratio",
        "sales_rep_experience_years",
        "sales_rep_monthly_quota_usd",
        "sales_rep_ytd_quota_attainment_pct",
        "first_contact_response_hrs",
        "discount_offered_pct",
    }
)

CATEGORICAL_FEATURES = (
    "lead_source",
    "product_category",
    "product_sub_category",
    "customer_type",
    "customer_gender",
    "customer_employment_type",
    "customer_state",
    "customer_city_tier",
    "sales_rep_region",
    "sales_rep_tier",
    "last_stage_reached",
    "sentiment_last_interaction",
)

DERIVED_FEATURES = (
    "income_to_deal_ratio",
    "touchpoints_per_day",
    "credit_score_normalized",
    "high_value_customer",
)

FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LEAD_COLUMNS = ID_COLUMNS + FEATURES + (LABEL,)

# Priority tier labels, lowest first.
TIERS = ("Low Priority", "Medium Priority", "High Priority")
UNSCORED = "Unscored"

# Candidate models in their tie-breaking order.
CANDIDATE_ORDER = ("Logistic Regression", "Random Forest", "Gradient Boosted Trees")

# Leaderboard metric labels and the columns that hold them.
METRIC_COLUMNS = (
    ("Accuracy", "accuracy"),
    ("Precision", "precision"),
    ("Recall", "recall"),
    ("F1-Score", "f1_score"),
    ("ROC-AUC", "roc_auc"),
)


def feature_type(name: str) -> T.DataType:
    """Spark type of a lead feature column."""
    if name in CATEGORICAL_FEATURES:
        return T.StringType()
    if name in DOUBLE_FEATURES:
        return T.DoubleType()
    return T.LongType()


LEADS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ID_COLUMNS]
    + [T.StructField(c, feature_type(c)) for c in FEATURES]
    + [T.StructField(LABEL, T.LongType())]
)

LEAD_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
        T.StructField("lead_id", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEATURES]
    + [T.StructField("notes", T.StringType()), T.StructField("campaign_code", T.StringType())]
)


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are ids, label, numeric and categorical features.

    Defaults to the lead table; :func:`infer_spec` builds one for any table.
    """

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    excluded: tuple[str, ...] = ID_COLUMNS + (LABEL,)
    label: str = LABEL
    derived: tuple[str, ...] = field(default=DERIVED_FEATURES)

    @property
    def model_numeric(self) -> tuple[str, ...]:
        """Numeric inputs of the model: raw numerics, then derived features."""
        return self.numeric + self.derived


def infer_spec(df: DataFrame, ids=ID_COLUMNS, label: str = LABEL) -> FeatureSpec:
    """Strings are categorical and numbers numeric, in column order."""
    excluded = tuple(ids) + (label,)
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in excluded:
            continue
        if isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            numeric.append(f.name)
    derived = tuple(c for c in DERIVED_FEATURES if c in numeric)
    numeric = tuple(c for c in numeric if c not in derived)
    return FeatureSpec(tuple(numeric), tuple(categorical), excluded, label, derived)
