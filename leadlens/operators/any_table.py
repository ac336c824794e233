"""Train the scoring model on a table with columns of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators import models
from leadlens.operators.encoding import Profile, fill_feature_defaults, fit_encoder
from leadlens.operators.profile import fit_scoring_profile
from leadlens.schema import LABEL, infer_spec


def fit_coefficients(df: DataFrame, ids: Sequence[str], label: str) -> DataFrame:
    """Coefficients of the logistic model of ``label`` on all other columns but ``ids``.

    Number columns are numeric features and string columns categorical ones.
    Gaps take the median or the most frequent value; there are no derived
    features.  Returns one row per encoded feature and one for the intercept:
    ``feature``, ``role``, ``coefficient``.
    """
    spec = infer_spec(df, ids, label)
    filled = fill_feature_defaults(df, Profile.from_table(fit_scoring_profile(df, spec.numeric, spec.categorical)))
    encoder = fit_encoder(filled, spec.numeric, spec.categorical)
    encoded = encoder.pipeline(df.sparkSession).transform(filled)
    rows = encoded.select(F.col(label).cast("double").alias(LABEL), "features").persist(StorageLevel.MEMORY_AND_DISK)
    fitted = models.fit_logistic(rows)
    rows.unpersist()
    roles = {name: "numeric" if kind == "numeric" else "categorical" for name, _, kind in encoder.slots}
    values = zip(encoder.names, fitted.coefficients.toArray())
    table = [(name, roles[name], float(x)) for name, x in values] + [("__intercept__", "intercept", float(fitted.intercept))]
    return df.sparkSession.createDataFrame(table, "feature string, role string, coefficient double")
