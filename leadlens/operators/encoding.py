"""Feature preparation: defaults, derived features, scaling and indicators.

Fitted state (defaults, median income, means, standard deviations and
category vocabularies) is small and is baked as literals into stock MLlib
stages, so a saved model reloads without custom classes:

* a ``SQLTransformer`` standardises the 27 numeric inputs and emits one
  0/1 indicator per training category (unseen and null give zeros);
* a ``VectorAssembler`` packs them, numerics first, into ``features``.

Filling gaps and deriving features happen before that pipeline because the
rules differ by use: training and single leads fill every null, bulk files
fill only the columns they lack.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.features import derived_feature_columns, nan_to_null
from leadlens.operators.profile import fit_scoring_profile
from leadlens.schema import CATEGORICAL_FEATURES, DERIVED_FEATURES, LABEL, NUMERIC_FEATURES

INCOME = "customer_annual_income"


@dataclass(frozen=True)
class Profile:
    """Scoring defaults collected from a fitted profile table (one row per column)."""

    numeric_defaults: dict
    categorical_defaults: dict
    domains: dict
    median_income: float | None

    @classmethod
    def from_table(cls, profile: DataFrame) -> Profile:
        rows = profile.collect()  # one row per feature column: bounded
        num = {r["column"]: r["default_number"] for r in rows if r["role"] == "numeric"}
        cat = {r["column"]: r["default_text"] for r in rows if r["role"] == "categorical"}
        dom = {r["column"]: list(r["values"] or []) for r in rows if r["role"] == "categorical"}
        inc = [r["default_number"] for r in rows if r["role"] == "income"]
        return cls(num, cat, dom, inc[0] if inc else None)

    @classmethod
    def fit(cls, df: DataFrame) -> Profile:
        return cls.from_table(fit_scoring_profile(df))


def fill_feature_defaults(df: DataFrame, profile: Profile, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null (and NaN) feature values with the profile default.

    Numeric features come back as double.  ``columns`` limits the fill to
    some columns; the others pass through unchanged.
    """
    targets = set(columns) if columns is not None else None
    out = {}
    for c in profile.numeric_defaults:
        if c in df.columns and (targets is None or c in targets):
            out[c] = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(float(profile.numeric_defaults.get(c) or 0.0)))
    for c in profile.categorical_defaults:
        if c in df.columns and (targets is None or c in targets):
            out[c] = F.coalesce(F.col(c), F.lit(profile.categorical_defaults.get(c) or ""))
    return df.withColumns(out)


def median_income(df: DataFrame) -> float | None:
    """Exact median of the non-null incomes (mean of the middle pair if even)."""
    from leadlens.operators.profile import numeric_medians

    row = numeric_medians(df, [INCOME]).first()
    return None if row is None else row["median"]


def engineer_features(df: DataFrame, median_income: float | None, keep_all: bool = False) -> DataFrame:
    """Add the four derived features; keep all columns or just ``lead_id``."""
    m = F.lit(median_income).cast("double")
    derived = derived_feature_columns(m)
    if keep_all:
        return df.withColumns(derived)
    return df.select("lead_id", *[v.alias(k) for k, v in derived.items()])


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(x: float) -> str:
    return f"({float(x)!r}D)"


@dataclass(frozen=True)
class Encoder:
    """Fitted scaling and vocabulary for the model's feature vector."""

    numeric: tuple
    means: tuple
    stds: tuple
    categorical: tuple
    vocab: tuple  # one sorted tuple of values per categorical column

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + [f"{c}_{v}" for c, vs in zip(self.categorical, self.vocab) for v in vs]

    @property
    def slots(self) -> list[tuple[str, str, str]]:
        """(name, source column, kind) per slot of the feature vector."""
        out = [(c, c, "numeric") for c in self.numeric]
        out += [(f"{c}_{v}", c, "indicator") for c, vs in zip(self.categorical, self.vocab) for v in vs]
        return out

    def z_columns(self) -> list[str]:
        return [f"__z{i}" for i in range(len(self.numeric))]

    def index_columns(self) -> list[str]:
        return [f"__x{j}" for j in range(len(self.categorical))]

    def statement(self) -> str:
        """SQL of the fitted stage: standardised numerics and category indexes.

        A category's index is its position in the sorted vocabulary; unseen
        and null values get the extra index ``len(vocabulary)``, which the
        one-hot stage drops, so they encode as all zeros.
        """
        parts = []
        for i, (c, m, s) in enumerate(zip(self.numeric, self.means, self.stds)):
            x = f"CAST({_sql_name(c)} AS DOUBLE)"
            x = f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"
            parts.append(f"COALESCE(({x} - {_sql_double(m)}) / {_sql_double(s)}, 0.0D) AS __z{i}")
        for j, (c, vs) in enumerate(zip(self.categorical, self.vocab)):
            if vs:
                entries = ", ".join(f"{_sql_string(v)}, {k}.0D" for k, v in enumerate(vs))
                lookup = f"try_element_at(map({entries}), {_sql_name(c)})"
            else:
                lookup = "CAST(NULL AS DOUBLE)"
            parts.append(f"COALESCE({lookup}, {len(vs)}.0D) AS __x{j}")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def pipeline(self, spark, output: str = "features") -> PipelineModel:
        """Stock-stage pipeline producing the ``features`` vector column.

        The one-hot stage learns each column's size from attribute metadata
        (vocabulary plus the unseen index), so it is fitted without a pass
        over the data.
        """
        from pyspark.ml.feature import OneHotEncoder
        from pyspark.sql import types as T

        sql = SQLTransformer(statement=self.statement())
        fields = [
            T.StructField(x, T.DoubleType(), True, {"ml_attr": {"type": "nominal", "num_vals": len(vs) + 1, "name": x}})
            for x, vs in zip(self.index_columns(), self.vocab)
        ]
        sizes_only = spark.createDataFrame([], T.StructType(fields))
        hot_cols = [f"__h{j}" for j in range(len(self.categorical))]
        one_hot = OneHotEncoder(
            inputCols=self.index_columns(), outputCols=hot_cols, dropLast=True, handleInvalid="error"
        ).fit(sizes_only)
        assemble = VectorAssembler(inputCols=self.z_columns() + hot_cols, outputCol=output, handleInvalid="keep")
        return PipelineModel(stages=[sql, one_hot, assemble])

    def columns(self, df: DataFrame) -> DataFrame:
        """The standardised and index columns without assembling a vector."""
        return SQLTransformer(statement=self.statement()).transform(df)


def fit_encoder(
    prepared: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES + DERIVED_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> Encoder:
    """Means, population standard deviations (0 replaced by 1) and sorted vocabularies.

    ``prepared`` is the filled table with derived features.  One aggregate
    pass for the moments and one for the vocabularies; both results are
    bounded by the column count and the category domains.
    """
    stats = prepared.agg(
        *[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"m{i}") for i, c in enumerate(numeric)],
        *[F.stddev_pop(nan_to_null(F.col(c).cast("double"))).alias(f"s{i}") for i, c in enumerate(numeric)],
    ).first()
    means = tuple(float(stats[f"m{i}"] or 0.0) for i in range(len(numeric)))
    stds = tuple(float(stats[f"s{i}"]) if stats[f"s{i}"] else 1.0 for i in range(len(numeric)))
    from leadlens.operators.profile import categorical_profile

    prof = {r["column_name"]: list(r["values"]) for r in categorical_profile(prepared, categorical).collect()}
    vocab = tuple(tuple(sorted(prof.get(c, []))) for c in categorical)
    return Encoder(tuple(numeric), means, stds, tuple(categorical), vocab)


def prepare(df: DataFrame, profile: Profile) -> DataFrame:
    """Fill every gap with the profile defaults, then derive the four features."""
    return engineer_features(fill_feature_defaults(df, profile), profile.median_income, keep_all=True)


def fit_feature_encoding(df: DataFrame) -> tuple[Profile, Encoder]:
    """Fit defaults, median income, scaling and vocabularies on ``df``."""
    profile = Profile.fit(df)
    return profile, fit_encoder(prepare(df, profile))


def standardized_features(df: DataFrame) -> DataFrame:
    """lead_id and the 27 standardised numerics, named as their inputs."""
    profile, enc = fit_feature_encoding(df)
    cols = enc.columns(prepare(df, profile))
    return cols.select("lead_id", *[F.col(z).alias(c) for z, c in zip(enc.z_columns(), enc.numeric)])


def one_hot_categories(df: DataFrame) -> DataFrame:
    """lead_id and the 0/1 indicators of every category seen in ``df``."""
    from leadlens.operators.profile import categorical_profile

    prof = {r["column_name"]: list(r["values"]) for r in categorical_profile(df).collect()}
    vocab = tuple(tuple(sorted(prof.get(c, []))) for c in CATEGORICAL_FEATURES)
    ind = [
        F.when(F.col(c) == F.lit(v), 1).otherwise(0) for c, vs in zip(CATEGORICAL_FEATURES, vocab) for v in vs
    ]
    return df.select("lead_id", F.array(*ind).alias("indicators"))


def feature_matrix(df: DataFrame) -> DataFrame:
    """lead_id, label and the full feature array in encoded slot order."""
    from pyspark.ml.functions import vector_to_array

    profile, enc = fit_feature_encoding(df)
    featured = enc.pipeline(df.sparkSession).transform(prepare(df, profile))
    return featured.select("lead_id", LABEL, vector_to_array("features").alias("features"))


def encoded_feature_names(df: DataFrame) -> DataFrame:
    """Name, source column and kind of every slot of the feature vector.

    The slot list comes from the category domains of ``df`` (a grouped
    table bounded by the domain sizes), numbered by running position.
    """
    from leadlens.operators.profile import category_domains

    spark = df.sparkSession
    numeric = NUMERIC_FEATURES + DERIVED_FEATURES
    num = spark.createDataFrame(
        [(i, c, c, "numeric") for i, c in enumerate(numeric)], "position int, name string, source_column string, kind string"
    )
    col_order = F.create_map(*[x for i, c in enumerate(CATEGORICAL_FEATURES) for x in (F.lit(c), F.lit(i))])
    dom = category_domains(df).select("column_name", "value").withColumn("__c", col_order[F.col("column_name")])
    from pyspark.sql import Window

    # One row per category value: ordering the domain table is bounded.
    w = Window.orderBy("__c", "value")
    ind = dom.select(
        (F.row_number().over(w) - 1 + len(numeric)).cast("int").alias("position"),
        F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("name"),
        F.col("column_name").alias("source_column"),
        F.lit("indicator").alias("kind"),
    )
    return num.unionByName(ind)
