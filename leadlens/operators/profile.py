"""Profiling of the lead table: shape, gaps, distributions, domains, defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.features import nan_to_null
from leadlens.functions.ordered import column_quantiles, exact_quantiles, unpivot_columns
from leadlens.schema import CATEGORICAL_FEATURES, ID_COLUMNS, LABEL, NUMERIC_FEATURES

# Twelve key numerics and the label, in the order pairs are formed.
CORRELATION_COLUMNS = (
    "deal_value_usd",
    "customer_age",
    "customer_annual_income",
    "customer_credit_score",
    "customer_existing_products_count",
    "customer_relationship_tenure_years",
    "customer_debt_to_income_ratio",
    "sales_rep_experience_years",
    "first_contact_response_hrs",
    "days_in_pipeline",
    "num_total_touchpoints",
    "follow_up_consistency_score",
    "converted",
)

# Features whose spread by outcome the box-plot diagnostics show.
BOX_FEATURES = (
    "customer_credit_score",
    "customer_annual_income",
    "customer_relationship_tenure_years",
    "first_contact_response_hrs",
)


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _clean(df: DataFrame, c: str):
    """Numeric column with NaN read as missing."""
    return nan_to_null(F.col(c)) if _is_double(df, c) else F.col(c)


def numeric_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long ``(column_name, value)`` of numeric columns, NaN as null."""
    return df.select(
        *keep,
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), _clean(df, c).cast("double").alias("value")) for c in columns]
            )
        ),
    )


def _every(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A row per column name, so a column without a single value keeps its row."""
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, and the table's shape."""
    meta = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(df.schema.fields, start=1)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(meta), "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing cells per column (null, or NaN in a double column) and in total."""
    def missing(c):
        cond = F.col(c).isNull() | F.isnan(F.col(c)) if _is_double(df, c) else F.col(c).isNull()
        return F.count_if(cond)

    per_col = df.agg(*[missing(c).alias(f"m{i}") for i, c in enumerate(df.columns)])
    total = sum((F.col(f"m{i}") for i in range(len(df.columns))), F.lit(0).cast("bigint"))
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(df.columns)]
    entries.append(F.struct(F.lit("__total__").alias("column_name"), total.alias("missing")))
    return per_col.select(F.inline(F.array(*entries)))


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES + (LABEL,)) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    long = numeric_long(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    return _every(df, columns).join(moments, "column_name", "left").join(qs, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and share per outcome class, with the overall conversion rate."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("__pos"))
    whole = Window.partitionBy()  # over the few class rows only
    total = F.sum("n").over(whole)
    return per.select(
        label,
        "n",
        (F.col("n") / total).alias("share"),
        (F.sum("__pos").over(whole) / total).alias("overall_rate"),
    )


def box_stats(df: DataFrame, features: Sequence[str] = BOX_FEATURES, by: str = LABEL) -> DataFrame:
    """Quartiles, whiskers (1.5 IQR) and outlier counts per feature and class."""
    long = numeric_long(df, features, keep=[by]).where(F.col("value").isNotNull())
    keyed = long.withColumn("__g", F.concat_ws("\u0001", "column_name", F.col(by).cast("string")))
    qs = exact_quantiles(keyed, [0.25, 0.5, 0.75], group="__g").select(
        "__g", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"__lo": F.col("q1") - 1.5 * F.col("iqr"), "__hi": F.col("q3") + 1.5 * F.col("iqr")}
    )
    # One fence row per (feature, class): a bounded broadcast side.
    fenced = keyed.join(F.broadcast(qs.select("__g", "__lo", "__hi")), "__g")
    v = F.col("value")
    whiskers = fenced.groupBy("__g", "column_name", by).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).alias("outliers"),
    )
    return whiskers.join(qs, "__g").select(
        F.col("column_name").alias("feature"),
        by,
        "n",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def correlations(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson r for every unordered pair, in one pass.

    Rows where either side is missing do not count.  A constant side has no
    spread, and so a null r.  Each task sums up its own rows, so one row per
    pair and task is shuffled.
    """
    clean = df.select(*[_clean(df, c).cast("double").alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    cells = F.array(*[F.struct(F.lit(k).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for k, (a, b) in enumerate(pairs)])
    sums = clean.select(F.inline(cells)).groupBy("pair").agg(
        F.regr_count("b", "a").alias("n"), F.regr_sxy("b", "a").alias("sxy"), F.regr_sxx("b", "a").alias("sxx"), F.regr_syy("b", "a").alias("syy")
    )
    spread = F.sqrt(F.col("sxx") * F.col("syy"))
    names = df.sparkSession.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string")
    return names.join(sums, "pair", "left").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.when((F.col("n") >= 2) & (spread > 0), F.col("sxy") / spread).alias("r")
    )


def categorical_long(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    return unpivot_columns(df, columns, cast="string", keep=keep)


def category_domains(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct non-null values per categorical column with their row counts."""
    return (
        categorical_long(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def categorical_profile(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per column: mode (ties to the smallest value), sorted domain, domain size."""
    counts = category_domains(df, columns)
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"),
        F.sort_array(F.collect_list("value")).alias("values"),
        F.count(F.lit(1)).alias("n_values"),
    )


def numeric_medians(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Exact median (mean of the middle pair for an even count) per column."""
    return column_quantiles(df, columns, [0.5]).withColumnRenamed("q0", "median")


def fit_scoring_profile(
    df: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    income: str = "customer_annual_income",
) -> DataFrame:
    """Scoring defaults: numeric medians, categorical modes and domains, median income.

    Columns absent from ``df`` get 0.0 or '' as their default.  The table is
    computed here, once, however often it is read.
    """
    spark = df.sparkSession
    num_present = [c for c in numeric if c in df.columns]
    cat_present = [c for c in categorical if c in df.columns]
    rows = []
    if num_present:
        med = numeric_medians(df, num_present)
        base = spark.createDataFrame([(c, i) for i, c in enumerate(numeric)], "column string, __ord int")
        num = base.join(med.withColumnRenamed("column_name", "column"), "column", "left").select(
            "column",
            F.lit("numeric").alias("role"),
            F.coalesce("median", F.lit(0.0)).alias("default_number"),
            F.lit(None).cast("string").alias("default_text"),
            F.lit(None).cast("array<string>").alias("values"),
        )
        rows.append(num)
        inc = _every(df, [income]).join(med, "column_name", "left").select(
            F.lit("median_annual_income").alias("column"),
            F.lit("income").alias("role"),
            F.col("median").alias("default_number"),
            F.lit(None).cast("string").alias("default_text"),
            F.lit(None).cast("array<string>").alias("values"),
        )
        rows.append(inc)
    if cat_present:
        prof = categorical_profile(df, cat_present)
        base = spark.createDataFrame([(c,) for c in categorical], "column string")
        cat = base.join(prof.withColumnRenamed("column_name", "column"), "column", "left").select(
            "column",
            F.lit("categorical").alias("role"),
            F.lit(None).cast("double").alias("default_number"),
            F.coalesce("mode", F.lit("")).alias("default_text"),
            F.coalesce("values", F.array().cast("array<string>")).alias("values"),
        )
        rows.append(cat)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return spark.createDataFrame(out.collect(), out.schema)  # one row per feature column


def schema_summary(df: DataFrame, income: str = "customer_annual_income") -> DataFrame:
    """Domains of categorical columns and min, max, median, mean of numeric ones."""
    cat = _every(df, CATEGORICAL_FEATURES).join(categorical_profile(df), "column_name", "left").select(
        "column_name",
        F.lit("categorical").alias("kind"),
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("values", F.array().cast("array<string>")).alias("values"),
        *[F.lit(None).cast("double").alias(c) for c in ("min", "max", "median", "mean")],
    )
    long = numeric_long(df, NUMERIC_FEATURES)
    stats = long.groupBy("column_name").agg(F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"))
    med = exact_quantiles(long, [0.5]).select("column_name", F.col("q0").alias("median"))
    num = _every(df, NUMERIC_FEATURES).join(stats, "column_name", "left").join(med, "column_name", "left").select(
        "column_name",
        F.lit("numeric").alias("kind"),
        F.lit(None).cast("bigint").alias("n_values"),
        F.lit(None).cast("array<string>").alias("values"),
        "min",
        "max",
        "median",
        "mean",
    )
    inc = _every(df, [income]).join(med, "column_name", "left").select(
        F.lit(f"{income}__median").alias("column_name"),
        F.lit("income").alias("kind"),
        F.lit(None).cast("bigint").alias("n_values"),
        F.lit(None).cast("array<string>").alias("values"),
        F.lit(None).cast("double").alias("min"),
        F.lit(None).cast("double").alias("max"),
        "median",
        F.lit(None).cast("double").alias("mean"),
    )
    return cat.unionByName(num).unionByName(inc)


def approx_quantiles(
    df: DataFrame, probs: Sequence[float], columns: Sequence[str] = NUMERIC_FEATURES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per column within a rank error of n / accuracy.

    One sketch per column, merged across partitions; memory does not grow
    with the table.  Returned values occur in the column; a column without
    values has n = 0 and null quantiles.
    """
    long = numeric_long(df, columns)
    found = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("__q"),
    )
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(found, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *[F.col("__q")[i].alias(f"q{i}") for i in range(len(probs))]
    )


def infer_feature_roles(df: DataFrame, excluded: Sequence[str] = ID_COLUMNS + (LABEL,)) -> DataFrame:
    """Role of each column: excluded id/label, numeric, categorical or ignored."""
    rows, seen = [], {}
    for f in df.schema.fields:
        if f.name in excluded:
            role = "excluded"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        else:
            role = "ignored"
        seen[role] = seen.get(role, 0) + 1
        rows.append((f.name, role, seen[role]))
    return df.sparkSession.createDataFrame(rows, "column_name string, role string, ordinal int")
