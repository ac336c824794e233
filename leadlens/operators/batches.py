"""Dropped bulk-lead files: ingest, quality checks, completion and scoring.

A batch table holds one row per data line of a dropped CSV file with the
file's name, line number, arrival time, header line and the cell texts.
A delivery is one (file_name, received_at); rows equal in file_name,
received_at and line_no are copies of one line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.features import derived_feature_columns
from leadlens.functions.parsing import categorical_cell, header_names, names_column, strip_blanks
from leadlens.functions.rules import predicted_class, priority_tier_batch
from leadlens.operators.encoding import Encoder, Profile
from leadlens.operators.models import conversion_probability, weighted_score
from leadlens.schema import CATEGORICAL_FEATURES, DERIVED_FEATURES, DOUBLE_FEATURES, FEATURES, NUMERIC_FEATURES, TIERS

KEY = ("file_name", "line_no", "received_at")
DELIVERY = ("file_name", "received_at")
EXTRA = ("notes", "campaign_code")
CSV_SUFFIX = ".csv"


def readable(batches: DataFrame) -> DataFrame:
    """Lines of files whose name ends in '.csv' (case-sensitive), each delivery once.

    Rows equal in the key are full copies, so whole rows are compared: that
    hashes them, where keeping the first row of each key would sort them.
    """
    return batches.where(F.col("file_name").endswith(CSV_SUFFIX)).distinct()


def skipped_files(batches: DataFrame) -> DataFrame:
    """Deliveries whose file name is not '.csv', listed once each."""
    return batches.where(~F.col("file_name").endswith(CSV_SUFFIX)).select(*DELIVERY).distinct()


def cell_status(lines: DataFrame) -> DataFrame:
    """Add ``__t_<c>`` (trimmed text) and ``__s_<c>`` per numeric column.

    Status is 0 for a missing cell (null or a null token after trimming),
    1 for a decimal number and 2 for anything else.
    """
    from leadlens.functions.parsing import DECIMAL_NUMBER, NULL_TOKENS

    trimmed = lines.select("*", *[strip_blanks(F.col(c)).alias(f"__t_{c}") for c in NUMERIC_FEATURES])
    return trimmed.select(
        "*",
        *[
            F.when(F.col(f"__t_{c}").isin(*NULL_TOKENS) | F.col(c).isNull(), F.lit(0))
            .when(F.col(f"__t_{c}").rlike(DECIMAL_NUMBER), F.lit(1))
            .otherwise(F.lit(2))
            .alias(f"__s_{c}")
            for c in NUMERIC_FEATURES
        ],
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type every cell; adds ``__errors`` (column, reason, text) per bad cell.

    Cells are trimmed in one projection and parsed in the next, so each
    trimmed text and parsed number is computed once per cell and the
    generated code stays small.
    """
    from leadlens.functions.parsing import NOT_A_NUMBER, NOT_AN_INTEGER, integral_value

    extras = [c for c in EXTRA if c in lines.columns]
    status = cell_status(lines)
    numbers = status.select(
        "*",
        *[
            (number.cast("double") if c in DOUBLE_FEATURES else integral_value(number)).alias(f"__d_{c}")
            for c in NUMERIC_FEATURES
            for number in [F.when(F.col(f"__s_{c}") == 1, F.col(f"__t_{c}"))]
        ],
    )
    typed, errors = {}, []
    for c in NUMERIC_FEATURES:
        d, st = F.col(f"__d_{c}"), F.col(f"__s_{c}")
        if c in DOUBLE_FEATURES:
            typed[c] = d
            reason = F.when(st == 2, F.lit(NOT_A_NUMBER))
        else:
            typed[c] = d
            reason = F.when(st == 2, F.lit(NOT_A_NUMBER)).when((st == 1) & d.isNull(), F.lit(NOT_AN_INTEGER))
        errors.append(
            F.when(reason.isNotNull(), F.struct(F.lit(c).alias("column"), reason.alias("reason"), F.col(c).alias("text")))
        )
    for c in CATEGORICAL_FEATURES:
        typed[c] = categorical_cell(F.col(c))["value"]
    return numbers.select(
        *KEY,
        "header",
        "lead_id",
        *[typed[c].alias(c) for c in FEATURES],
        *extras,
        F.array_compact(F.array(*errors)).alias("__errors"),
    )


def accepted_lines(parsed: DataFrame, keep_header: bool = False) -> DataFrame:
    """Lines without a bad cell.

    The split is a generator (one row out for a clean line, none for a bad
    one) rather than a filter: a filter on the error list would be pushed
    down through the staged cell projections, and constraint inference over
    their aliases grows combinatorially.
    """
    keep = F.when(F.size("__errors") == 0, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    out = parsed.select("*", F.explode(keep).alias("__keep")).drop("__keep", "__errors")
    return out if keep_header else out.drop("header")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """One row per (rejected line, bad cell): file_name, line_no, column, reason."""
    return parsed.select(*KEY, F.inline("__errors"))


def ingest(batches: DataFrame, keep_header: bool = False) -> DataFrame:
    """Accepted lines of readable deliveries with every feature typed as in leads."""
    return accepted_lines(parse_lines(readable(batches)), keep_header)


def quality_report(batches: DataFrame, leads: DataFrame) -> DataFrame:
    """Per feature column: cells named by the header, missing, padded,
    unparsable (numeric) and unseen (categorical, exact text) counts.

    Cells are counted per column and text before the join with the values
    of leads, so a column's many equal or empty cells reach it as one row.
    """
    from leadlens.functions.parsing import integral_value

    staged = cell_status(readable(batches))
    staged = staged.select(
        "*",
        *[
            integral_value(F.when(F.col(f"__s_{c}") == 1, F.col(f"__t_{c}"))).alias(f"__d_{c}")
            for c in NUMERIC_FEATURES
            if c not in DOUBLE_FEATURES
        ],
    )
    entries = []
    for c in FEATURES:
        raw = F.col(c)
        named = names_column(F.col("header"), c)
        if c in CATEGORICAL_FEATURES:
            missing = categorical_cell(raw)["missing"]
            bad = F.lit(False)
            padded = raw != strip_blanks(raw)
        else:
            st = F.col(f"__s_{c}")
            missing = st == 0
            padded = raw != F.col(f"__t_{c}")
            bad = st == 2
            if c not in DOUBLE_FEATURES:
                bad = bad | ((st == 1) & F.col(f"__d_{c}").isNull())
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                named.alias("named"),
                missing.alias("missing"),
                padded.alias("padded"),
                bad.alias("bad"),
                (raw if c in CATEGORICAL_FEATURES else F.lit(None).cast("string")).alias("text"),
            )
        )
    long = staged.select(F.inline(F.array(*entries))).where(F.col("named"))
    from leadlens.operators.profile import category_domains

    domain = category_domains(leads).select("column_name", F.col("value").alias("text"), F.lit(True).alias("seen"))
    present = ~F.col("missing")
    per_text = long.groupBy("column_name", "text").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("missing")).alias("missing"),
        F.count_if(present & F.col("padded")).alias("padded"),
        F.count_if(present & F.col("bad")).alias("unparsable"),
        F.count_if(present & F.col("text").isNotNull()).alias("shown"),
    )
    flagged = per_text.join(domain, ["column_name", "text"], "left")
    counts = flagged.groupBy("column_name").agg(
        *[F.sum(c).alias(c) for c in ("cells", "missing", "padded", "unparsable")],
        F.sum(F.when(F.col("seen").isNull(), F.col("shown"))).alias("unseen"),
    )
    spark = batches.sparkSession
    all_cols = spark.createDataFrame([(c,) for c in FEATURES], "column_name string")
    return all_cols.join(counts, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cells", "missing", "padded", "unparsable", "unseen")]
    )


def unseen_categories(accepted: DataFrame, leads: DataFrame) -> DataFrame:
    """Categorical values of accepted lines never seen in leads, with line and file counts."""
    from leadlens.operators.profile import categorical_long, category_domains

    cells = categorical_long(accepted, keep=["file_name"]).where(F.col("value").isNotNull())
    domain = category_domains(leads).select("column_name", "value")
    return (
        cells.join(domain, ["column_name", "value"], "left_anti")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))
    )


def _default_literal(c: str, profile: Profile):
    if c in CATEGORICAL_FEATURES:
        return F.lit(profile.categorical_defaults.get(c) or "")
    return F.lit(float(profile.numeric_defaults.get(c) or 0.0))


def complete_columns(accepted: DataFrame, profile: Profile, header: str = "header") -> DataFrame:
    """Give every line all features: a column its file lacks takes the default.

    Present columns keep their values, nulls included; ``filled_columns``
    lists the defaulted ones in lead-table order.  Numbers come back as
    double, integer columns too, so a median such as 42.5 stays as it is.
    """
    kind = {c: "string" if c in CATEGORICAL_FEATURES else "double" for c in FEATURES}
    # The header is split once per line, not once per column.
    lacking = accepted.withColumn("filled_columns", F.array_except(F.array(*[F.lit(c) for c in FEATURES]), header_names(F.col(header))))
    named = {c: ~F.array_contains("filled_columns", c) for c in FEATURES}
    out = {c: F.when(named[c], F.col(c).cast(kind[c])).otherwise(_default_literal(c, profile)) for c in FEATURES}
    return lacking.select(*[out[c].alias(c) if c in out else c for c in accepted.columns], "filled_columns")


def score_completed(completed: DataFrame, pipeline, profile: Profile) -> DataFrame:
    """Derive, encode and score completed lines with a fitted champion.

    The score is null when any numeric input or ratio is null; the class
    and batch tier follow from the score.
    """
    derived = completed.withColumns(derived_feature_columns(F.lit(profile.median_income).cast("double")))
    required = list(NUMERIC_FEATURES) + [c for c in DERIVED_FEATURES if c != "high_value_customer"]
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    scored = pipeline.transform(derived.withColumn("__complete", complete))
    score = F.when(F.col("__complete"), conversion_probability(scored))
    return scored.withColumns(
        {"lead_score": score}
    ).withColumns(
        {"predicted_conversion": predicted_class("lead_score"), "lead_category": priority_tier_batch("lead_score")}
    )


def score_with_weights(completed: DataFrame, profile: Profile, encoder: Encoder, intercept: float, weights: dict) -> DataFrame:
    """Derive features and score completed lines with a logistic model given by its weights.

    Scaling and category values come from ``encoder``, never from the lines,
    so the result of a line depends on no other line.
    """
    derived = completed.withColumns(derived_feature_columns(F.lit(profile.median_income).cast("double")))
    scored = derived.withColumn("lead_score", weighted_score(encoder, intercept, weights))
    return scored.withColumns({"predicted_conversion": predicted_class("lead_score"), "lead_category": priority_tier_batch("lead_score")})


SCORED_BATCH_COLUMNS = (
    ("file_name", "line_no", "received_at", "lead_id")
    + FEATURES
    + DERIVED_FEATURES
    + ("lead_score", "predicted_conversion", "lead_category")
    + EXTRA
)


def batch_summary(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """total_scored, predicted_conversions and the two percentages (unrounded)."""
    aggs = [
        F.count(F.lit(1)).alias("total_scored"),
        F.count_if(F.col("predicted_conversion") == 1).alias("predicted_conversions"),
        F.count_if(F.col("lead_category") == TIERS[2]).alias("__high"),
    ]
    agg = scored.groupBy(*group_cols).agg(*aggs) if group_cols else scored.agg(*aggs)
    n = F.col("total_scored")
    return agg.select(
        *group_cols,
        "total_scored",
        "predicted_conversions",
        F.when(n > 0, F.col("predicted_conversions") / n * 100).alias("conversion_rate_pct"),
        F.when(n > 0, F.col("__high") / n * 100).alias("high_priority_pct"),
    )


PREVIEW_COLUMNS = ("lead_id", "customer_annual_income", "deal_value_usd", "lead_score", "predicted_conversion", "lead_category")


def preview(scored: DataFrame, n: int = 20, header: str = "header") -> DataFrame:
    """First n lines by arrival, file and line, with the preview columns.

    A column the file does not carry shows null, as the upload screen shows
    only the columns a file has.
    """
    from pyspark.sql import Window

    shown = {
        c: (F.when(names_column(F.col(header), c), F.col(c)) if c in FEATURES or c == "lead_id" else F.col(c))
        for c in PREVIEW_COLUMNS
    }
    order = [F.asc("received_at"), F.asc("file_name"), F.asc("line_no")]
    top = scored.orderBy(*order).limit(n)
    # At most n rows remain.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        *[shown[c].alias(c) for c in PREVIEW_COLUMNS],
    )


def export_deliveries(scored: DataFrame, path: str, number: str = "line_no") -> None:
    """Write each delivery's scored lines as CSV, in ``received=<time>/export=scored_<file_name>``.

    Lines are dealt by ranges of their key: small deliveries share a task, and
    a large one is written by several.
    """
    key = ["received", "export", number]
    (
        scored.withColumns(
            {
                "received": F.date_format("received_at", "yyyyMMdd'T'HHmmssSSSSSS"),
                "export": F.concat(F.lit("scored_"), F.col("file_name")),
            }
        )
        .repartitionByRange(*key)
        .sortWithinPartitions(*key)
        .write.mode("overwrite")
        .partitionBy("received", "export")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
