"""Single leads posted as JSON: check and type their fields, then advise on them.

A request's body must be one JSON object with any subset of the lead
features; other keys are ignored, case matters, the last value of a repeated
key counts and null means absent.  Numbers may also come as true, false or
decimal text.  Spark's JSON reader stops at the end of the first value, so
the body is also read inside a list that ends with the body's own hash: only
a body of exactly one value leaves that list with two members.

Numbers of more than 1,000 digits and values nested more than 1,000 deep are
beyond the reader, and their bodies count as no object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.parsing import DECIMAL_NUMBER, is_integral, strip_blanks
from leadlens.operators.advice import advise_with_weights
from leadlens.operators.encoding import Encoder, Profile
from leadlens.schema import CATEGORICAL_FEATURES, DOUBLE_FEATURES, FEATURES, NUMERIC_FEATURES

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
REQUEST = ("request_id", "received_at")


def _is_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else."""
    end = F.sha2(body, 256)
    values = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')), "array<string>", STRICT)
    whole = (F.size(values) == 2) & (F.get(values, F.lit(1)) == end)
    return F.coalesce(whole & body.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def _number_text(name: str) -> Column:
    """The digits of a numeric field; null if absent, empty if its value is no kind of number."""
    text, value = F.col("__texts")[name], F.col("__values")[name]
    kind = F.schema_of_variant(value)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(kind == "BOOLEAN", F.when(text == "true", "1").otherwise("0"))
        .when(kind == "STRING", strip_blanks(text))
        .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "string"))
        .otherwise(F.lit(""))
    )


def read_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: time, ``bad_fields`` and the typed features.

    ``bad_fields`` names the features with a wrong value in lead-table order,
    or only ``body`` if that is no JSON object (null and empty bodies too).
    A wrong or absent feature is null.  Rows equal in ``request_id`` are
    copies of one request.
    """
    parsed = requests.dropDuplicates(["request_id"]).select(
        *REQUEST,
        _is_object(F.col("body")).alias("__object"),
        F.from_json("body", ", ".join(f"{c} string" for c in FEATURES), STRICT).alias("__texts"),
        F.from_json("body", ", ".join(f"{c} variant" for c in FEATURES), STRICT).alias("__values"),
    )
    cells = parsed.select(
        *REQUEST,
        "__object",
        *[_number_text(c).alias(c) for c in NUMERIC_FEATURES],
        *[F.col("__texts")[c].alias(c) for c in CATEGORICAL_FEATURES],
        *[(F.schema_of_variant(F.col("__values")[c]).eqNullSafe("STRING")).alias(f"__s_{c}") for c in CATEGORICAL_FEATURES],
    )
    right = {}
    for c in NUMERIC_FEATURES:
        fits = F.col(c).rlike(DECIMAL_NUMBER) & (F.abs(F.col(c).try_cast("double")) < float("inf"))
        right[c] = fits if c in DOUBLE_FEATURES else fits & is_integral(F.col(c))
    for c in CATEGORICAL_FEATURES:
        right[c] = F.col(f"__s_{c}")
    wrong = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & ~right[c], F.lit(c)) for c in FEATURES]))
    checked = cells.withColumn("bad_fields", F.when(F.col("__object"), wrong).otherwise(F.array(F.lit("body"))))
    known = {c: F.when(~F.array_contains("bad_fields", c) & F.col("__object"), F.col(c)) for c in FEATURES}
    return checked.select(
        *REQUEST,
        "bad_fields",
        *[known[c].try_cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[known[c].alias(c) for c in CATEGORICAL_FEATURES],
    )


def answer_requests(requests: DataFrame, profile: Profile, encoder: Encoder, intercept: float, weights: dict) -> DataFrame:
    """Advice and inputs used for each right request; for a wrong one, only what is wrong."""
    read = read_requests(requests).withColumn("success", F.size("bad_fields") == 0)
    keep = (*REQUEST, "success", "bad_fields")
    advised = advise_with_weights(read, keep, profile, encoder, intercept, weights)
    return advised.select(*keep, *[F.when(F.col("success"), F.col(c)).alias(c) for c in advised.columns if c not in keep])
