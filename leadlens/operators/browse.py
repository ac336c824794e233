"""Lead browser: search, filter, sort and page the scored view; JSON records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.features import nan_to_null
from leadlens.schema import TIERS

NO_FILTER = (None, "", "All")
MAX_LIMIT = 100


def search_leads(df: DataFrame, pattern: str | None, literal: bool = False) -> DataFrame:
    """Case-insensitive regex search anywhere in ``lead_id``; empty means all."""
    if not pattern:
        return df
    if literal:
        return df.where(F.lower("lead_id").contains(pattern.lower()))
    return df.where(F.col("lead_id").rlike("(?i)" + pattern))


def filter_priority(df: DataFrame, tier: str | None) -> DataFrame:
    return df if tier in NO_FILTER else df.where(F.col("lead_category") == tier)


def filter_outcome(df: DataFrame, converted: int | None) -> DataFrame:
    return df if converted is None else df.where(F.col("converted") == converted)


def browse_order(df: DataFrame, sort_by: str | None, descending: bool) -> list:
    """Sort key: the chosen column (nulls last), then lead_id, then every other column."""
    keys = []
    if sort_by and sort_by in df.columns:
        value = nan_to_null(F.col(sort_by)) if dict(df.dtypes)[sort_by] in ("double", "float") else F.col(sort_by)
        keys.append(value.desc_nulls_last() if descending else value.asc_nulls_last())
    keys.append(F.asc_nulls_first("lead_id"))
    keys += [F.asc_nulls_first(c) for c in df.columns if c not in ("lead_id", sort_by)]
    return keys


def browse_leads(
    view: DataFrame,
    search: str | None = None,
    priority: str | None = None,
    converted: int | None = None,
    sort_by: str | None = "lead_score",
    sort_desc: bool = True,
    page: int = 1,
    limit: int = 10,
) -> DataFrame:
    """One page of the filtered, sorted view with ``rank``, ``total`` and ``pages``.

    The page is a top-k with offset: each task keeps at most page*limit
    rows, so deep pages of huge tables should be exported instead.
    """
    if page < 1:
        raise ValueError("page must be >= 1")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")
    filtered = filter_outcome(filter_priority(search_leads(view, search), priority), converted)
    total = filtered.count()
    pages = math.ceil(total / limit)
    order = browse_order(filtered, sort_by, sort_desc)
    offset = (page - 1) * limit
    rows = filtered.orderBy(*order).offset(offset).limit(limit)
    # At most `limit` rows remain, so numbering them in one window is bounded.
    ranked = rows.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + offset).cast("bigint"))
    return ranked.select(
        "rank", *view.columns, F.lit(total).cast("bigint").alias("total"), F.lit(pages).cast("bigint").alias("pages")
    )


TOP_COLUMNS = (
    "lead_id",
    "customer_age",
    "customer_annual_income",
    "product_category",
    "lead_source",
    "lead_score",
    "predicted_conversion",
)


def top_priority_leads(view: DataFrame, k: int = 10) -> DataFrame:
    """The k best High Priority rows by score and the count of all of them."""
    high = view.where(F.col("lead_category") == TIERS[2]).select(*TOP_COLUMNS)
    total = high.count()
    order = [F.desc_nulls_last("lead_score"), F.asc_nulls_first("lead_id")] + [
        F.asc_nulls_first(c) for c in TOP_COLUMNS if c not in ("lead_id", "lead_score")
    ]
    top = high.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *TOP_COLUMNS,
        F.lit(total).cast("bigint").alias("high_priority_total"),
    )


def to_records(df: DataFrame, key: str = "lead_id") -> DataFrame:
    """Each row as one JSON object with every column; NaN and null become null."""
    cols = [
        nan_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(
        F.col(key),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"),
    )
