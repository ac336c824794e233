"""Conversion breakdowns of leads and of the scored view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.operators.profile import categorical_long
from leadlens.schema import CATEGORICAL_FEATURES, LABEL, TIERS

HIGH = TIERS[2]


def conversion_by(df: DataFrame, key: str, label: str = LABEL) -> DataFrame:
    """Lead count and conversion rate per non-null ``key``, best first.

    One pass: the grouped table (one row per key value, nulls included) also
    yields the overall rate, so rows with a null key still count in it.
    Returns ``key, leads, conversion_rate_pct, report_rate,
    overall_rate_pct, rank``.
    """
    grouped = df.groupBy(key).agg(
        F.count(label).alias("leads"),
        F.sum(label).alias("__pos"),
        F.avg(label).alias("__rate"),
        F.count(F.lit(1)).alias("__rows"),
    )
    # The window spans the grouped rows only: one per distinct key value.
    whole = Window.partitionBy()
    overall = F.sum("__pos").over(whole) / F.sum("leads").over(whole) * 100
    with_overall = grouped.withColumn("overall_rate_pct", overall).where(F.col(key).isNotNull())
    ranked = Window.orderBy(F.desc("conversion_rate_pct"), F.asc(key))
    return with_overall.select(
        key,
        "leads",
        (F.col("__rate") * 100).alias("conversion_rate_pct"),
        F.round(F.col("__rate"), 3).alias("report_rate"),
        "overall_rate_pct",
    ).withColumn("rank", F.row_number().over(ranked))


def conversion_by_every_category(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, label: str = LABEL
) -> DataFrame:
    """Rate and lift of every value of every categorical column, one long table."""
    long = categorical_long(df, columns, keep=[label])
    grouped = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col(label) == 1).alias("conversions"),
        F.count(label).alias("__labelled"),
        F.sum(label).alias("__pos"),
    )
    per_col = Window.partitionBy("column_name")
    overall = F.sum("__pos").over(per_col) / F.sum("__labelled").over(per_col)
    rate = F.col("conversions") / F.col("leads")
    return (
        grouped.withColumn("__overall", overall)
        .where(F.col("value").isNotNull())
        .select(
            "column_name",
            "value",
            "leads",
            "conversions",
            (rate * 100).alias("conversion_rate_pct"),
            F.when(F.col("__overall") != 0, rate / F.col("__overall")).alias("lift"),
        )
    )


def rep_performance(view: DataFrame) -> DataFrame:
    """Per sales rep: volume, conversions, won and total value, score, High count.

    Grouping uses partial aggregation, so a rep owning a large share of the
    rows is combined map-side before the shuffle.
    """
    won = F.col(LABEL) == 1
    return (
        view.where(F.col("sales_rep_id").isNotNull())
        .groupBy("sales_rep_id")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(won).alias("conversions"),
            F.sum("deal_value_usd").alias("total_deal_value"),
            F.sum(F.when(won, F.col("deal_value_usd"))).alias("won_deal_value"),
            F.avg("lead_score").alias("avg_lead_score"),
            F.count_if(F.col("lead_category") == HIGH).alias("high_priority"),
        )
        .withColumn("conversion_rate_pct", F.col("conversions") / F.col("leads") * 100)
        .select(
            "sales_rep_id",
            "leads",
            "conversions",
            "conversion_rate_pct",
            "total_deal_value",
            "won_deal_value",
            "avg_lead_score",
            "high_priority",
        )
    )


def projected_value_by_tier(view: DataFrame) -> DataFrame:
    """Total and score-weighted deal value per priority tier and product."""
    return view.groupBy("lead_category", "product_category").agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum("deal_value_usd").alias("total_deal_value"),
        F.sum(F.col("deal_value_usd") * F.col("lead_score")).alias("projected_deal_value"),
        F.count_if(F.col(LABEL) == 1).alias("conversions"),
    )


def rep_tier_mix(view: DataFrame) -> DataFrame:
    """Per sales rep and priority tier: leads, share of the rep's leads, projected value.

    Shows reps whose pipelines are mostly low priority.  Both levels are
    hash aggregates; the rep totals come from a window over the grouped
    (rep, tier) table, at most three rows per rep.
    """
    per = (
        view.where(F.col("sales_rep_id").isNotNull())
        .groupBy("sales_rep_id", "lead_category")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.sum(F.col("deal_value_usd") * F.col("lead_score")).alias("projected_deal_value"),
        )
    )
    rep = Window.partitionBy("sales_rep_id")
    return per.select(
        "sales_rep_id",
        "lead_category",
        "leads",
        (F.col("leads") / F.sum("leads").over(rep) * 100).alias("share_pct"),
        "projected_deal_value",
    )
